"""Sales performance and price history of menu items."""
