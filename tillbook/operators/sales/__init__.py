"""Revenue by time of day, period, category, channel and order."""
