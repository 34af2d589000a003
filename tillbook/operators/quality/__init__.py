"""Data quality checks: declared rules, referential integrity, duplicates and reconciliation."""
