"""Column expressions for dates, times, money and text."""
