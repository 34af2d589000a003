"""Business defaults shared by several reports. Each can be overridden per call."""

from datetime import date

# Reporting date, fixed so that reruns are reproducible.
AS_OF = date(2025, 1, 1)

# Weekly hours above this threshold count as overtime.
WEEKLY_HOURS = 25

# Minimum order lines and distinct order dates required for loyalty status.
LOYALTY_LINES = 10
LOYALTY_DAYS = 5

# A customer has lapsed after this many days without an order.
LAPSE_DAYS = 30

# An ingredient is low on stock below this many packs.
LOW_STOCK_PACKS = 5
