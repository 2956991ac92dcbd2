"""Parameters shared by the predefined queries."""

from datetime import date

REPORT_MONTH = date(2019, 8, 31)
YEAR_END = date(2019, 12, 31)
LOYALTY_LEVEL = 4
LOYALTY_CURRENCY = "BYN"
