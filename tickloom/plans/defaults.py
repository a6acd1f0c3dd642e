"""Default business date and times for the queries.

Queries never take these from the system clock, so runs are reproducible.
"""

from datetime import date, datetime, time

TODAY = date(2021, 7, 15)
MIDDAY = datetime.combine(TODAY, time(13, 0))
MARKET_CLOSE = datetime.combine(TODAY, time(15, 30))
EVENING = datetime.combine(TODAY, time(18, 0))
