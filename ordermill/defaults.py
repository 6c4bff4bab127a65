"""Default reporting dates and timestamps for the predefined queries."""

from datetime import date, datetime

RUN_AT = datetime(2025, 7, 1, 6)
REPORT_DATE = RUN_AT.date()
HALF_YEAR_START = date(2025, 1, 1)
CAMPAIGN_START = date(2025, 6, 1)
LOOKUP_AT = datetime(2025, 6, 15, 6)
RETENTION_CUTOFF = datetime(2025, 6, 17, 6)
FRESHNESS_CHECK_TIMES = (RUN_AT, datetime(2025, 7, 25, 6))
SOURCE_CHECK_TIMES = (datetime(2025, 4, 15, 6), RUN_AT)
# Exclusive upper bound on landing time for each incremental load; None means unbounded.
LOAD_ENDS = (datetime(2025, 6, 1), datetime(2025, 6, 16), None)
