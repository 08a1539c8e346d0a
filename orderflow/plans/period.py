"""The default reporting period (March 2025, UTC). Plans accept dates as keyword arguments."""

from datetime import datetime

PERIOD_START = datetime(2025, 3, 1)
PERIOD_END = datetime(2025, 4, 1)

#: A replay splits the period into three runs; these are the start times of the second and third.
RUN_STARTS = (datetime(2025, 3, 11), datetime(2025, 3, 21))
