"""Release-date windows.

Release dates are stored as the string the catalog gave ('YYYY', 'YYYY-MM' or
'YYYY-MM-DD') and are compared as strings, never cast: a year-only '2024' sorts
before '2024-01-01'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days a run looks back when a radar has no earlier run.
DEFAULT_LOOKBACK_DAYS = 7
# Days during which a delivered uid is not delivered again.
REDELIVERY_WINDOW_DAYS = 60


def day_string(value: Column) -> Column:
    """A date column written as 'YYYY-MM-DD' for string comparison with release dates."""
    return F.date_format(value, "yyyy-MM-dd")


def released_within(release_date: Column | str, start: Column | str, end: Column | str) -> Column:
    """start < release_date <= end under plain string order."""
    rd = F.col(release_date) if isinstance(release_date, str) else release_date
    start = F.lit(start) if isinstance(start, str) else start
    end = F.lit(end) if isinstance(end, str) else end
    return (rd > start) & (rd <= end)


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
