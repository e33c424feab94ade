"""Calendar rules for a requested visit time.

A visit must start after the reference instant, on a weekday, between 07:00
and 19:00 (the end excluded), at minute 0 or 30.  Seconds are ignored by the
grid rule, so 10:30:45 is on the grid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OPENING_HOUR = 7
CLOSING_HOUR = 19
GRID_MINUTES = [0, 30]


def calendar_failure(ts: Column, as_of: str) -> Column:
    """First failing calendar rule for ``ts`` (a non-null timestamp), or null when all pass."""
    return (F.when(ts <= F.lit(as_of).cast("timestamp_ntz"), F.lit("NOT_IN_FUTURE"))
            .when(F.weekday(ts) >= 5, F.lit("WEEKEND"))
            .when((F.hour(ts) < OPENING_HOUR) | (F.hour(ts) >= CLOSING_HOUR), F.lit("OUTSIDE_HOURS"))
            .when(~F.minute(ts).isin(GRID_MINUTES), F.lit("OFF_GRID")))


def as_of_date(as_of: str) -> Column:
    return F.to_date(F.lit(as_of).cast("timestamp_ntz"))
