"""Zone-free timestamps.

Every time the hub stores is a ``timestamp_ntz``. A literal built from a
Python datetime goes through its text form, so it means the same wall-clock
time whatever the session's or the machine's time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime | None) -> Column:
    """A ``timestamp_ntz`` literal for a naive datetime (NULL for None)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
