"""Run times as timestamp literals."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stamp of the repeatable reports, so that two runs over the same tables agree.
DEFAULT_RUN_AT = datetime(2026, 4, 1, 0, 0, 0)


def run_stamp(run_at: datetime | None = None) -> Column:
    """A run time, by default now, as a timestamp literal; a naive datetime is taken as UTC."""
    when = run_at or datetime.now(timezone.utc)
    if when.tzinfo is None:
        text = when.strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00"
        return F.to_timestamp(F.lit(text), "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
    return F.lit(when).cast("timestamp")
