"""Local wall-clock time at the network's fixed offset.

Analysis runs and dashboards use local time at a fixed UTC-6 offset with no
daylight-saving change on any date, so a zone-rule such as
``America/Mexico_City`` would be wrong for historical dates.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET = timedelta(hours=-6)


def local_timestamp(utc_col: Column | str) -> Column:
    """Zone-less UTC time -> zone-less local time (exactly 6 hours earlier)."""
    if isinstance(utc_col, str):
        utc_col = F.col(utc_col)
    return utc_col - F.expr("INTERVAL 6 HOURS")


def local_instant(instant: datetime) -> datetime:
    """A UTC instant as naive local wall-clock time. Naive input is taken as UTC."""
    if instant.tzinfo is not None:
        instant = instant.astimezone(timezone.utc).replace(tzinfo=None)
    return instant + LOCAL_OFFSET


def local_instant_lit(instant: datetime) -> Column:
    """Literal ``timestamp_ntz`` column holding ``local_instant(instant)``."""
    return F.lit(local_instant(instant).isoformat(sep=" ")).cast("timestamp_ntz")


def parse_instant(value: str | datetime) -> datetime:
    """Accept an ISO text or a datetime; return a naive UTC datetime."""
    if isinstance(value, datetime):
        dt = value
    else:
        dt = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return dt


def wall_micros(col: Column | str) -> Column:
    """Microseconds from 1970 to a zone-less timestamp; no session time zone is involved."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, F.col(col) if isinstance(col, str) else col)
