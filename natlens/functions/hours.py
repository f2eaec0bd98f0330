"""Hourly session partitions: names, bounds and hour arithmetic.

Sessions are range-partitioned on end_time by hour. A partition is named
``p`` + ``yyyyMMddHH`` of its hour and holds rows below its exclusive upper
bound, the hour + 1 hour; ``pmax`` holds everything above the highest bound.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

PMAX = "pmax"
NAME_RE = r"\Ap[0-9]{10}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(ts) -> Column:
    """Timestamp truncated to its hour, as timestamp_ntz."""
    return F.date_trunc("hour", _col(ts)).cast("timestamp_ntz")


def hour_key(ts) -> Column:
    """'yyyyMMddHH' text of the hour of `ts` (the stored partition value)."""
    return F.date_format(_col(ts), "yyyyMMddHH")


def partition_name(hour) -> Column:
    """Catalog name of the partition whose hour starts at `hour`."""
    return F.concat(F.lit("p"), hour_key(hour))


def partition_bound(name) -> Column:
    """Exclusive upper bound of a well-formed partition name; null for pmax and malformed names.

    Well-formed: lower-case 'p' and exactly ten digits forming a real date and
    an hour 00-23.
    """
    name = _col(name)
    digits = F.substring(name, 2, 10)
    start = F.try_make_timestamp_ntz(
        F.substring(digits, 1, 4).cast("int"), F.substring(digits, 5, 2).cast("int"),
        F.substring(digits, 7, 2).cast("int"), F.substring(digits, 9, 2).cast("int"), F.lit(0), F.lit(0))
    return F.when(name.rlike(NAME_RE), start + F.expr("INTERVAL 1 HOUR"))


def floor_hour(ts: datetime) -> datetime:
    return ts.replace(minute=0, second=0, microsecond=0)


def wanted_hours(now: datetime, days: int) -> list[datetime]:
    """Starts of the hours that `days` days from `now` touch, at least one day's: one more if `now` is inside an hour."""
    first = floor_hour(now)
    return [first + timedelta(hours=i) for i in range(24 * max(1, days) + (now > first))]


def retention_cutoff(now: datetime, retention_days: int) -> datetime:
    """now - retention_days * 24h, not rounded; negative retention is an error."""
    if retention_days < 0:
        raise ValueError("retention_days must be >= 0")
    return now - timedelta(hours=24 * retention_days)
