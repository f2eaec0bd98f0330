"""Session partition planning, retention and maintenance jobs.

The maintenance cycle of the session table: every call syncs the hourly
partitions wanted for the next days against the catalog; in the cleanup hour
it also applies retention (drop expired hours whole, delete older rows from
the boundary hour) and reports the counts. Jobs that write take their output
folder from the session's checkpoint setting (see :mod:`natlens.session`).
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natlens.functions.hours import PMAX, retention_cutoff, wanted_hours
from natlens.operators import partitions as ops
from natlens.operators import store
from natlens.operators.lookups import session_find_msisdn
from natlens.plans.lookups import DEFAULT_MSISDN
from natlens.session import new_work_dir
from natlens.sources import read_table

DEFAULT_NOW = datetime(2026, 4, 20, 2, 15, 0)
DEFAULT_DAYS = 3
DEFAULT_RETENTION_DAYS = 45
DEFAULT_CLEANUP_HOUR = 2


def _sessions(spark, tables_dir):
    return read_table(spark, tables_dir, "subscriber_sessions")


def _catalog(spark, tables_dir):
    return read_table(spark, tables_dir, "session_partitions")


def part_bound(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.catalog_bounds(_catalog(spark, tables_dir))


def part_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.part_missing(_sessions(spark, tables_dir))


def part_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.part_assign(_sessions(spark, tables_dir), _catalog(spark, tables_dir))


def part_expired(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW,
                 retention_days: int = DEFAULT_RETENTION_DAYS) -> DataFrame:
    cutoff = retention_cutoff(now, retention_days)
    return ops.part_expired(_sessions(spark, tables_dir), _catalog(spark, tables_dir), cutoff)


def retention_counts(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW,
                     retention_days: int = DEFAULT_RETENTION_DAYS) -> DataFrame:
    cutoff = retention_cutoff(now, retention_days)
    return ops.retention_counts(_sessions(spark, tables_dir), _catalog(spark, tables_dir), cutoff)


def src_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.src_partitions(_sessions(spark, tables_dir))


def session_partition_sync(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW,
                           days: int = DEFAULT_DAYS) -> DataFrame:
    """Partitions to create for the next `days` days; fails when the catalog has no pmax."""
    catalog = _catalog(spark, tables_dir)
    ops.require_pmax(catalog)
    wanted = spark.createDataFrame([(h,) for h in wanted_hours(now, days)], "hour timestamp_ntz")
    return ops.partition_sync(catalog, wanted)


def session_hourly_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the session table by end hour and return the stored table (with end_hour)."""
    path = out_dir or new_work_dir(spark, "sessions-hourly")
    handle = store.write_hourly(_sessions(spark, tables_dir), path)
    return store.read_hourly(spark, handle)


def session_find_stored(spark: SparkSession, tables_dir: str, msisdn: str = DEFAULT_MSISDN, out_dir: str | None = None) -> DataFrame:
    """All sessions of one subscriber, newest first, from an hourly store that is laid out for such lookups."""
    path = out_dir or new_work_dir(spark, "sessions-by-subscriber")
    handle = store.write_hourly(_sessions(spark, tables_dir), path, lookup="msisdn")
    return session_find_msisdn(store.read_hourly(spark, handle), msisdn)


def _validate_retention(retention_days: int) -> None:
    if retention_days < 0:
        raise ValueError("retention_days must be >= 0")


def retention_apply(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW,
                    retention_days: int = DEFAULT_RETENTION_DAYS, out_dir: str | None = None) -> DataFrame:
    """Apply retention to an hourly store of the sessions and return the kept rows (stored columns)."""
    _validate_retention(retention_days)
    cutoff = retention_cutoff(now, retention_days) if retention_days > 0 else None
    path = out_dir or new_work_dir(spark, "sessions-retained")
    handle = store.write_hourly(_sessions(spark, tables_dir), path)
    store.apply_retention(spark, handle, cutoff)
    return store.read_hourly(spark, handle).drop(store.HOUR_COLUMN)


def session_retention_cleanup(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW,
                              retention_days: int = DEFAULT_RETENTION_DAYS,
                              out_dir: str | None = None, catalog: DataFrame | None = None) -> DataFrame:
    """Nightly retention: report counts, store the kept sessions by hour, shrink the catalog.

    Writes under `out_dir`: ``sessions/`` (kept rows by end hour),
    ``catalog/`` (the catalog without the expired names) and
    ``catalog_removed/`` (the expired names, as dropped from the catalog).
    `catalog` (partition_name) replaces the stored catalog, if given.
    """
    _validate_retention(retention_days)
    cutoff = retention_cutoff(now, retention_days) if retention_days > 0 else None
    work = out_dir or new_work_dir(spark, "retention")
    sessions, catalog = _sessions(spark, tables_dir), catalog or _catalog(spark, tables_dir)
    report = ops.retention_report(sessions, catalog, cutoff).checkpoint()
    handle = store.write_hourly(sessions, f"{work}/sessions")
    store.apply_retention(spark, handle, cutoff)
    if cutoff is not None:
        bounds = ops.catalog_bounds(catalog)
        expired = F.col("bound").isNotNull() & (F.col("bound") <= F.lit(cutoff).cast("timestamp_ntz"))
        bounds.where(~expired).select("partition_name").write.parquet(f"{work}/catalog")
        bounds.where(expired).select("partition_name", "bound").write.parquet(f"{work}/catalog_removed")
    else:
        catalog.select("partition_name").write.parquet(f"{work}/catalog")
    return report


def maintenance_entry(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW, days: int = DEFAULT_DAYS,
                      retention_days: int = DEFAULT_RETENTION_DAYS, cleanup_hour: int = DEFAULT_CLEANUP_HOUR,
                      out_dir: str | None = None) -> DataFrame:
    """Scheduled entry: partition sync at every call, retention in the cleanup hour; one report row.

    Writes one catalog under `out_dir`, ``catalog/``, which the next run can
    start from: the old names, those of the missing ones that can be created,
    and without the names that retention dropped.
    """
    if not 0 <= cleanup_hour <= 23:
        raise ValueError("cleanup_hour must be within 0-23")
    _validate_retention(retention_days)
    work = out_dir or new_work_dir(spark, "maintenance")
    missing = session_partition_sync(spark, tables_dir, now, days).checkpoint()
    catalog = _catalog(spark, tables_dir)
    created = missing.where(~F.col("out_of_order"))
    synced = catalog.select("partition_name").unionByName(created.select("partition_name"))
    n_missing = missing.agg(F.count(F.lit(1)).alias("n")).scalar()
    ran = now.hour == cleanup_hour
    if ran:
        report = session_retention_cleanup(spark, tables_dir, now, retention_days, out_dir=work, catalog=synced)
        dropped, deleted = F.col("dropped_partitions"), F.col("deleted_rows")
    else:
        synced.write.parquet(f"{work}/catalog")
        report = spark.range(1)
        dropped, deleted = F.lit(0).cast("bigint"), F.lit(0).cast("bigint")
    return report.select(F.lit(now).cast("timestamp_ntz").alias("now"), n_missing.cast("bigint").alias(
        "missing_partitions"), F.lit(ran).alias("retention_ran"), dropped.alias("dropped_partitions"),
        deleted.alias("deleted_rows"))


# ------------------------------------------------------ equivalent SQL

_BOUND_SQL = ("CASE WHEN regexp_full_match(partition_name, 'p[0-9]{10}') "
              "THEN try_strptime(substr(partition_name, 2), '%Y%m%d%H') + INTERVAL 1 HOUR END")

PART_BOUND_SQL = f"SELECT partition_name, {_BOUND_SQL} AS bound FROM session_partitions"

PART_MISSING_SQL = (
    "WITH h AS (SELECT DISTINCT date_trunc('hour', end_time) AS hour_start FROM subscriber_sessions), "
    "s AS (SELECT generate_series AS hour_start FROM generate_series((SELECT min(hour_start) FROM h), "
    "(SELECT max(hour_start) FROM h), INTERVAL 1 HOUR)) "
    "SELECT 'p' || strftime(hour_start, '%Y%m%d%H') AS partition_name, hour_start, "
    "hour_start + INTERVAL 1 HOUR AS bound FROM s WHERE hour_start NOT IN (SELECT hour_start FROM h)"
)

_ASSIGN_SQL = (
    f"w AS (SELECT partition_name, {_BOUND_SQL} AS bound FROM session_partitions), "
    "wf AS (SELECT * FROM w WHERE bound IS NOT NULL), "
    "a AS (SELECT s.end_time, coalesce((SELECT arg_min(wf.partition_name, wf.bound) FROM wf "
    f"WHERE wf.bound > s.end_time), '{PMAX}') AS partition_name FROM subscriber_sessions s)"
)

PART_ASSIGN_SQL = (
    f"WITH {_ASSIGN_SQL}, names AS (SELECT partition_name, bound FROM wf UNION ALL "
    f"SELECT '{PMAX}', NULL::TIMESTAMP) "
    "SELECT n.partition_name, n.bound, count(a.partition_name) AS rows FROM names n "
    "LEFT JOIN a ON a.partition_name = n.partition_name GROUP BY n.partition_name, n.bound"
)

PART_EXPIRED_SQL = (
    f"SELECT * FROM ({PART_ASSIGN_SQL}) WHERE bound IS NOT NULL AND bound <= TIMESTAMP '2026-03-06 02:15:00' "
    "ORDER BY partition_name"
)

RETENTION_COUNTS_SQL = (
    f"WITH {_ASSIGN_SQL} "
    "SELECT a.partition_name, coalesce(w.bound <= TIMESTAMP '2026-03-06 02:15:00', false) AS expired, "
    "CASE WHEN coalesce(w.bound <= TIMESTAMP '2026-03-06 02:15:00', false) THEN count(*) ELSE 0 END AS dropped_rows, "
    "CASE WHEN coalesce(w.bound <= TIMESTAMP '2026-03-06 02:15:00', false) THEN 0 "
    "ELSE count(*) FILTER (WHERE a.end_time < TIMESTAMP '2026-03-06 02:15:00') END AS deleted_rows "
    "FROM a LEFT JOIN w ON a.partition_name = w.partition_name GROUP BY a.partition_name, w.bound "
    "HAVING count(*) FILTER (WHERE a.end_time < TIMESTAMP '2026-03-06 02:15:00') > 0"
)

SESSION_RETENTION_CLEANUP_SQL = (
    f"WITH {_ASSIGN_SQL}, ex AS (SELECT partition_name FROM wf WHERE bound <= TIMESTAMP '2026-03-06 02:15:00') "
    "SELECT TIMESTAMP '2026-03-06 02:15:00' AS cutoff, (SELECT count(*) FROM ex) AS dropped_partitions, "
    "count(*) FILTER (WHERE partition_name IN (SELECT partition_name FROM ex)) AS dropped_rows, "
    "count(*) FILTER (WHERE partition_name NOT IN (SELECT partition_name FROM ex) "
    "AND end_time < TIMESTAMP '2026-03-06 02:15:00') AS deleted_rows, "
    "count(*) FILTER (WHERE end_time >= TIMESTAMP '2026-03-06 02:15:00') AS kept_rows FROM a"
)

SRC_PARTITIONS_SQL = (
    "SELECT 'p' || strftime(date_trunc('hour', end_time), '%Y%m%d%H') AS partition_name, "
    "date_trunc('hour', end_time) + INTERVAL 1 HOUR AS bound, count(*) AS rows FROM subscriber_sessions GROUP BY ALL "
    f"UNION ALL SELECT '{PMAX}', NULL, 0"
)

RETENTION_APPLY_SQL = "SELECT * FROM subscriber_sessions WHERE end_time >= TIMESTAMP '2026-03-06 02:15:00'"

SESSION_HOURLY_STORE_SQL = "SELECT *, strftime(end_time, '%Y%m%d%H') AS end_hour FROM subscriber_sessions"

SESSION_PARTITION_SYNC_SQL = (
    f"WITH wf AS (SELECT {_BOUND_SQL} AS bound FROM session_partitions), "
    "h AS (SELECT generate_series AS hour FROM generate_series(TIMESTAMP '2026-04-20 02:00:00', "
    "TIMESTAMP '2026-04-23 02:00:00', INTERVAL 1 HOUR)) "
    "SELECT 'p' || strftime(hour, '%Y%m%d%H') AS partition_name, hour + INTERVAL 1 HOUR AS bound, "
    "coalesce((SELECT max(bound) FROM wf) > hour + INTERVAL 1 HOUR, false) AS out_of_order FROM h "
    "WHERE 'p' || strftime(hour, '%Y%m%d%H') NOT IN (SELECT partition_name FROM session_partitions)"
)

MAINTENANCE_ENTRY_SQL = (
    f"SELECT TIMESTAMP '2026-04-20 02:15:00' AS now, (SELECT count(*) FROM ({SESSION_PARTITION_SYNC_SQL})) "
    "AS missing_partitions, true AS retention_ran, r.dropped_partitions, r.deleted_rows "
    f"FROM ({SESSION_RETENTION_CLEANUP_SQL}) r"
)
