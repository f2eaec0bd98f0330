"""The session table stored by end hour, and retention applied to it.

Sessions are written as Parquet partitioned by ``end_hour`` ('yyyyMMddHH' of
end_time, UTC). Time filters then prune whole hour directories, and retention
removes whole expired hours without reading them; only the hour that holds
the cutoff is rewritten row by row (dynamic partition overwrite).

Rows are range-partitioned on end_time before the write, so each task holds
a contiguous slice of time: few files per hour, and a busy hour is split
over several tasks instead of landing in one.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from natlens import schemas
from natlens.functions.hours import floor_hour, hour_key
from natlens.operators.lookups import end_time_window, session_rows
from natlens.operators.partitions import end_hour_filter

HOUR_COLUMN = "end_hour"
STORED_SCHEMA = T.StructType(list(schemas.SUBSCRIBER_SESSIONS.fields) + [T.StructField(HOUR_COLUMN, T.StringType())])


@dataclass(frozen=True)
class HourlyStore:
    """A session table stored by end hour. `created_here` marks a store this process wrote itself."""

    path: str
    created_here: bool = False


def with_end_hour(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn(HOUR_COLUMN, hour_key("end_time"))


def write_hourly(sessions: DataFrame, path: str, mode: str = "errorifexists", lookup: str | None = None) -> HourlyStore:
    """Write `sessions` partitioned by end hour; returns a handle to the new store.

    With a `lookup` column, each hour is sorted by it and its files carry Bloom
    filters of it, so a filter on one of its values skips the row groups and pages
    without it. Readers need no other code than the filter.
    """
    spark = sessions.sparkSession
    # At least a few slices per core so file writes overlap; at scale the
    # shuffle partition count (sized to the data) dominates.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    order = [HOUR_COLUMN, lookup] if lookup else [HOUR_COLUMN]
    writer = with_end_hour(sessions).repartitionByRange(parts, "end_time").sortWithinPartitions(*order).write.mode(mode)
    if lookup:
        writer = writer.option(f"parquet.bloom.filter.enabled#{lookup}", "true")
    writer.partitionBy(HOUR_COLUMN).parquet(path)
    return HourlyStore(path, created_here=True)


def read_hourly(spark: SparkSession, store: HourlyStore | str) -> DataFrame:
    """Read a store with its fixed schema (end_hour stays text, no type inference)."""
    path = store.path if isinstance(store, HourlyStore) else store
    return spark.read.schema(STORED_SCHEMA).option("basePath", path).parquet(path)


def read_hour(spark: SparkSession, store: HourlyStore, hour: str, present: list[str] | None = None) -> DataFrame:
    """The rows of one stored hour, read from its own folder (no listing of the other hours)."""
    path = f"{store.path.rstrip('/')}/{HOUR_COLUMN}={hour}"
    if hour not in (present if present is not None else stored_hours(spark, store)):
        return spark.createDataFrame([], schemas.SUBSCRIBER_SESSIONS)
    return spark.read.schema(schemas.SUBSCRIBER_SESSIONS).parquet(path)


def session_range_stored(stored: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """session_range over a store: the end_hour predicate lets the scan skip other hours."""
    rows = stored.where(end_hour_filter(start, end) & end_time_window(start, end))
    return session_rows(rows).orderBy(F.desc("end_time"), "id")


def stored_hours(spark: SparkSession, store: HourlyStore) -> list[str]:
    """The end_hour partition values present in a store, from a directory listing (no data read)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(store.path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{HOUR_COLUMN}="
    return sorted(st.getPath().getName()[len(prefix):] for st in fs.listStatus(root)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


def _delete_owned(spark: SparkSession, store: HourlyStore, hours: list[str]) -> None:
    if not store.created_here:
        raise PermissionError("only a store written by this process may have hours removed in place")
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for h in hours:
        p = jvm.org.apache.hadoop.fs.Path(f"{store.path.rstrip('/')}/{HOUR_COLUMN}={h}")
        p.getFileSystem(conf).delete(p, True)


def apply_retention(spark: SparkSession, store: HourlyStore, cutoff: datetime | None) -> HourlyStore:
    """Keep rows with end_time >= cutoff (a null cutoff keeps everything).

    The store must have been written by this process. Hours wholly below the
    cutoff are removed as directories and only the hour holding the cutoff is
    rewritten. For a store that lives on from run to run, see
    :mod:`natlens.operators.nightly`.
    """
    if cutoff is None:
        return store
    cut_hour = floor_hour(cutoff).strftime("%Y%m%d%H")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    if not store.created_here:
        raise PermissionError("only a store written by this process may have hours removed in place")
    present = stored_hours(spark, store)
    expired_hours = [h for h in present if h < cut_hour]
    if cutoff > floor_hour(cutoff):
        # Materialise the kept part of the boundary hour (cuts the lineage to the
        # files it replaces), then swap that one partition by dynamic overwrite.
        boundary = (read_hour(spark, store, cut_hour, present).where(F.col("end_time") >= cut)
                    .withColumn(HOUR_COLUMN, F.lit(cut_hour)).checkpoint())
        if boundary.isEmpty():
            _delete_owned(spark, store, [cut_hour])
        else:
            (boundary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(HOUR_COLUMN).parquet(store.path))
    _delete_owned(spark, store, expired_hours)
    return store
