"""A session store that lives on from night to night: add a day, retire what is too old, touch nothing else.

Under the store's folder, ``sessions/batch=<id>/end_hour=<yyyyMMddHH>/`` holds
the rows that one run wrote, and ``hours/`` lists, for every version of the
store, the hour folders that belong to it. A run writes new rows and the kept
part of the one hour that holds the cutoff, then adds the next list, a single
file. Readers see the old version until that file is there and the new one from
then on, so a run that breaks off can simply be started again.

No file of an earlier run is changed or removed. :func:`retired_hours` lists the
folders that no longer belong to the store, for operations to delete.
"""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from natlens import schemas
from natlens.functions.hours import floor_hour
from natlens.operators.store import HOUR_COLUMN, STORED_SCHEMA, write_hourly

LIST_SCHEMA = "version bigint, batch string, end_hour string, rows bigint"


def _write_batch(sessions: DataFrame, path: str) -> DataFrame:
    """Write rows as a new batch; returns its hours: batch, end_hour, rows."""
    spark, batch = sessions.sparkSession, uuid.uuid4().hex
    written = write_hourly(sessions, f"{path}/sessions/batch={batch}")
    return (spark.read.schema(STORED_SCHEMA).parquet(written.path).groupBy(HOUR_COLUMN).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(batch).alias("batch"), HOUR_COLUMN, "rows"))


def _add_list(hours: DataFrame, path: str, version: int) -> None:
    # One small file, so a list is there whole or not at all. Its row without an hour marks the version of an empty store.
    mark = hours.sparkSession.createDataFrame([(version, None, None, 0)], LIST_SCHEMA)
    listed = hours.select(F.lit(version).cast("bigint").alias("version"), "batch", HOUR_COLUMN, "rows").unionAll(mark)
    listed.coalesce(1).write.mode("append").parquet(f"{path}/hours")


def create_store(sessions: DataFrame, path: str) -> None:
    """Start a store with `sessions` in a new folder."""
    _add_list(_write_batch(sessions, path), path, 1)


def _lists(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """The hours of all versions, and the latest version."""
    lists = spark.read.schema(LIST_SCHEMA).parquet(f"{path}/hours")
    return lists.where(f"{HOUR_COLUMN} is not null"), lists.agg(F.max("version")).first()[0]


def live_hours(spark: SparkSession, path: str) -> DataFrame:
    """Hour folders that belong to the store now: batch, end_hour, rows."""
    lists, version = _lists(spark, path)
    return lists.where(F.col("version") == version).drop("version")


def retired_hours(spark: SparkSession, path: str) -> DataFrame:
    """Hour folders (batch, end_hour) that belonged to the store once and no longer do."""
    lists, _ = _lists(spark, path)
    return lists.select("batch", HOUR_COLUMN).distinct().join(live_hours(spark, path), ["batch", HOUR_COLUMN], "left_anti")


def read_store(spark: SparkSession, path: str, hours: DataFrame | None = None) -> DataFrame:
    """The stored sessions with their end_hour; of all live hours, or of some rows of :func:`live_hours`.

    Only the names of the hour folders reach the Spark driver, as in any listing of partitions.
    """
    folders = [f"{path}/sessions/batch={row.batch}/{HOUR_COLUMN}={row.end_hour}"
               for row in (live_hours(spark, path) if hours is None else hours).collect()]
    if not folders:
        return spark.createDataFrame([], STORED_SCHEMA)
    return (spark.read.schema(T.StructType([*STORED_SCHEMA.fields, T.StructField("batch", T.StringType())]))
            .option("basePath", f"{path}/sessions").parquet(*folders).drop("batch"))


def run_nightly(spark: SparkSession, path: str, added: DataFrame, cutoff: datetime) -> DataFrame:
    """Add sessions to the store at `path` and retire those that ended before `cutoff`.

    Returns one row per hour whose stored rows changed: end_hour, action,
    rows_before, rows_after. action is 'dropped' if no row is left, 'trimmed' if
    some went and others remain, else 'extended'. Added rows below the cutoff
    are not stored; repeated rows are stored as often as they come.
    """
    lists, version = _lists(spark, path)
    live = lists.where(F.col("version") == version).drop("version")
    kept = F.col("end_time") >= F.lit(cutoff).cast("timestamp_ntz")
    cut_hour = floor_hour(cutoff).strftime("%Y%m%d%H")
    boundary = read_store(spark, path, live.where(F.col(HOUR_COLUMN) == cut_hour)).drop(HOUR_COLUMN)
    trims = not boundary.where(~kept).isEmpty()
    new = added.select(*schemas.SUBSCRIBER_SESSIONS.names).where(kept)
    written = _write_batch(new.unionByName(boundary.where(kept)) if trims else new, path)
    stays = F.col(HOUR_COLUMN) > cut_hour if trims else F.col(HOUR_COLUMN) >= cut_hour
    _add_list(live.where(stays).unionByName(written), path, version + 1)

    def rows_in(listed: int) -> Column:
        return F.sum(F.when(F.col("version") == listed, F.col("rows")).otherwise(0))

    lists, _ = _lists(spark, path)
    both = (lists.where(F.col("version") >= version).groupBy(HOUR_COLUMN)
            .agg(rows_in(version).alias("rows_before"), rows_in(version + 1).alias("rows_after")))
    trimmed = (F.col(HOUR_COLUMN) == cut_hour) & F.lit(trims)
    action = F.when(F.col("rows_after") == 0, "dropped").when(trimmed, "trimmed").otherwise("extended")
    return (both.where((F.col("rows_before") != F.col("rows_after")) | trimmed)
            .select(HOUR_COLUMN, action.alias("action"), "rows_before", "rows_after"))
