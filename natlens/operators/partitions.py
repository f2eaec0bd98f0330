"""Hourly session partition planning: catalog bounds, assignment, gaps, expiry.

The catalog is the list of partition names of the session table (one per
hour plus ``pmax``). Rows are assigned to the well-formed partition with the
lowest bound strictly greater than their end_time; the lowest partition also
takes all older rows and rows at or above the highest bound go to ``pmax``.

Because every bound is a whole hour, the assignment of a row depends only on
the hour of its end_time. Sessions are therefore first reduced to per-hour
counts (a partial aggregation whose result grows with the time span, not with
the data), and only those hours meet the catalog, in one ordered pass over hours
and bounds, so no range join and no collect to the driver is needed.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natlens.functions.hours import PMAX, hour_start, partition_bound, partition_name

def one_hour() -> Column:
    return F.expr("INTERVAL 1 HOUR")


def catalog_bounds(catalog: DataFrame) -> DataFrame:
    """(partition_name, bound) for every catalog row; bound null for pmax and malformed names."""
    return catalog.select("partition_name", partition_bound("partition_name").alias("bound"))


def well_formed(catalog: DataFrame) -> DataFrame:
    return catalog_bounds(catalog).where(F.col("bound").isNotNull())


def hourly_counts(sessions: DataFrame, cutoff: datetime | None = None) -> DataFrame:
    """Rows per end hour (and rows below `cutoff` when given): the only thing assignment needs."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if cutoff is not None:
        aggs.append(F.count(F.when(F.col("end_time") < F.lit(cutoff).cast("timestamp_ntz"), 1)).alias("below"))
    return sessions.groupBy(hour_start("end_time").alias("hour")).agg(*aggs)


def assign_hours(hours: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add partition_name to a DataFrame with an `hour` column (hour starts): the lowest bound above it, else pmax.

    Hours and bounds are put in one order, latest first, and each hour takes the
    last bound before it. Both are metadata: one row per hour that has sessions
    and one per partition.
    """
    bounds = well_formed(catalog).select(F.col("bound").alias("hour"), "partition_name", F.lit(True).alias("is_bound"))
    # A bound equal to the hour is not above it, so it comes after it.
    latest_first = Window.orderBy(F.desc("hour"), F.col("is_bound"))
    both = hours.withColumn("is_bound", F.lit(False)).unionByName(bounds, allowMissingColumns=True)
    above = F.last("partition_name", ignorenulls=True).over(latest_first)
    named = both.withColumn("partition_name", F.when(F.col("hour").isNotNull(), above))
    return named.where(~F.col("is_bound")).drop("is_bound").fillna(PMAX, "partition_name")


def _pmax_row(spark) -> DataFrame:
    return spark.range(1).select(F.lit(PMAX).alias("partition_name"), F.lit(None).cast("timestamp_ntz").alias("bound"))


def part_assign(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows per catalog partition (well-formed names and pmax, zero-row partitions included)."""
    per_part = (assign_hours(hourly_counts(sessions), catalog)
                .groupBy("partition_name").agg(F.sum("rows").alias("rows")))
    names = well_formed(catalog).dropDuplicates(["partition_name"]).unionByName(_pmax_row(sessions.sparkSession))
    return (names.join(per_part, "partition_name", "left")
            .select("partition_name", "bound", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def part_expired(sessions: DataFrame, catalog: DataFrame, cutoff: datetime) -> DataFrame:
    """Well-formed partitions with bound <= cutoff, with their assigned rows, ordered by name."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    return (part_assign(sessions, catalog).where(F.col("bound").isNotNull() & (F.col("bound") <= cut))
            .orderBy("partition_name"))


def retention_counts(sessions: DataFrame, catalog: DataFrame, cutoff: datetime) -> DataFrame:
    """Per partition holding rows below the cutoff: whether it expires, rows dropped with it, rows deleted."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    assigned = assign_hours(hourly_counts(sessions, cutoff), catalog)
    per_part = assigned.groupBy("partition_name").agg(F.sum("rows").alias("rows"), F.sum("below").alias("below"))
    bounds = catalog_bounds(catalog).dropDuplicates(["partition_name"])
    joined = per_part.join(bounds, "partition_name", "left").where(F.col("below") > 0)
    expired = F.coalesce(F.col("bound") <= cut, F.lit(False))
    return joined.select(
        "partition_name", expired.alias("expired"),
        F.when(expired, F.col("rows")).otherwise(0).cast("bigint").alias("dropped_rows"),
        F.when(expired, 0).otherwise(F.col("below")).cast("bigint").alias("deleted_rows"),
    )


def retention_report(sessions: DataFrame, catalog: DataFrame, cutoff: datetime | None) -> DataFrame:
    """One row: cutoff, dropped_partitions, dropped_rows, deleted_rows, kept_rows.

    A null cutoff (retention disabled) removes nothing.
    """
    if cutoff is None:
        total = sessions.agg(F.count(F.lit(1)).alias("kept_rows"))
        return total.select(F.lit(None).cast("timestamp_ntz").alias("cutoff"), F.lit(0).cast("bigint").alias(
            "dropped_partitions"), F.lit(0).cast("bigint").alias("dropped_rows"),
            F.lit(0).cast("bigint").alias("deleted_rows"), "kept_rows")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    assigned = assign_hours(hourly_counts(sessions, cutoff), catalog)
    bounds = catalog_bounds(catalog).dropDuplicates(["partition_name"])
    expired_names = bounds.where(F.col("bound").isNotNull() & (F.col("bound") <= cut))
    per_hour = assigned.join(expired_names.select("partition_name", F.lit(True).alias("_expired")),
                             "partition_name", "left")
    exp = F.coalesce(F.col("_expired"), F.lit(False))
    totals = per_hour.agg(
        F.sum(F.when(exp, F.col("rows")).otherwise(0)).alias("dropped_rows"),
        F.sum(F.when(exp, 0).otherwise(F.col("below"))).alias("deleted_rows"),
        F.sum(F.col("rows") - F.col("below")).alias("kept_rows"),
    )
    n_expired = expired_names.agg(F.count(F.lit(1)).alias("n")).scalar()
    return totals.select(
        cut.alias("cutoff"), n_expired.cast("bigint").alias("dropped_partitions"),
        F.coalesce("dropped_rows", F.lit(0)).cast("bigint").alias("dropped_rows"),
        F.coalesce("deleted_rows", F.lit(0)).cast("bigint").alias("deleted_rows"),
        F.coalesce("kept_rows", F.lit(0)).cast("bigint").alias("kept_rows"),
    )


def part_missing(sessions: DataFrame) -> DataFrame:
    """Hours between the first and last end hour of `sessions` that hold no session.

    The span's hours are generated in two steps, days first and then the
    hours of each day on the tasks the days are spread over, so a long span
    (old stragglers) is not generated by one task.
    """
    present = sessions.select(hour_start("end_time").alias("hour_start")).distinct()
    span = present.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    one_day = F.expr("INTERVAL 1 DAY")
    days = span.select(F.explode(F.sequence(F.date_trunc("day", "lo").cast("timestamp_ntz"),
                                            F.date_trunc("day", "hi").cast("timestamp_ntz"), one_day)).alias("day"),
                       "lo", "hi").repartition("day")
    every = (days.select(F.explode(F.sequence("day", F.col("day") + F.expr("INTERVAL 23 HOURS"), one_hour()))
                         .alias("hour_start"), "lo", "hi")
             .where(F.col("hour_start").between(F.col("lo"), F.col("hi"))).select("hour_start"))
    gaps = every.join(present, "hour_start", "left_anti")
    return gaps.select(partition_name("hour_start").alias("partition_name"), "hour_start",
                       (F.col("hour_start") + one_hour()).alias("bound"))


def src_partitions(sessions: DataFrame) -> DataFrame:
    """Partitions present in stored sessions: one per end hour with its row count, plus pmax."""
    hours = hourly_counts(sessions)
    named = hours.select(partition_name("hour").alias("partition_name"), (F.col("hour") + one_hour()).alias("bound"),
                         F.col("rows").cast("bigint").alias("rows"))
    return named.unionByName(_pmax_row(sessions.sparkSession).withColumn("rows", F.lit(0).cast("bigint")))


def partition_sync(catalog: DataFrame, wanted: DataFrame) -> DataFrame:
    """Wanted partitions absent from the catalog, flagged out_of_order when a higher bound already exists.

    `wanted` has one column `hour` (hour starts). Only pmax can be split, so a
    missing hour below an existing bound cannot be created in place.
    """
    highest = well_formed(catalog).agg(F.max("bound")).scalar()
    names = wanted.select(partition_name("hour").alias("partition_name"), (F.col("hour") + one_hour()).alias("bound"))
    missing = names.join(catalog.select("partition_name"), "partition_name", "left_anti")
    return missing.select("partition_name", "bound",
                          F.coalesce(highest > F.col("bound"), F.lit(False)).alias("out_of_order"))


def require_pmax(catalog: DataFrame) -> None:
    """Fail when the catalog has no pmax partition (new hours are split off pmax)."""
    if catalog.where(F.col("partition_name") == PMAX).limit(1).count() == 0:
        raise ValueError("the partition catalog has no 'pmax' partition")


def end_hour_filter(start: datetime, end: datetime, hour_column: str = "end_hour") -> Column:
    """Partition predicate on the stored 'yyyyMMddHH' column matching an end_time window."""
    return F.col(hour_column).between(start.strftime("%Y%m%d%H"), end.strftime("%Y%m%d%H"))
