"""Active subscribers over any period, from one small summary per hour.

A summary is a mergeable distinct-count sketch (HyperLogLog) of the subscribers
whose sessions ended in the hour. It is kept beside the session store, so a new
period costs a merge of summaries and no look at the sessions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natlens.functions.hours import hour_start

#: Log2 of a sketch's places: a standard error of about 0.8 %, at most a few KB an hour.
PLACES = 14
SUMMARY_SCHEMA = "end_hour timestamp_ntz, subscribers binary"


def write_summaries(sessions: DataFrame, path: str) -> None:
    """Store one summary per end hour. A later run may append the hours it added; an hour may have several summaries."""
    (sessions.groupBy(hour_start("end_time").alias("end_hour")).agg(F.hll_sketch_agg("msisdn", PLACES).alias("subscribers"))
     .write.mode("append").parquet(path))


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def active_subscribers(summaries: DataFrame, periods: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Per date with a session: estimated distinct subscribers of the days up to it, for each length in `periods`."""
    daily = (summaries.groupBy(F.to_date("end_hour").alias("day"))
             .agg(F.hll_union_agg("subscribers").alias("subscribers")))
    later = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1)))
    counted = daily.select("day", "subscribers", later.alias("ago")).select(F.expr("date_add(day, ago)").alias("end_date"), "*")
    active = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < days, F.col("subscribers")))).alias(f"active_{days}d")
              for days in periods]
    # A date without sessions of its own has no row.
    return counted.groupBy("end_date").agg(F.min("ago").alias("ago"), *active).where("ago = 0").drop("ago")
