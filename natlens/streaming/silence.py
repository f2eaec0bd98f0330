"""Silent periods of the message feed, watched live.

Time is cut into slots as long as the shortest silence, so none fits inside a slot
and the first and last message of each slot are all that a route's silences depend
on. The stream keeps just these in its state: they merge in any order, repeated
messages change nothing, and the state grows with time, not with messages. No
watermark drops late rows.

Each micro-batch reports the silent periods that are new, and withdraws earlier
ones that late messages have filled since. A report is written once: a restarted
stream replays an unfinished batch into the same folder.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natlens.operators.joins import epoch_units

REPORT_SCHEMA = ("routing_key string, silent_from timestamp_ntz, silent_to timestamp_ntz, silent_s bigint, "
                 "withdrawn boolean, batch_id bigint")


def activity(feed: DataFrame, min_silence_s: int) -> DataFrame:
    """(routing_key, slot, first, last): the earliest and latest received_at of each slot with a message."""
    slot = F.floor(epoch_units(F.col("received_at")) / min_silence_s).alias("slot")
    return (feed.where("received_at is not null").groupBy("routing_key", slot)
            .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")))


def silences(slots: DataFrame, min_silence_s: int) -> DataFrame:
    """Periods of over `min_silence_s` seconds between successive messages of a route."""
    # One row per slot with messages: a year has 52,560 slots of ten minutes, however many messages.
    before = F.lag("last").over(Window.partitionBy("routing_key").orderBy("slot"))
    gaps = slots.select("routing_key", before.alias("silent_from"), F.col("first").alias("silent_to"))
    long_enough = F.col("silent_to") > F.col("silent_from") + F.make_dt_interval(secs=F.lit(min_silence_s))
    return gaps.where(long_enough).withColumn("silent_s", F.timestamp_diff("SECOND", F.col("silent_from"), F.col("silent_to")))


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """The silent periods that were reported and not withdrawn since."""
    last = (spark.read.schema(REPORT_SCHEMA).parquet(path).groupBy("routing_key", "silent_from", "silent_to", "silent_s")
            .agg(F.max_by("withdrawn", "batch_id").alias("withdrawn")))
    return last.where("not withdrawn").drop("withdrawn")


def start_silence_watch(stream: DataFrame, work_dir: str, min_silence_s: int = 600, available_now: bool = True):
    """Watch a stream of messages. Reports go to ``reports/`` under `work_dir`, the stream's state to ``_checkpoint/``."""
    path = f"{work_dir}/reports"

    def report(slots: DataFrame, batch_id: int) -> None:
        spark = slots.sparkSession
        found = silences(slots, min_silence_s)
        # The first batch writes even without a silence, so that there is a folder to read.
        if batch_id == 0:
            changes = found.withColumn("withdrawn", F.lit(False))
        else:
            earlier = spark.read.schema(REPORT_SCHEMA).parquet(path).where(F.col("batch_id") < batch_id)
            known = (earlier.groupBy(*found.columns).agg(F.max_by("withdrawn", "batch_id").alias("withdrawn"))
                     .where("not withdrawn").drop("withdrawn"))
            key = [found[c].eqNullSafe(known[c]) for c in ("routing_key", "silent_from", "silent_to")]
            changes = (found.join(known, key, "left_anti").withColumn("withdrawn", F.lit(False))
                       .unionAll(known.join(found, key, "left_anti").withColumn("withdrawn", F.lit(True))))
        changes.coalesce(1).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = (activity(stream, min_silence_s).writeStream.outputMode("complete").foreachBatch(report)
              .option("checkpointLocation", f"{work_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
