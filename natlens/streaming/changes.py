"""Streaming publication of mapping and whitelist change events.

The change log is read as a stream in log order from a chosen position
(change ids above ``start_after``), filtered to the events consumers need,
wrapped in their JSON envelope and written by a file sink grouped by topic.
The sink's commit log and the stream checkpoint make the output exactly
once: a restart continues after the last committed batch and never
publishes a change twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natlens.operators.cdc import change_messages
from natlens.operators.publish import with_headers


def change_event_stream(changes: DataFrame, start_after: int | None = None) -> DataFrame:
    """change_id, topic, action, value for a stream (or batch) of change-log rows."""
    if start_after is not None:
        changes = changes.where(F.col("change_id") > F.lit(start_after))
    return change_messages(changes)


def start_change_publisher(changes_stream: DataFrame, out_path: str, checkpoint_path: str,
                           start_after: int | None = None, available_now: bool = True):
    """Start the publishing query; messages land in `out_path` partitioned by topic."""
    events = with_headers(change_event_stream(changes_stream, start_after))
    writer = (events.writeStream.format("parquet").option("checkpointLocation", checkpoint_path)
              .partitionBy("topic").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_path)
