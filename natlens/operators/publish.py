"""Message publishing: bootstrap messages, routing to queues, message sinks.

Messages are Kafka-shaped rows (topic, key, value, headers): the value is a
JSON object whose keys are the consumers' field names, and every message
carries persistent delivery and an application/json content type. Routing
keeps only the six known queues (each bound by its own name) and returns the
rest as a separate DataFrame instead of dropping them silently.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natlens.functions.ipaddr import ip_decode
from natlens.schemas import ROUTE_BOOTSTRAP_CGNAT, ROUTE_BOOTSTRAP_WHITELIST, ROUTES

JSON_OPTIONS = {"ignoreNullFields": "false"}


def cgnat_messages(mappings: DataFrame) -> DataFrame:
    """One bootstrap message per mapping: {ID, PrivateIP, PublicIP, StartPort, EndPort}, addresses decoded."""
    value = F.struct(F.col("id").alias("ID"), ip_decode("private_ip").alias("PrivateIP"),
                     ip_decode("public_ip").alias("PublicIP"), F.col("start_port").alias("StartPort"),
                     F.col("end_port").alias("EndPort"))
    return mappings.select(F.lit(ROUTE_BOOTSTRAP_CGNAT).alias("topic"), F.col("id").cast("string").alias("key"),
                           F.to_json(value, JSON_OPTIONS).alias("value"))


def whitelist_messages(whitelist: DataFrame) -> DataFrame:
    """One bootstrap message per whitelist entry: {ID, MSISDN} with the number exactly as stored."""
    value = F.struct(F.col("id").alias("ID"), F.col("msisdn").alias("MSISDN"))
    return whitelist.select(F.lit(ROUTE_BOOTSTRAP_WHITELIST).alias("topic"), F.col("id").cast("string").alias("key"),
                            F.to_json(value, JSON_OPTIONS).alias("value"))


def bootstrap_messages(mappings: DataFrame, whitelist: DataFrame) -> DataFrame:
    return cgnat_messages(mappings).unionByName(whitelist_messages(whitelist))


def to_messages(rows: DataFrame, topic: str, key: str | None = None, fields: dict[str, str] | None = None) -> DataFrame:
    """Publish any DataFrame: one message per row on `topic`, value = JSON object of its columns.

    `fields` renames columns to the consumers' key names (column -> key);
    `key` names the column used as the message key. Null fields are kept.
    """
    fields = fields or {c: c for c in rows.columns}
    value = F.struct(*[F.col(c).alias(k) for c, k in fields.items()])
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return rows.select(F.lit(topic).alias("topic"), key_col.alias("key"), F.to_json(value, JSON_OPTIONS).alias("value"))


def with_headers(messages: DataFrame) -> DataFrame:
    """Add Kafka-style headers: persistent delivery, JSON content type."""
    headers = F.array(
        F.struct(F.lit("content_type").alias("key"), F.lit(b"application/json").cast("binary").alias("value")),
        F.struct(F.lit("delivery_mode").alias("key"), F.lit(b"persistent").cast("binary").alias("value")),
    )
    return messages.withColumn("headers", headers)


def route(messages: DataFrame, routes=ROUTES) -> tuple[DataFrame, DataFrame]:
    """Split messages (with a `topic` column) into (routed, unroutable) by exact topic match."""
    known = F.col("topic").isin(*routes)
    return messages.where(known), messages.where(~known | F.col("topic").isNull())


def write_messages(messages: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write messages grouped by topic (one directory per topic) as JSON lines with headers."""
    with_headers(messages).write.mode(mode).partitionBy("topic").json(path)
