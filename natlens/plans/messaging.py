"""Change-event and publishing jobs: change log events, snapshots, bootstrap messages, routing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natlens.operators import cdc
from natlens.operators import publish as pub
from natlens.plans.sqltext import ip_decode_sql
from natlens.session import new_work_dir
from natlens.sources import read_table, table_path
from natlens.sources.streams import read_changes_stream
from natlens.streaming.changes import start_change_publisher


def _changes(spark, tables_dir):
    return read_table(spark, tables_dir, "row_changes")


def cdc_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.cdc_classify(_changes(spark, tables_dir))


def cdc_cgnat_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.cdc_cgnat_event(_changes(spark, tables_dir))


def cdc_whitelist_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.cdc_whitelist_event(_changes(spark, tables_dir))


def cdc_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.cdc_publish(_changes(spark, tables_dir))


def cdc_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.cdc_snapshot_diff(read_table(spark, tables_dir, "nat_mappings"),
                                 read_table(spark, tables_dir, "nat_mappings_later"))


def cdc_snapshot_diff_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same events for snapshots that are mostly equal: only ids in ranges whose digests differ are joined."""
    return cdc.snapshot_diff_by_ranges(read_table(spark, tables_dir, "nat_mappings"),
                                       read_table(spark, tables_dir, "nat_mappings_later"))


def cdc_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.cdc_apply(read_table(spark, tables_dir, "nat_mappings"), _changes(spark, tables_dir))


def mapping_change_stream(spark: SparkSession, tables_dir: str, start_after: int | None = None,
                          work_dir: str | None = None) -> DataFrame:
    """Publish change events as a stream (exactly once via checkpoint) and return what was published."""
    work = work_dir or new_work_dir(spark, "change-stream")
    stream = read_changes_stream(spark, table_path(tables_dir, "row_changes"))
    query = start_change_publisher(stream, f"{work}/messages", f"{work}/_checkpoint", start_after)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    published = spark.read.schema("change_id bigint, topic string, action string, value string").parquet(f"{work}/messages")
    return published.select("change_id", "topic", "action", "value")


def pub_cgnat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pub.cgnat_messages(read_table(spark, tables_dir, "nat_mappings"))


def pub_whitelist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pub.whitelist_messages(read_table(spark, tables_dir, "msisdn_whitelist"))


def bootstrap_publish(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every mapping and whitelist message grouped by topic; return the messages written."""
    out = out_dir or new_work_dir(spark, "bootstrap")
    messages = pub.bootstrap_messages(read_table(spark, tables_dir, "nat_mappings"),
                                      read_table(spark, tables_dir, "msisdn_whitelist"))
    pub.write_messages(messages, out)
    return spark.read.schema("key string, value string, topic string").json(out).select("topic", "key", "value")


def pub_route(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route feed messages by routing key: routed ones written by topic, unroutable ones kept apart."""
    out = out_dir or new_work_dir(spark, "route")
    messages = read_table(spark, tables_dir, "session_feed").select(
        "seq", F.col("routing_key").alias("topic"), F.col("body").alias("value"))
    routed, unroutable = pub.route(messages)
    pub.write_messages(routed, f"{out}/routed")
    unroutable.write.parquet(f"{out}/unroutable")
    flags = messages.select("seq", "topic", F.col("topic").isin(*pub.ROUTES).alias("routed"))
    return flags.select("seq", "topic", F.coalesce("routed", F.lit(False)).alias("routed"))


# ------------------------------------------------------ equivalent SQL

_CDC_FILTER = ("table_name IN ('cgnat_table', 'whitelist_table') AND action IN ('insert', 'update', 'delete')")

CDC_CLASSIFY_SQL = f"SELECT change_id, event_time, table_name, action, row_id FROM row_changes WHERE {_CDC_FILTER}"

_IMG = "(CASE WHEN action = 'delete' THEN before ELSE after END)"

CDC_CGNAT_EVENT_SQL = (
    f"SELECT change_id, action, row_id AS \"ID\", {ip_decode_sql(_IMG + '.private_ip')} AS \"PrivateIP\", "
    f"{ip_decode_sql(_IMG + '.public_ip')} AS \"PublicIP\", {_IMG}.start_port AS \"StartPort\", "
    f"{_IMG}.end_port AS \"EndPort\" FROM row_changes WHERE {_CDC_FILTER} AND table_name = 'cgnat_table' "
    "AND n_cols >= 5"
)

CDC_WHITELIST_EVENT_SQL = (
    f"SELECT change_id, action, row_id AS \"ID\", {_IMG}.msisdn AS \"MSISDN\" FROM row_changes "
    f"WHERE {_CDC_FILTER} AND table_name = 'whitelist_table' AND n_cols >= 2"
)

CDC_SNAPSHOT_DIFF_SQL = (
    "SELECT coalesce(a.id, b.id) AS id, CASE WHEN b.id IS NULL THEN 'insert' WHEN a.id IS NULL THEN 'delete' "
    "ELSE 'update' END AS action, "
    "CASE WHEN a.id IS NULL THEN b.private_ip ELSE a.private_ip END AS private_ip, "
    "CASE WHEN a.id IS NULL THEN b.public_ip ELSE a.public_ip END AS public_ip, "
    "CASE WHEN a.id IS NULL THEN b.start_port ELSE a.start_port END AS start_port, "
    "CASE WHEN a.id IS NULL THEN b.end_port ELSE a.end_port END AS end_port "
    "FROM nat_mappings b FULL OUTER JOIN nat_mappings_later a ON a.id = b.id "
    "WHERE a.id IS NULL OR b.id IS NULL OR a.private_ip IS DISTINCT FROM b.private_ip "
    "OR a.public_ip IS DISTINCT FROM b.public_ip OR a.start_port IS DISTINCT FROM b.start_port "
    "OR a.end_port IS DISTINCT FROM b.end_port"
)

CDC_APPLY_SQL = (
    f"WITH e AS (SELECT row_id AS id, event_time, change_id, action, {_IMG}.private_ip AS private_ip, "
    f"{_IMG}.public_ip AS public_ip, {_IMG}.start_port AS start_port, {_IMG}.end_port AS end_port "
    f"FROM row_changes WHERE {_CDC_FILTER} AND table_name = 'cgnat_table' AND n_cols >= 5 AND row_id IS NOT NULL), "
    "l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time DESC, change_id DESC) "
    "AS rn FROM e) WHERE rn = 1) "
    "SELECT id, private_ip, public_ip, start_port, end_port FROM nat_mappings WHERE id NOT IN (SELECT id FROM l) "
    "UNION ALL SELECT id, private_ip, public_ip, start_port, end_port FROM l WHERE action <> 'delete'"
)

PUB_ROUTE_SQL = (
    "SELECT seq, routing_key AS topic, coalesce(routing_key IN ('session.start', 'session.stop', 'session.final', "
    "'session.stats', 'bootstrap.cgnat', 'bootstrap.whitelist'), false) AS routed FROM session_feed"
)
