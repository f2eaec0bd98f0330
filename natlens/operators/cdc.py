"""Change data capture for the mapping and whitelist tables.

The row-level change log carries (table, action, row id, before image, after
image). Consumers only care about inserts, updates and deletes of the mapping
(``cgnat_table``) and whitelist (``whitelist_table``) tables; events carry the
new row for inserts and updates and the removed row for deletes. Short row
images (fewer logged columns than the table has) are skipped for events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natlens.functions.ipaddr import ip_decode
from natlens.schemas import ROUTE_BOOTSTRAP_CGNAT, ROUTE_BOOTSTRAP_WHITELIST
from natlens.operators.joins import broadcast_if_small

CDC_TABLES = ("cgnat_table", "whitelist_table")
CDC_ACTIONS = ("insert", "update", "delete")
MIN_COLUMNS = {"cgnat_table": 5, "whitelist_table": 2}
MAPPING_VALUES = ["private_ip", "public_ip", "start_port", "end_port"]


def image() -> Column:
    """The row image an event carries: after for insert/update, before for delete."""
    return F.when(F.col("action") == "delete", F.col("before")).otherwise(F.col("after"))


def classified(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("table_name").isin(*CDC_TABLES) & F.col("action").isin(*CDC_ACTIONS))


def cdc_classify(changes: DataFrame) -> DataFrame:
    return classified(changes).select("change_id", "event_time", "table_name", "action", "row_id")


def _complete(changes: DataFrame, table: str) -> DataFrame:
    return classified(changes).where((F.col("table_name") == table) & (F.col("n_cols") >= MIN_COLUMNS[table]))


def cgnat_events(changes: DataFrame) -> DataFrame:
    """Mapping events with decoded addresses (plus event_time for ordering)."""
    img = image()
    return _complete(changes, "cgnat_table").select(
        "change_id", "event_time", "action", F.col("row_id").alias("ID"),
        ip_decode(img.getField("private_ip")).alias("PrivateIP"),
        ip_decode(img.getField("public_ip")).alias("PublicIP"),
        img.getField("start_port").alias("StartPort"), img.getField("end_port").alias("EndPort"))


def cdc_cgnat_event(changes: DataFrame) -> DataFrame:
    return cgnat_events(changes).drop("event_time")


def cdc_whitelist_event(changes: DataFrame) -> DataFrame:
    return _complete(changes, "whitelist_table").select(
        "change_id", "action", F.col("row_id").alias("ID"), image().getField("msisdn").alias("MSISDN"))


def _envelope(table: str, data: Column) -> Column:
    return F.to_json(F.struct(F.lit(table).alias("table"), F.col("action").alias("action"), data.alias("data")),
                     {"ignoreNullFields": "false"})


def change_messages(changes: DataFrame) -> DataFrame:
    """change_id, topic, action, value: change events wrapped in their JSON envelope."""
    c = cdc_cgnat_event(changes).select(
        "change_id", F.lit(ROUTE_BOOTSTRAP_CGNAT).alias("topic"), "action",
        _envelope("cgnat_table", F.struct("ID", "PrivateIP", "PublicIP", "StartPort", "EndPort")).alias("value"))
    w = cdc_whitelist_event(changes).select(
        "change_id", F.lit(ROUTE_BOOTSTRAP_WHITELIST).alias("topic"), "action",
        _envelope("whitelist_table", F.struct("ID", "MSISDN")).alias("value"))
    return c.unionByName(w)


def cdc_publish(changes: DataFrame) -> DataFrame:
    return change_messages(changes).select("change_id", "topic", "value")


def cdc_snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Insert/update/delete events that turn snapshot `before` into `after` (matched on id, raw bytes)."""
    b = before.select("id", *[F.col(c).alias(f"b_{c}") for c in MAPPING_VALUES], F.lit(True).alias("_b"))
    a = after.select("id", *[F.col(c).alias(f"a_{c}") for c in MAPPING_VALUES], F.lit(True).alias("_a"))
    j = b.join(a, "id", "full_outer")
    differs = F.lit(False)
    for c in MAPPING_VALUES:
        differs = differs | ~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
    action = (F.when(F.col("_b").isNull(), F.lit("insert"))
              .when(F.col("_a").isNull(), F.lit("delete"))
              .when(differs, F.lit("update")))
    values = [F.when(F.col("_a").isNull(), F.col(f"b_{c}")).otherwise(F.col(f"a_{c}")).alias(c)
              for c in MAPPING_VALUES]
    return j.select("id", action.alias("action"), *values).where(F.col("action").isNotNull())


def range_digests(snapshot: DataFrame, ids_per_range: int) -> DataFrame:
    """(id_range, rows, digest) of a mapping snapshot: equal for two snapshots if their rows of the range are."""
    digest = F.sum(F.xxhash64("id", *MAPPING_VALUES).cast("decimal(38,0)"))
    return (snapshot.groupBy(F.floor(F.col("id") / ids_per_range).alias("id_range"))
            .agg(F.count(F.lit(1)).alias("rows"), digest.alias("digest")))


def snapshot_diff_by_ranges(before: DataFrame, after: DataFrame, ids_per_range: int = 64, fan_out: int = 64) -> DataFrame:
    """The events of :func:`cdc_snapshot_diff`, for snapshots that are mostly equal.

    Ranges of ids are compared by digest, first `fan_out` ranges at a time and
    then, where these differ, one by one. Only rows of ranges that differ are
    joined. Every id must be set.
    """
    def parts(digests: DataFrame) -> DataFrame:
        return (digests.groupBy(F.floor(F.col("id_range") / fan_out).alias("id_range"))
                .agg(F.sum("rows").alias("rows"), F.sum("digest").alias("digest")))

    def differing(left: DataFrame, right: DataFrame) -> DataFrame:
        counted = left.select("*", F.lit(1).alias("side")).unionAll(right.select("*", F.lit(-1)))
        return (counted.groupBy("id_range").agg(F.sum(F.col("rows") * F.col("side")).alias("rows"),
                                                F.sum(F.col("digest") * F.col("side")).alias("digest"))
                .where("rows <> 0 or digest <> 0").select("id_range"))

    sides = [range_digests(snapshot, ids_per_range).checkpoint() for snapshot in (before, after)]
    above = differing(*map(parts, sides)).withColumnRenamed("id_range", "part")
    open_sides = [side.join(above, F.floor(side["id_range"] / fan_out) == above["part"], "left_semi") for side in sides]
    ranges = broadcast_if_small(differing(*open_sides).checkpoint())
    changed = [snapshot.join(ranges, F.floor(snapshot["id"] / ids_per_range) == ranges["id_range"], "left_semi")
               for snapshot in (before, after)]
    return cdc_snapshot_diff(*changed)


def cdc_apply(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Fold the mapping change log onto `snapshot`: per id only the last change counts.

    The last change per id is found with max_by over (event_time, change_id),
    an aggregation that combines map-side, so no id's history is sorted whole.
    """
    img = image()
    events = _complete(changes, "cgnat_table").select(
        F.col("row_id").alias("id"), "event_time", "change_id", "action",
        *[img.getField(c).alias(c) for c in MAPPING_VALUES]).where(F.col("id").isNotNull())
    last = (events.groupBy("id")
            .agg(F.max_by(F.struct("action", *MAPPING_VALUES), F.struct("event_time", "change_id")).alias("_l"))
            .select("id", "_l.*"))
    untouched = snapshot.select("id", *MAPPING_VALUES).join(last.select("id"), "id", "left_anti")
    upserts = last.where(F.col("action") != "delete").select("id", *MAPPING_VALUES)
    return untouched.unionByName(upserts)
