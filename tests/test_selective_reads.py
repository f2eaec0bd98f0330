"""Jobs that read or shuffle only the part of a table that matters: subscriber lookups and snapshot comparison."""

import duckdb
import pytest
from pyspark.sql import functions as F

from natlens.functions.ipaddr import ip_is_v4
from natlens.operators import cdc, lookups, mapping_store, store
from natlens.sources import read_table


def scanned_rows(df):
    """Rows that the file scan of an executed plan put out."""
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()

    def scans(node):
        if node.nodeName().startswith("Scan parquet"):
            yield node.metrics().apply("numOutputRows").value()
        if node.nodeName().startswith(("ShuffleQueryStage", "ResultQueryStage")):
            yield from scans(node.plan())
        children = node.children()
        for i in range(children.size()):
            yield from scans(children.apply(i))

    return sum(scans(plan))


def test_a_lookup_in_the_store_reads_few_rows_and_loses_none(spark, sf_mid, tmp_path):
    sessions = read_table(spark, sf_mid, "subscriber_sessions")
    handle = store.write_hourly(sessions, str(tmp_path / "store"), lookup="msisdn")
    stored = store.read_hourly(spark, handle)
    table = f"'{sf_mid}/subscriber_sessions.parquet'"
    counts = duckdb.sql(f"SELECT msisdn, count(*) FROM {table} GROUP BY 1 ORDER BY count(*) DESC, 1").fetchall()
    total, typical = sessions.count(), counts[len(counts) // 2]
    for msisdn, rows in [typical, counts[40], ("no such number", 0)]:
        assert lookups.session_find_msisdn(stored, msisdn).count() == rows
        # Measured without the order, for which Spark reads the rows twice.
        found = stored.where(F.col("msisdn") == msisdn)
        assert len(found.collect()) == rows
        # Files of hours without the subscriber are skipped by their statistics, dictionaries and Bloom filters.
        same_hours = duckdb.sql(f"""SELECT count(*) FROM {table} WHERE date_trunc('hour', end_time) IN
            (SELECT date_trunc('hour', end_time) FROM {table} WHERE msisdn = '{msisdn}')""").fetchall()[0][0]
        assert rows <= scanned_rows(found) <= same_hours
        assert msisdn == counts[40][0] or scanned_rows(found) < 0.05 * total


@pytest.mark.parametrize("side, search", [("private_ip", lookups.cgnat_find_private), ("public_ip", lookups.cgnat_find_public)])
def test_an_address_lookup_in_the_store_reads_few_mappings_and_loses_none(spark, sf_mid, tmp_path, side, search):
    # Half of the mappings get one common address, in two of its byte forms.
    common = F.when(F.col("id") % 4 == 0, F.lit(b"10.9.9.99")).when(F.col("id") % 4 == 1, F.lit(bytes([10, 9, 9, 99])))
    mappings = read_table(spark, sf_mid, "nat_mappings").withColumn(side, F.coalesce(common, side)).cache()
    path = str(tmp_path / "store")
    mapping_store.write_by_address(mappings, path)
    total = mappings.count()
    usual = [r[0] for r in lookups.cgnat_rows(mappings).where(ip_is_v4(side)).groupBy(side).count()
             .orderBy("count", side).limit(3).collect()]
    for ip in [*usual, "10.9.9.99", "203.0.113.77", "2001:db8::1"]:
        found = mapping_store.find_by_address(spark, path, side, ip)
        rows = found.collect()
        assert sorted(rows) == sorted(search(mappings, ip).collect())
        assert scanned_rows(found) < len(rows) + 0.1 * total
    assert len(mapping_store.find_by_address(spark, path, side, "10.9.9.99").inputFiles()) > 8
    with pytest.raises(ValueError):
        mapping_store.find_by_address(spark, path, side, "10.9.9.099")


def test_range_digests_find_every_change_and_skip_equal_ranges(spark, sf_mid):
    before = read_table(spark, sf_mid, "nat_mappings")
    some = F.col("id") % 701
    after = (before.where(some != 3).withColumn("end_port", F.when(some == 5, F.lit(None)).otherwise(F.col("end_port")))
             .unionByName(before.limit(2).withColumn("id", F.col("id") + 10_000_000)))
    for other in (after, before, before.limit(0)):
        found = cdc.snapshot_diff_by_ranges(before, other, 16, 8)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, cdc.cdc_snapshot_diff(before, other).collect()))
        assert sorted(map(repr, cdc.snapshot_diff_by_ranges(other, before).collect())) == sorted(
            map(repr, cdc.cdc_snapshot_diff(other, before).collect()))
