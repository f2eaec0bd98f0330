"""Values that nearly fit a format: each is handled by a stated rule, and none stops a job."""

from datetime import datetime

from pyspark.sql import functions as F

from natlens.functions import hours, ipaddr
from natlens.plans import partitions

GOOD = ('{"AccountSessionID":"a","CallingStationID":"92300","PortStart":12,"SessionStart":"2026-04-01T00:00:00Z",'
        '"SessionEnd":"2026-04-01T01:00:00+05:00","ExtraAVPs":[{"Type":1,"Len":3,"Value":"QUJD"}]}')
# Deliberately damaged copies of the good message, made up for this test, with the reason each must get.
BAD = {
    GOOD.replace("QUJD", "A"): "bad_type",
    GOOD.replace("QUJD", "QUJD="): "bad_type",
    GOOD + " xyz": "not_json",
    GOOD + GOOD: "not_json",
    GOOD + "}": "not_json",
    GOOD + ',"x":{}': "not_json",
    GOOD.replace(":12,", ":12.0,"): "bad_type",
    GOOD.replace("+05:00", "+99:99"): "bad_time",
    GOOD.replace("00:00:00Z", "00:00:00Z\\n"): "bad_time",
    "": "not_json",
}


def test_a_final_newline_is_part_of_the_value(spark):
    texts = spark.createDataFrame([("167772165\n",), ("10.0.0.55\n",), ("p2026040100\n",)], "t string")
    rows = texts.select(ipaddr.ip_decode(F.col("t").cast("binary")).alias("decoded"), ipaddr.ip_to_int("t").alias("number"),
                        ipaddr.ip_form(F.col("t").cast("binary")).alias("form"), hours.partition_bound("t").alias("bound"), "t").collect()
    assert all(r.decoded == r.t and r.number is None and r.form == "other" and r.bound is None for r in rows)


def test_one_catalog_serves_the_next_maintenance_run(spark, sf_small, tmp_path):
    def names(folder):
        return {r.partition_name for r in spark.read.parquet(f"{folder}/catalog").collect()}

    now = datetime(2026, 4, 20, 2, 15)
    missing = {r.partition_name: r.out_of_order for r in partitions.session_partition_sync(spark, sf_small, now).collect()}
    partitions.maintenance_entry(spark, sf_small, now, out_dir=str(tmp_path / "m")).collect()
    after = names(tmp_path / "m")
    removed = {r.partition_name for r in spark.read.parquet(f"{tmp_path}/m/catalog_removed").collect()}
    old = {r.partition_name for r in spark.read.parquet(f"{sf_small}/session_partitions.parquet").collect()}
    assert removed and after == (old | {name for name, late in missing.items() if not late}) - removed
