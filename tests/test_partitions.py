"""Partition planning and retention jobs: SQL agreement, literal vectors and boundaries."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from natlens.functions.hours import partition_bound, wanted_hours
from natlens.operators import partitions as P
from natlens.operators import store as S
from natlens.plans import partitions as J
from oracle import assert_same_rows

CASES = [
    (J.part_bound, J.PART_BOUND_SQL),
    (J.part_missing, J.PART_MISSING_SQL),
    (J.part_assign, J.PART_ASSIGN_SQL),
    (J.part_expired, J.PART_EXPIRED_SQL),
    (J.retention_counts, J.RETENTION_COUNTS_SQL),
    (J.src_partitions, J.SRC_PARTITIONS_SQL),
    (J.session_partition_sync, J.SESSION_PARTITION_SYNC_SQL),
    (J.session_retention_cleanup, J.SESSION_RETENTION_CLEANUP_SQL),
    (J.retention_apply, J.RETENTION_APPLY_SQL),
    (J.session_hourly_store, J.SESSION_HOURLY_STORE_SQL),
    (J.maintenance_entry, J.MAINTENANCE_ENTRY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables), tables, sql)


def test_partition_bound_vectors(spark):
    names = ["p2026051900", "pmax", "p20260519", "p2026133000", "p2026051924", "p2026022900", "P2026051900",
             "p202605190", "p2024022900"]
    df = spark.createDataFrame([(n,) for n in names], "partition_name string")
    got = {r[0]: r[1] for r in df.select("partition_name", partition_bound("partition_name")).collect()}
    assert got["p2026051900"] == datetime(2026, 5, 19, 1, 0, 0)
    assert got["p2024022900"] == datetime(2024, 2, 29, 1, 0, 0)
    for bad in names[1:-1]:
        assert got[bad] is None, bad


def test_wanted_hours_count_depends_on_exact_hour():
    assert len(wanted_hours(datetime(2026, 5, 19, 10, 20), 3)) == 73
    assert len(wanted_hours(datetime(2026, 5, 19, 10, 0), 3)) == 72
    assert len(wanted_hours(datetime(2026, 5, 19, 10, 0), 0)) == 24


def test_every_row_gets_exactly_one_partition(spark, sf_mid):
    assigned = J.part_assign(spark, sf_mid).agg(F.sum("rows")).first()[0]
    total = J._sessions(spark, sf_mid).count()
    assert assigned == total


def test_report_adds_up(spark, sf_mid, tmp_path):
    r = J.session_retention_cleanup(spark, sf_mid, out_dir=str(tmp_path / "ret")).first()
    total = J._sessions(spark, sf_mid).count()
    assert r.dropped_rows + r.deleted_rows + r.kept_rows == total
    kept = S.read_hourly(spark, str(tmp_path / "ret" / "sessions")).count()
    assert kept == r.kept_rows
    removed = spark.read.parquet(str(tmp_path / "ret" / "catalog_removed")).count()
    assert removed == r.dropped_partitions


def test_row_exactly_at_cutoff_is_kept(spark, tmp_path):
    # Session rows made up for the test, around the cutoff.
    rows = [(1, datetime(2026, 3, 6, 2, 15, 0)), (2, datetime(2026, 3, 6, 2, 14, 59)),
            (3, datetime(2026, 3, 6, 1, 0, 0)), (4, datetime(2026, 3, 7, 0, 0, 0))]
    df = spark.createDataFrame(rows, "id long, end_time timestamp_ntz")
    for c in ["session_id", "msisdn", "site", "ipv6"]:
        df = df.withColumn(c, F.lit("x"))
    full = df.select(*[F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)
                       .alias(f.name) for f in J.read_table.__globals__["schemas"].SUBSCRIBER_SESSIONS.fields])
    handle = S.write_hourly(full, str(tmp_path / "store"))
    S.apply_retention(spark, handle, datetime(2026, 3, 6, 2, 15, 0))
    kept = sorted(r.id for r in S.read_hourly(spark, handle).collect())
    assert kept == [1, 4]
    assert S.stored_hours(spark, handle) == ["2026030602", "2026030700"]


def test_retention_zero_keeps_everything(spark, sf_mid, tmp_path):
    kept = J.retention_apply(spark, sf_mid, retention_days=0, out_dir=str(tmp_path / "r0")).count()
    assert kept == J._sessions(spark, sf_mid).count()


def test_invalid_maintenance_parameters_fail_before_reading(spark):
    with pytest.raises(ValueError):
        J.maintenance_entry(spark, "/nonexistent", cleanup_hour=24)
    with pytest.raises(ValueError):
        J.maintenance_entry(spark, "/nonexistent", retention_days=-1)


def test_sync_fails_without_pmax(spark, tmp_path):
    path = tmp_path / "cat"
    spark.createDataFrame([("p2026042000", 1)], "partition_name string, ordinal int").write.parquet(
        str(path / "session_partitions.parquet"))
    with pytest.raises(ValueError):
        J.session_partition_sync(spark, str(path))


def test_time_filter_prunes_hours(spark, sf_mid, tmp_path):
    handle = S.write_hourly(J._sessions(spark, sf_mid), str(tmp_path / "h"))
    q = S.session_range_stored(S.read_hourly(spark, handle), datetime(2026, 4, 10), datetime(2026, 4, 10, 23, 59, 59))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(end_hour" in plan
    assert q.count() == P.hourly_counts(J._sessions(spark, sf_mid)).where(
        F.col("hour").between(datetime(2026, 4, 10), datetime(2026, 4, 10, 23))).agg(F.sum("rows")).first()[0]


def test_each_hour_folder_holds_only_its_hour(spark, sf_small, tmp_path):
    handle = S.write_hourly(J._sessions(spark, sf_small), str(tmp_path / "h"))
    stored = S.read_hourly(spark, handle)
    wrong = stored.where(F.date_format("end_time", "yyyyMMddHH") != F.col("end_hour")).count()
    assert wrong == 0
    original = J._sessions(spark, sf_small)
    assert sorted(repr(r) for r in stored.drop("end_hour").collect()) == sorted(repr(r) for r in original.collect())


def test_maintenance_outside_cleanup_hour_skips_retention(spark, sf_mid, tmp_path):
    row = J.maintenance_entry(spark, sf_mid, now=datetime(2026, 4, 20, 5, 30), out_dir=str(tmp_path / "m")).first()
    assert row.retention_ran is False
    assert (row.dropped_partitions, row.deleted_rows) == (0, 0)
    assert row.missing_partitions > 0
    assert not (tmp_path / "m" / "retention").exists()


def test_far_partition_names_cost_no_more_than_near_ones(spark):
    hours = spark.createDataFrame([(datetime(2026, 3, 1, h), h) for h in (0, 1, 2)], "hour timestamp_ntz, rows int")
    catalog = spark.createDataFrame([("p2026030100",), ("p9998123122",), ("pmax",)], "partition_name string")
    named = {row.rows: row.partition_name for row in P.assign_hours(hours, catalog).collect()}
    assert named == {0: "p2026030100", 1: "p9998123122", 2: "p9998123122"}
