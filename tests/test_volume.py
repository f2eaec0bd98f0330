"""Session volume and activity per hour, against plain SQL and exact counts."""

import datetime as dt

import duckdb
import pytest

from natlens.operators.volume import VOLUME_DROPS_SQL, volume_drops
from natlens.plans import analytics
from natlens.sources import read_table
from oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drops_equal_plain_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same_rows(volume_drops(read_table(spark, path, "subscriber_sessions")), path, VOLUME_DROPS_SQL)


def test_a_half_lost_day_is_found_and_quiet_nights_are_not(spark):
    start, rows = dt.datetime(2026, 3, 1), []
    for hour in range(24 * 14):
        at = start + dt.timedelta(hours=hour)
        usual = 40 if 6 <= at.hour < 22 else 2
        lost = at >= dt.datetime(2026, 3, 10, 8) and at < dt.datetime(2026, 3, 10, 20)
        for site in ("x", "y"):
            rows += [(hour * 1000 + i, site, at) for i in range(usual // 2 if lost and site == "x" else usual)]
    found = volume_drops(spark.createDataFrame(rows, "id long, site string, end_time timestamp_ntz")).collect()
    assert [r.site for r in found] == ["x"]
    assert dt.datetime(2026, 3, 10, 8) < found[0].drop_from <= dt.datetime(2026, 3, 10, 14)
    assert found[0].drop_to >= dt.datetime(2026, 3, 10, 20) and found[0].sessions < 0.8 * found[0].expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_subscribers_are_close_to_exact_counts(spark, data_root, folder, tmp_path):
    table = f"'{data_root}/{folder}/subscriber_sessions.parquet'"
    exact = {day: counts for day, *counts in duckdb.sql(f"""
        WITH d AS (SELECT DISTINCT end_time::DATE AS day, msisdn FROM {table})
        SELECT a.day, count(DISTINCT b.msisdn) FILTER (WHERE b.day > a.day - 7), count(DISTINCT b.msisdn)
        FROM (SELECT DISTINCT day FROM d) a JOIN d b ON b.day BETWEEN a.day - 29 AND a.day GROUP BY a.day""").fetchall()}
    found = analytics.active_subscribers_rolling(spark, f"{data_root}/{folder}", str(tmp_path)).collect()
    assert {r.end_date for r in found} == set(exact) and len(found) == len(exact)
    for row in found:
        for estimate, true in zip((row.active_7d, row.active_30d), exact[row.end_date]):
            assert abs(estimate - true) <= max(2, 0.05 * true)


def test_forecast_beats_repeating_last_week(spark, sf_mid, tmp_path):
    rows = analytics.session_volume_forecast(spark, sf_mid, work_dir=str(tmp_path)).collect()
    sites = {r.site for r in rows}
    assert len(rows) == 168 * len(sites) == len({(r.site, r.hour) for r in rows}) and all(r.forecast >= 0 for r in rows)
    true = dict(((site, hour), n) for site, hour, n in duckdb.sql(f"""
        SELECT site, date_trunc('hour', end_time), count(*) FROM (SELECT DISTINCT * FROM '{sf_mid}/subscriber_sessions.parquet')
        WHERE site IS NOT NULL GROUP BY ALL""").fetchall())
    assert all(r.sessions == true.get((r.site, r.hour), 0) for r in rows)
    plain = sum(abs(true.get((r.site, r.hour - dt.timedelta(days=7)), 0) - r.sessions) for r in rows)
    report = spark.read.parquet(f"{tmp_path}/errors").first()
    assert report.plain_error == plain and report.error == pytest.approx(sum(abs(r.forecast - r.sessions) for r in rows))
    assert report.error <= 0.9 * plain
