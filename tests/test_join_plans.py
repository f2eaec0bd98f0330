"""Joins of tables that grow together: each table moves once, and none is gathered in one place."""

from datetime import datetime as time

import pytest

from natlens.operators.bulk import session_attribution, session_attribution_window
from natlens.operators.history import abuse_report_answers, session_mapping_audit

HISTORY = ("id long, private_ip string, public_ip string, start_port int, end_port int, "
           "valid_from timestamp_ntz, valid_to timestamp_ntz")


@pytest.fixture
def sessions(spark):
    """Two sessions of one address, the first stored twice, in ports 100-199 and 200-299."""
    return spark.range(3).selectExpr(
        "id div 2 AS id", "'s' || id div 2 AS session_id", "'m' || id div 2 AS msisdn", "binary('10.255.255.1') AS private_ip",
        "binary('100.64.0.1') AS public_ip", "int(100 + 100 * (id div 2)) AS start_port", "int(199 + 100 * (id div 2)) AS end_port",
        "timestamp_ntz '2026-03-02 10:30:00' AS start_time", "timestamp_ntz '2026-03-02 12:30:00' AS end_time")


@pytest.fixture
def reports(spark):
    rows = [(1, "100.64.0.1", 150, time(2026, 3, 1), time(2026, 3, 8)), (2, "100.64.0.1", 999, time(2026, 3, 1), time(2026, 3, 8))]
    return spark.createDataFrame(rows, "report_id long, public_ip string, port int, from_time timestamp_ntz, to_time timestamp_ntz")


@pytest.fixture
def history(spark):
    return spark.createDataFrame([(1, "10.255.255.1", "100.64.0.1", 200, 299, None, None)], HISTORY)


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_hours_of_reports_are_not_broadcast(sessions, reports, capsys):
    found = session_attribution_window(sessions, reports)
    assert [(r.report_id, r.id, r.overlap_start) for r in found.collect()] == [(1, 0, time(2026, 3, 2, 10, 30))]
    assert "Broadcast" not in plan_of(found, capsys)


def test_attribution_moves_each_session_and_probe_once(spark, rows_moved):
    """200 made-up sessions of 100 minutes, one a minute on one address, all within six hours."""
    start = "timestamp_ntz '2026-03-02 12:00:00' + make_interval(0, 0, 0, 0, 0, int(id))"
    sessions = spark.range(200).selectExpr(
        "id", "'s' || id AS session_id", "'m' || id AS msisdn", "binary('100.64.0.1') AS public_ip", "100 AS start_port",
        "199 AS end_port", f"{start} AS start_time", f"{start} + INTERVAL 100 MINUTE AS end_time")
    found = session_attribution(sessions)
    assert 400 <= rows_moved(found) < 500
    assert {r.probe_id: r.matches for r in found.collect()} == {i: min(101, 200 - i) for i in range(200)}


def test_attribution_spans_parts_and_counts_copies_once(spark):
    """Made-up sessions of days around short ones, on overlapping port blocks, some stored or asked twice."""
    rows = [(1, 100, 299, time(2026, 3, 1), time(2026, 3, 9)), (2, 100, 199, time(2026, 3, 2), time(2026, 3, 8)),
            (3, 200, 299, time(2026, 3, 4, 11), time(2026, 3, 4, 13)), (3, 200, 299, time(2026, 3, 4, 11), time(2026, 3, 4, 13)),
            (4, 299, 100, time(2026, 3, 1), time(2026, 3, 9))]
    sessions = spark.createDataFrame(rows, "id long, start_port int, end_port int, start_time timestamp_ntz, end_time timestamp_ntz")
    sessions = sessions.selectExpr("*", "'s' || id AS session_id", "'m' || id AS msisdn", "binary('100.64.0.1') AS public_ip")
    asked = [(1, "100.64.0.1", 150, time(2026, 3, 4, 12)), (1, "100.64.0.1", 150, time(2026, 3, 4, 12)),
             (2, "100.64.0.1", 250, time(2026, 3, 4, 12)), (3, "100.64.0.1", 250, time(2026, 3, 5)),
             (4, "100.64.0.1", 300, time(2026, 3, 5)), (5, None, 150, time(2026, 3, 5)), (6, "100.64.0.1", None, time(2026, 3, 5))]
    probes = spark.createDataFrame(asked, "probe_id long, public_ip string, port int, at timestamp_ntz")
    found = sorted((r.probe_id, r.matches, r.session_id) for r in session_attribution(sessions, probes).collect())
    assert found == [(1, 2, "s2"), (2, 2, "s3"), (3, 1, "s1"), (4, 0, None), (5, 0, None), (6, 0, None)]


def test_audit_reads_all_sessions_once(sessions, history, capsys):
    odd = session_mapping_audit(sessions, history)
    assert [(r.id, r.start_port, r.mapped) for r in odd.collect()] == [(0, 100, True)]
    # Only the stored sessions that disagree are looked at again.
    assert "Range (" not in plan_of(odd, capsys)


def test_answers_broadcast_no_table(sessions, reports, history, capsys):
    answers = abuse_report_answers(reports, sessions, session_mapping_audit(sessions, history), history)
    assert sorted((r.report_id, r.outcome, r.msisdn, r.weak_sessions) for r in answers.collect()) == [
        (1, "identified", "m0", 1), (2, "no_session", None, 0)]
    assert "Broadcast" not in plan_of(answers, capsys)
