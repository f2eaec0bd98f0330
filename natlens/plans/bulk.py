"""Bulk lookup and audit jobs joining sessions with the whitelist, mappings and users."""

from pyspark.sql import DataFrame, SparkSession

from natlens.operators import bulk as ops
from natlens.plans.sqltext import ip_decode_sql
from natlens.sources import read_table


def whitelist_check_bulk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.whitelist_check_bulk(read_table(spark, tables_dir, "subscriber_sessions"),
                                    read_table(spark, tables_dir, "msisdn_whitelist"))


def cgnat_lookup_bulk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cgnat_lookup_bulk(read_table(spark, tables_dir, "subscriber_sessions"),
                                 read_table(spark, tables_dir, "nat_mappings"))


def session_find_bulk(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return ops.session_find_bulk(read_table(spark, tables_dir, "subscriber_sessions"),
                                 read_table(spark, tables_dir, "msisdn_whitelist"), n)


def alarm_with_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.alarm_with_user(read_table(spark, tables_dir, "alarms"), read_table(spark, tables_dir, "console_users"))


def chk_fk_alarm_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    from natlens.operators.integrity import fk_alarm_user
    return fk_alarm_user(read_table(spark, tables_dir, "alarms"), read_table(spark, tables_dir, "console_users"))


def session_wl_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.session_wl_audit(read_table(spark, tables_dir, "subscriber_sessions"),
                                read_table(spark, tables_dir, "msisdn_whitelist"))


def session_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.session_attribution(read_table(spark, tables_dir, "subscriber_sessions"))


def whitelist_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitelist entries that are probably mistyped, with the subscriber they were meant for."""
    return ops.whitelist_near_misses(read_table(spark, tables_dir, "msisdn_whitelist"),
                                     read_table(spark, tables_dir, "subscriber_sessions"))


# ------------------------------------------------------ equivalent SQL

WHITELIST_CHECK_BULK_SQL = (
    "SELECT s.msisdn, (w.msisdn IS NOT NULL) AS is_whitelisted FROM (SELECT DISTINCT msisdn FROM subscriber_sessions) s "
    "LEFT JOIN (SELECT DISTINCT msisdn FROM msisdn_whitelist) w ON s.msisdn = w.msisdn"
)

CGNAT_LOOKUP_BULK_SQL = (
    f"SELECT s.id, s.session_id, s.private_ip, m.id AS mapping_id, m.public_ip, m.start_port, m.end_port "
    f"FROM (SELECT id, session_id, {ip_decode_sql('private_ip')} AS private_ip FROM subscriber_sessions) s "
    f"JOIN (SELECT id, {ip_decode_sql('private_ip')} AS private_ip, {ip_decode_sql('public_ip')} AS public_ip, "
    "start_port, end_port FROM nat_mappings) m ON s.private_ip = m.private_ip AND s.private_ip <> ''"
)

SESSION_FIND_BULK_SQL = (
    "SELECT msisdn, rank, id, session_id, end_time, packets FROM ("
    "SELECT s.msisdn, row_number() OVER (PARTITION BY s.msisdn ORDER BY s.end_time DESC, s.id DESC) AS rank, "
    "s.id, s.session_id, s.end_time, s.packets FROM subscriber_sessions s "
    "WHERE s.msisdn IN (SELECT msisdn FROM msisdn_whitelist)) WHERE rank <= 5"
)

ALARM_WITH_USER_SQL = (
    "SELECT a.id, a.alarm_id, a.site, a.severity, a.status, a.updated_by, u.username FROM alarms a "
    "LEFT JOIN (SELECT id, min(username) AS username FROM console_users GROUP BY id) u ON a.updated_by = u.id"
)

CHK_FK_ALARM_USER_SQL = (
    "SELECT a.id, a.alarm_id, a.updated_by FROM alarms a "
    "WHERE NOT EXISTS (SELECT 1 FROM console_users u WHERE u.id = a.updated_by)"
)

SESSION_WL_AUDIT_SQL = (
    "SELECT DISTINCT s.id, s.session_id, s.msisdn, s.end_time, s.wl_status, "
    "(s.msisdn IN (SELECT msisdn FROM msisdn_whitelist WHERE msisdn IS NOT NULL)) AS whitelisted_now "
    "FROM subscriber_sessions s "
    "WHERE s.wl_status IS DISTINCT FROM (s.msisdn IN (SELECT msisdn FROM msisdn_whitelist WHERE msisdn IS NOT NULL))"
)

SESSION_ATTRIBUTION_SQL = (
    f"WITH s AS (SELECT DISTINCT id, session_id, msisdn, {ip_decode_sql('public_ip')} AS public_ip, start_port, "
    "end_port, start_time, end_time FROM subscriber_sessions "
    "WHERE public_ip IS NOT NULL AND start_port IS NOT NULL AND end_port IS NOT NULL), "
    "p AS (SELECT id AS probe_id, public_ip, start_port AS port, end_time AS at FROM s) "
    "SELECT p.probe_id, p.public_ip, p.port, p.at, count(m.id) AS matches, "
    "arg_max(m.msisdn, (m.start_time, -m.id)) AS msisdn, arg_max(m.session_id, (m.start_time, -m.id)) AS session_id "
    "FROM p LEFT JOIN s m ON m.public_ip = p.public_ip AND m.start_port <= p.port AND p.port <= m.end_port "
    "AND m.start_time <= p.at AND p.at <= m.end_time "
    "GROUP BY p.probe_id, p.public_ip, p.port, p.at"
)


def session_attribution_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who held the address and port of each abuse report during its period, with the overlap."""
    return ops.session_attribution_window(read_table(spark, tables_dir, "subscriber_sessions"),
                                          read_table(spark, tables_dir, "abuse_reports"))


SESSION_ATTRIBUTION_WINDOW_SQL = (
    f"WITH s AS (SELECT DISTINCT id, session_id, msisdn, start_time, end_time, {ip_decode_sql('public_ip')} AS ip, "
    "start_port, end_port FROM subscriber_sessions WHERE public_ip IS NOT NULL), "
    "r AS (SELECT DISTINCT * FROM abuse_reports) "
    "SELECT report_id, id, session_id, msisdn, start_time, end_time, greatest(start_time, from_time) AS overlap_start, "
    "least(end_time, to_time) AS overlap_end FROM r JOIN s ON r.public_ip = s.ip AND port BETWEEN start_port AND end_port "
    "AND start_time <= to_time AND from_time <= end_time AND start_time <= end_time AND from_time <= to_time"
)

WHITELIST_NEAR_MISSES_SQL = """
WITH subscribers AS (SELECT DISTINCT msisdn FROM subscriber_sessions WHERE msisdn IS NOT NULL),
unused AS (SELECT id, msisdn FROM msisdn_whitelist WHERE msisdn NOT IN (SELECT msisdn FROM subscribers)),
unlisted AS (SELECT msisdn FROM subscribers
             WHERE msisdn NOT IN (SELECT msisdn FROM msisdn_whitelist WHERE msisdn IS NOT NULL))
SELECT u.id, u.msisdn, count(*) AS candidates, CASE WHEN count(*) = 1 THEN min(s.msisdn) END AS subscriber
FROM unused u JOIN unlisted s ON levenshtein(u.msisdn, s.msisdn) = 1 GROUP BY u.id, u.msisdn"""
