"""Jobs on past states: mappings over time, and sessions that disagree with the mapping of their time."""

from pyspark.sql import DataFrame, SparkSession

from natlens.operators import history as ops
from natlens.plans.bulk import SESSION_ATTRIBUTION_WINDOW_SQL
from natlens.plans.messaging import CDC_CGNAT_EVENT_SQL
from natlens.plans.sqltext import ip_decode_sql
from natlens.sources import read_table


def mapping_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each address mapping held which addresses and ports."""
    return ops.mapping_history(read_table(spark, tables_dir, "nat_mappings"), read_table(spark, tables_dir, "row_changes"))


def session_mapping_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions whose logged public address and ports disagree with the mapping in force when they ended."""
    return ops.session_mapping_audit(read_table(spark, tables_dir, "subscriber_sessions"),
                                     mapping_history(spark, tables_dir))


def abuse_report_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close every abuse complaint: the one subscriber behind it, or why none can be named, and how sound the evidence is."""
    return ops.abuse_report_answers(read_table(spark, tables_dir, "abuse_reports"),
                                    read_table(spark, tables_dir, "subscriber_sessions"),
                                    session_mapping_audit(spark, tables_dir), mapping_history(spark, tables_dir))


# ------------------------------------------------------ equivalent SQL

MAPPING_HISTORY_SQL = (
    "WITH e AS (SELECT id, NULL::TIMESTAMP AS moment, NULL::BIGINT AS change_id, true AS present, "
    f"{ip_decode_sql('private_ip')} AS private_ip, {ip_decode_sql('public_ip')} AS public_ip, start_port, end_port "
    "FROM nat_mappings UNION ALL SELECT \"ID\", event_time, c.change_id, c.action <> 'delete', \"PrivateIP\", \"PublicIP\", "
    f"\"StartPort\", \"EndPort\" FROM ({CDC_CGNAT_EVENT_SQL}) c JOIN row_changes USING (change_id) WHERE \"ID\" IS NOT NULL), "
    "l AS (SELECT id, moment, CASE WHEN present THEN {'a': private_ip, 'b': public_ip, 'c': start_port, 'd': end_port} END "
    "AS held FROM e QUALIFY row_number() OVER (PARTITION BY id, moment ORDER BY change_id DESC NULLS LAST, "
    "private_ip DESC, public_ip DESC, start_port DESC NULLS LAST, end_port DESC NULLS LAST) = 1), "
    "c AS (SELECT * FROM l QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY id ORDER BY moment NULLS FIRST)), "
    "p AS (SELECT *, lead(moment) OVER (PARTITION BY id ORDER BY moment NULLS FIRST) AS valid_to FROM c) "
    "SELECT id, held.a AS private_ip, held.b AS public_ip, held.c AS start_port, held.d AS end_port, moment AS valid_from, "
    "valid_to FROM p WHERE held IS NOT NULL"
)

SESSION_MAPPING_AUDIT_SQL = (
    f"WITH h AS ({MAPPING_HISTORY_SQL}), "
    f"s AS (SELECT DISTINCT id, session_id, msisdn, end_time, {ip_decode_sql('private_ip')} AS private_ip, "
    f"{ip_decode_sql('public_ip')} AS public_ip, start_port, end_port FROM subscriber_sessions "
    "WHERE public_ip IS NOT NULL AND start_port IS NOT NULL AND end_port IS NOT NULL), "
    "j AS (SELECT s.*, h.private_ip IS NOT NULL AS in_force, coalesce(h.public_ip = s.public_ip "
    "AND h.start_port <= s.start_port AND s.end_port <= h.end_port, false) AS agrees FROM s LEFT JOIN h "
    "ON h.private_ip = s.private_ip AND (valid_from IS NULL OR valid_from <= s.end_time) "
    "AND (valid_to IS NULL OR s.end_time < valid_to)) "
    "SELECT id, session_id, msisdn, end_time, private_ip, public_ip, start_port, end_port, bool_or(in_force) AS mapped "
    "FROM j GROUP BY ALL HAVING NOT bool_or(agrees)"
)

ABUSE_REPORT_ANSWERS_SQL = f"""
WITH h AS ({SESSION_ATTRIBUTION_WINDOW_SQL}), weak AS (SELECT id, end_time FROM ({SESSION_MAPPING_AUDIT_SQL})),
c AS (SELECT public_ip, port, from_time, to_time, min(report_id) AS report_id, count(*) AS reports FROM abuse_reports GROUP BY ALL),
f AS (SELECT report_id, count(*) AS sessions, count(weak.id) AS weak_sessions, count(DISTINCT msisdn) AS subscribers,
        min(msisdn) AS msisdn FROM h LEFT JOIN weak ON weak.id = h.id AND weak.end_time = h.end_time GROUP BY report_id)
SELECT report_id, reports, CASE WHEN subscribers = 1 THEN 'identified' WHEN subscribers > 1 THEN 'ambiguous'
  WHEN from_time > to_time THEN 'invalid' WHEN public_ip NOT IN (SELECT public_ip FROM ({MAPPING_HISTORY_SQL})) THEN 'foreign'
  ELSE 'no_session' END AS outcome, CASE WHEN subscribers = 1 THEN msisdn END AS msisdn, coalesce(subscribers, 0),
  coalesce(sessions, 0), coalesce(weak_sessions, 0) FROM c LEFT JOIN f USING (report_id)"""
