"""Usage and operations analytics jobs over sessions and alarms."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from natlens.operators import activity, sweep, volume
from natlens.operators import analytics as ops
from natlens.operators.graph import subscriber_ip_components as _components
from natlens.plans.sqltext import ip_decode_sql
from natlens.session import new_work_dir
from natlens.sources import read_table


def _sessions(spark, tables_dir):
    return read_table(spark, tables_dir, "subscriber_sessions")


def top_subscribers_packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_subscribers_packets(_sessions(spark, tables_dir))


def subscriber_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.subscriber_distinct_approx(_sessions(spark, tables_dir))


def session_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.session_duration_quantiles(_sessions(spark, tables_dir))


def public_ip_concurrency_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.public_ip_concurrency_peak(_sessions(spark, tables_dir))


def session_chains(spark: SparkSession, tables_dir: str, gap_seconds: int = 300) -> DataFrame:
    return ops.session_chains(_sessions(spark, tables_dir), gap_seconds)


def subscriber_address_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address-pair usage periods of every subscriber."""
    return ops.subscriber_address_history(_sessions(spark, tables_dir))


def session_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.session_hourly_volume(_sessions(spark, tables_dir))


def subscriber_ip_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _components(_sessions(spark, tables_dir))


def active_subscribers_rolling(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Weekly and monthly active subscribers of every day, from hourly summaries that are stored first."""
    path = f"{work_dir or new_work_dir(spark, 'activity')}/summaries"
    activity.write_summaries(_sessions(spark, tables_dir), path)
    return activity.active_subscribers(activity.read_summaries(spark, path))


def subscriber_site_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers at two sites at once: a sign of a cloned SIM card or of mixed-up session logs."""
    return sweep.subscriber_site_overlap(_sessions(spark, tables_dir))


def block_downtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly service-level figure: how long each equipment block was impaired by critical alarms."""
    return sweep.block_downtime(read_table(spark, tables_dir, "alarms"), read_table(spark, tables_dir, "alarm_status_log"))


def session_volume_forecast(spark: SparkSession, tables_dir: str, now: datetime = datetime(2026, 4, 13),
                            work_dir: str | None = None) -> DataFrame:
    """Hourly sessions of each site for the coming week. The total error, where known, is written to ``errors/``."""
    sessions = _sessions(spark, tables_dir)
    forecast, errors = volume.forecast_errors(volume.volume_forecast(sessions, now), sessions)
    errors.write.parquet(f"{work_dir or new_work_dir(spark, 'forecast')}/errors")
    return forecast


def alarm_repair_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from raise to final resolution of alarms, per site and severity."""
    return ops.alarm_repair_time(read_table(spark, tables_dir, "alarms"), read_table(spark, tables_dir, "alarm_status_log"))


def alarm_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.alarm_backlog(read_table(spark, tables_dir, "alarms"))


def alarm_reraised(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.alarm_reraised(read_table(spark, tables_dir, "alarms"))


def alarm_session_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and failed sessions at each alarm's site in the hour before and after it was raised."""
    return ops.alarm_session_impact(read_table(spark, tables_dir, "alarms"),
                                    read_table(spark, tables_dir, "subscriber_sessions"))


# ------------------------------------------------------ equivalent SQL

ALARM_SESSION_IMPACT_SQL = (
    "WITH s AS (SELECT DISTINCT id, end_time, site, public_ip IS NULL AS failed FROM subscriber_sessions), "
    "a AS (SELECT row_number() OVER () AS n, id, site, severity, time_raised FROM alarms "
    "WHERE site IS NOT NULL AND time_raised IS NOT NULL) "
    "SELECT a.id, a.site, a.severity, time_raised, count(*) FILTER (WHERE end_time < time_raised) AS sessions_before, "
    "count(*) FILTER (WHERE end_time < time_raised AND failed) AS failed_before, "
    "count(*) FILTER (WHERE end_time >= time_raised) AS sessions_after, "
    "count(*) FILTER (WHERE end_time >= time_raised AND failed) AS failed_after "
    "FROM a LEFT JOIN s ON s.site = a.site AND end_time >= time_raised - INTERVAL 1 HOUR "
    "AND end_time < time_raised + INTERVAL 1 HOUR GROUP BY a.n, a.id, a.site, a.severity, time_raised"
)

TOP_SUBSCRIBERS_PACKETS_SQL = (
    "SELECT row_number() OVER (ORDER BY packets DESC NULLS LAST, msisdn) AS rank, msisdn, packets, sessions FROM ("
    "SELECT msisdn, sum(packets)::BIGINT AS packets, count(*) AS sessions "
    "FROM (SELECT DISTINCT id, end_time, msisdn, packets FROM subscriber_sessions) GROUP BY msisdn) "
    "ORDER BY packets DESC NULLS LAST, msisdn LIMIT 20"
)

SESSION_HOURLY_VOLUME_SQL = (
    "SELECT date_trunc('hour', end_time) AS end_hour, site, count(*) AS sessions, "
    "count(DISTINCT msisdn) AS subscribers, sum(packets)::BIGINT AS packets "
    "FROM (SELECT DISTINCT id, end_time, site, msisdn, packets FROM subscriber_sessions) GROUP BY ALL"
)

PUBLIC_IP_CONCURRENCY_PEAK_SQL = (
    f"WITH s AS (SELECT DISTINCT id, end_time, start_time, {ip_decode_sql('public_ip')} AS public_ip "
    "FROM subscriber_sessions WHERE public_ip IS NOT NULL AND start_time <= end_time), "
    "e AS (SELECT public_ip, start_time AS t, 0 AS kind, 1 AS delta FROM s "
    "UNION ALL SELECT public_ip, end_time, 1, -1 FROM s), "
    "r AS (SELECT public_ip, t, kind, sum(delta) OVER (PARTITION BY public_ip ORDER BY t, kind "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open FROM e), "
    "pk AS (SELECT public_ip, max(open) AS peak FROM r WHERE kind = 0 GROUP BY public_ip), "
    "pa AS (SELECT r.public_ip, min(r.t) AS peak_at FROM r JOIN pk ON r.public_ip = pk.public_ip "
    "AND r.open = pk.peak AND r.kind = 0 GROUP BY r.public_ip), "
    "c AS (SELECT public_ip, count(*) AS sessions FROM s GROUP BY public_ip) "
    "SELECT c.public_ip, c.sessions, pk.peak::BIGINT AS peak, pa.peak_at FROM c JOIN pk USING (public_ip) "
    "JOIN pa USING (public_ip)"
)

SESSION_CHAINS_SQL = (
    "WITH s AS (SELECT DISTINCT id, end_time, start_time, msisdn, packets FROM subscriber_sessions "
    "WHERE start_time <= end_time), "
    "p AS (SELECT *, max(end_time) OVER (PARTITION BY msisdn ORDER BY start_time, end_time, id "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM s), "
    "f AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR start_time > prev_end + INTERVAL 300 SECOND THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY msisdn ORDER BY start_time, end_time, id ROWS UNBOUNDED PRECEDING) AS chain_no FROM p) "
    "SELECT msisdn, min(start_time) AS chain_start, max(end_time) AS chain_end, count(*) AS sessions, "
    "sum(packets)::BIGINT AS packets FROM f GROUP BY msisdn, chain_no"
)

ALARM_REPAIR_TIME_SQL = (
    "WITH l AS (SELECT alarm_row_id, changed_at, status, row_number() OVER "
    "(PARTITION BY alarm_row_id ORDER BY changed_at DESC, log_id DESC) AS k FROM alarm_status_log), "
    "r AS (SELECT site, severity, epoch(changed_at)::BIGINT - epoch(time_raised)::BIGINT AS s FROM alarms "
    "JOIN l ON alarm_row_id = id WHERE k = 1 AND l.status = 'resolved') "
    "SELECT site, severity, count(*) AS resolved_alarms, avg(s) AS mean_repair_s, max(s) AS max_repair_s "
    "FROM r WHERE s >= 0 GROUP BY site, severity"
)

ALARM_BACKLOG_SQL = (
    "SELECT site, severity, count(*) AS open_alarms, count(DISTINCT alarm_id) AS distinct_alarm_ids, "
    "min(time_raised) AS oldest FROM alarms WHERE status = 'new' GROUP BY site, severity"
)

ALARM_RERAISED_SQL = (
    "SELECT alarm_id, count(*) AS occurrences, min(time_raised) AS first_raised, max(time_raised) AS last_raised, "
    "coalesce(list_sort(list(DISTINCT site) FILTER (WHERE site IS NOT NULL)), []) AS sites "
    "FROM alarms WHERE alarm_id IS NOT NULL GROUP BY alarm_id HAVING count(*) >= 2"
)

SUBSCRIBER_ADDRESS_HISTORY_SQL = (
    f"WITH s AS (SELECT DISTINCT id, end_time, start_time, msisdn, {ip_decode_sql('private_ip')} AS private_ip, "
    f"{ip_decode_sql('public_ip')} AS public_ip FROM subscriber_sessions WHERE start_time <= end_time), "
    "p AS (SELECT *, lag(private_ip) OVER w AS prev_private, lag(public_ip) OVER w AS prev_public, "
    "row_number() OVER w AS rn FROM s WINDOW w AS (PARTITION BY msisdn ORDER BY start_time, end_time, id)), "
    "f AS (SELECT *, sum(CASE WHEN rn = 1 OR prev_private <> private_ip OR prev_public <> public_ip THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY msisdn ORDER BY start_time, end_time, id ROWS UNBOUNDED PRECEDING) AS period FROM p) "
    "SELECT msisdn, any_value(private_ip) AS private_ip, any_value(public_ip) AS public_ip, "
    "min(start_time) AS first_start, max(end_time) AS last_end, count(*) AS sessions FROM f GROUP BY msisdn, period"
)
