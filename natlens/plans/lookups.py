"""Named lookup jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir, **parameters)`` and returns a lazy
DataFrame; the defaults are the typical console parameters. The ``*_SQL``
constants state the same result in plain SQL over views named like the
stored tables.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from natlens.functions.ipaddr import check_ip_parameter
from natlens.operators import lookups as ops
from natlens.operators.mapping_store import find_by_address, write_by_address
from natlens.plans.sqltext import ip_decode_sql
from natlens.session import new_work_dir
from natlens.sources import read_table

DEFAULT_PRIVATE_IP = "10.255.255.1"
DEFAULT_PUBLIC_IP = "100.127.255.1"
DEFAULT_MSISDN = "923000000001"
DEFAULT_USERNAME = "marlow_noc"
DEFAULT_RANGE = (datetime(2026, 4, 10, 0, 0, 0), datetime(2026, 4, 10, 23, 59, 59))


def cgnat_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cgnat_list(read_table(spark, tables_dir, "nat_mappings"))


def cgnat_find_private(spark: SparkSession, tables_dir: str, ip: str = DEFAULT_PRIVATE_IP) -> DataFrame:
    check_ip_parameter(ip)
    return ops.cgnat_find_private(read_table(spark, tables_dir, "nat_mappings"), ip)


def cgnat_find_public(spark: SparkSession, tables_dir: str, ip: str = DEFAULT_PUBLIC_IP) -> DataFrame:
    check_ip_parameter(ip)
    return ops.cgnat_find_public(read_table(spark, tables_dir, "nat_mappings"), ip)


def cgnat_find_private_stored(spark: SparkSession, tables_dir: str, ip: str = DEFAULT_PRIVATE_IP,
                              out_dir: str | None = None) -> DataFrame:
    """Mappings of one private address, from a store sorted by it; written first, for any number of lookups."""
    check_ip_parameter(ip)
    path = out_dir or new_work_dir(spark, "mappings-by-address")
    write_by_address(read_table(spark, tables_dir, "nat_mappings"), path, ("private_ip",))
    return find_by_address(spark, path, "private_ip", ip)


def cgnat_find_public_stored(spark: SparkSession, tables_dir: str, ip: str = DEFAULT_PUBLIC_IP,
                             out_dir: str | None = None) -> DataFrame:
    """Mappings that share one public address, in port order, from a store sorted by it."""
    check_ip_parameter(ip)
    path = out_dir or new_work_dir(spark, "mappings-by-address")
    write_by_address(read_table(spark, tables_dir, "nat_mappings"), path, ("public_ip",))
    return find_by_address(spark, path, "public_ip", ip).orderBy("start_port", "id")


def whitelist_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.whitelist_list(read_table(spark, tables_dir, "msisdn_whitelist"))


def whitelist_check(spark: SparkSession, tables_dir: str, msisdn: str = DEFAULT_MSISDN) -> DataFrame:
    if not msisdn:
        raise ValueError("msisdn must not be empty")
    return ops.whitelist_check(read_table(spark, tables_dir, "msisdn_whitelist"), msisdn)


def whitelist_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.whitelist_count(read_table(spark, tables_dir, "msisdn_whitelist"))


def user_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.user_list(read_table(spark, tables_dir, "console_users"))


def user_get(spark: SparkSession, tables_dir: str, username: str = DEFAULT_USERNAME) -> DataFrame:
    return ops.user_get(read_table(spark, tables_dir, "console_users"), username)


def user_filter_type(spark: SparkSession, tables_dir: str, user_type: str = "admin") -> DataFrame:
    return ops.user_filter_type(read_table(spark, tables_dir, "console_users"), user_type)


def session_list(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    return ops.session_list(read_table(spark, tables_dir, "subscriber_sessions"), limit)


def session_find_msisdn(spark: SparkSession, tables_dir: str, msisdn: str = DEFAULT_MSISDN) -> DataFrame:
    return ops.session_find_msisdn(read_table(spark, tables_dir, "subscriber_sessions"), msisdn)


def session_range(spark: SparkSession, tables_dir: str, start: datetime = DEFAULT_RANGE[0],
                  end: datetime = DEFAULT_RANGE[1]) -> DataFrame:
    return ops.session_range(read_table(spark, tables_dir, "subscriber_sessions"), start, end)


def alarm_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.alarm_list(read_table(spark, tables_dir, "alarms"))


def alarm_severity(spark: SparkSession, tables_dir: str, severity: str = "critical") -> DataFrame:
    return ops.alarm_severity(read_table(spark, tables_dir, "alarms"), severity)


def alarm_status(spark: SparkSession, tables_dir: str, status: str = "new") -> DataFrame:
    return ops.alarm_status(read_table(spark, tables_dir, "alarms"), status)


def alarm_site(spark: SparkSession, tables_dir: str, site: str = "siteR") -> DataFrame:
    return ops.alarm_site(read_table(spark, tables_dir, "alarms"), site)


# ------------------------------------------------------ equivalent SQL

_CGNAT_COLUMNS_SQL = (f"id, {ip_decode_sql('private_ip')} AS private_ip, {ip_decode_sql('public_ip')} AS public_ip, "
                      "start_port, end_port")

CGNAT_LIST_SQL = f"SELECT {_CGNAT_COLUMNS_SQL} FROM nat_mappings ORDER BY id"

CGNAT_FIND_PRIVATE_SQL = (f"SELECT * FROM (SELECT {_CGNAT_COLUMNS_SQL} FROM nat_mappings) "
                          f"WHERE private_ip = '{DEFAULT_PRIVATE_IP}'")

CGNAT_FIND_PUBLIC_SQL = (f"SELECT * FROM (SELECT {_CGNAT_COLUMNS_SQL} FROM nat_mappings) "
                         f"WHERE public_ip = '{DEFAULT_PUBLIC_IP}' ORDER BY start_port, id")

WHITELIST_LIST_SQL = "SELECT id, msisdn FROM msisdn_whitelist ORDER BY id"

WHITELIST_CHECK_SQL = (f"SELECT '{DEFAULT_MSISDN}' AS msisdn, "
                       f"EXISTS (SELECT 1 FROM msisdn_whitelist WHERE msisdn = '{DEFAULT_MSISDN}') AS is_whitelisted")

WHITELIST_COUNT_SQL = "SELECT count(*) AS cnt FROM msisdn_whitelist"

_USER_COLUMNS_SQL = "id, username, coalesce(email, '') AS email, password_hash, user_type, status, last_login"

USER_LIST_SQL = f"SELECT {_USER_COLUMNS_SQL} FROM console_users ORDER BY id"

USER_GET_SQL = f"SELECT {_USER_COLUMNS_SQL} FROM console_users WHERE username = '{DEFAULT_USERNAME}' ORDER BY id LIMIT 1"

USER_FILTER_TYPE_SQL = f"SELECT {_USER_COLUMNS_SQL} FROM console_users WHERE user_type = 'admin' ORDER BY id"

_SESSION_COLUMNS_SQL = (
    f"id, session_id, msisdn, site, {ip_decode_sql('private_ip')} AS private_ip, "
    f"{ip_decode_sql('public_ip')} AS public_ip, coalesce(ipv6, '') AS ipv6, coalesce(start_port, 0) AS start_port, "
    "coalesce(end_port, 0) AS end_port, packets, wl_status, start_time, end_time"
)

SESSION_LIST_SQL = (f"SELECT * FROM (SELECT {_SESSION_COLUMNS_SQL} FROM subscriber_sessions) "
                    "ORDER BY end_time DESC, id DESC, session_id, msisdn, site, private_ip, public_ip, ipv6, "
                    "start_port, end_port, packets, wl_status, start_time LIMIT 50")

SESSION_FIND_MSISDN_SQL = (f"SELECT {_SESSION_COLUMNS_SQL} FROM subscriber_sessions "
                           f"WHERE msisdn = '{DEFAULT_MSISDN}' ORDER BY end_time DESC, id")

SESSION_RANGE_SQL = (f"SELECT {_SESSION_COLUMNS_SQL} FROM subscriber_sessions "
                     "WHERE end_time BETWEEN TIMESTAMP '2026-04-10 00:00:00' AND TIMESTAMP '2026-04-10 23:59:59' "
                     "ORDER BY end_time DESC, id")

_ALARM_COLUMNS_SQL = ("id, alarm_id, block_id, site, time_raised, severity, module, coalesce(message, '') AS message, "
                      "status, updated_by")

ALARM_LIST_SQL = f"SELECT {_ALARM_COLUMNS_SQL} FROM alarms ORDER BY time_raised DESC NULLS LAST, id"

ALARM_SEVERITY_SQL = (f"SELECT {_ALARM_COLUMNS_SQL} FROM alarms WHERE severity = 'critical' "
                      "ORDER BY time_raised DESC NULLS LAST, id")

ALARM_STATUS_SQL = f"SELECT {_ALARM_COLUMNS_SQL} FROM alarms WHERE status = 'new' ORDER BY time_raised DESC NULLS LAST, id"

ALARM_SITE_SQL = f"SELECT {_ALARM_COLUMNS_SQL} FROM alarms WHERE site = 'siteR' ORDER BY time_raised DESC NULLS LAST, id"
