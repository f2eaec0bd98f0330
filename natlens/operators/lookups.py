"""Table queries: projection, filter, sort and limit over one table.

These are the repository methods of the operational services, one fixed
statement per table, expressed as DataFrame operators. Each fixes its column
list and its null defaults; ties in a sort are broken by ``id`` so the order
is deterministic. Parameters are validated on the driver before any data is
read.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natlens.functions.ipaddr import check_ip_parameter, ip_decode

def text_equals(column: str, value: str, collation: str | None = None) -> Column:
    """Text equality: exact (binary) by default, or under a Spark collation such as 'UNICODE_CI_AI'."""
    if collation is None:
        return F.col(column) == F.lit(value)
    return F.collate(F.col(column), collation) == F.collate(F.lit(value), collation)


# ---------------------------------------------------------------- mappings


def cgnat_rows(mappings: DataFrame) -> DataFrame:
    """Mapping rows with both addresses decoded to text."""
    return mappings.select(
        "id",
        ip_decode("private_ip").alias("private_ip"),
        ip_decode("public_ip").alias("public_ip"),
        "start_port",
        "end_port",
    )


def cgnat_list(mappings: DataFrame) -> DataFrame:
    """Every mapping, addresses decoded, ordered by id."""
    return cgnat_rows(mappings).orderBy("id")


def _address_match(mappings: DataFrame, column: str, ip: str) -> DataFrame:
    is_v4 = check_ip_parameter(ip)
    decoded = cgnat_rows(mappings)
    if not is_v4:
        # An IPv6 parameter is valid but no stored IPv4 mapping can equal it.
        return decoded.where(F.lit(False))
    return decoded.where(F.col(column) == F.lit(ip))


def cgnat_find_private(mappings: DataFrame, ip: str) -> DataFrame:
    """Mappings whose decoded private address equals `ip` (any stored byte form)."""
    return _address_match(mappings, "private_ip", ip)


def cgnat_find_public(mappings: DataFrame, ip: str) -> DataFrame:
    """Mappings sharing public address `ip`, in port order."""
    return _address_match(mappings, "public_ip", ip).orderBy("start_port", "id")


# --------------------------------------------------------------- whitelist


def whitelist_list(whitelist: DataFrame) -> DataFrame:
    return whitelist.select("id", "msisdn").orderBy("id")


def whitelist_check(whitelist: DataFrame, msisdn: str, collation: str | None = None) -> DataFrame:
    """One row (msisdn, is_whitelisted); exact text equality unless a collation is given."""
    if not msisdn:
        raise ValueError("msisdn must not be empty")
    hits = whitelist.where(text_equals("msisdn", msisdn, collation)).limit(1)
    return hits.agg((F.count(F.lit(1)) > 0).alias("is_whitelisted")).select(
        F.lit(msisdn).alias("msisdn"), "is_whitelisted"
    )


def whitelist_count(whitelist: DataFrame) -> DataFrame:
    return whitelist.agg(F.count(F.lit(1)).alias("cnt"))


# ------------------------------------------------------------------- users

def user_rows(users: DataFrame) -> DataFrame:
    return users.select(
        "id", "username", F.coalesce("email", F.lit("")).alias("email"),
        "password_hash", "user_type", "status", "last_login",
    )


def user_list(users: DataFrame) -> DataFrame:
    return user_rows(users).orderBy("id")


def user_get(users: DataFrame, username: str, collation: str | None = None) -> DataFrame:
    """At most one user with this name (exact unless a collation is given; lowest id when several)."""
    return user_rows(users.where(text_equals("username", username, collation))).orderBy("id").limit(1)


def user_filter_type(users: DataFrame, user_type: str) -> DataFrame:
    return user_rows(users).where(F.col("user_type") == F.lit(user_type)).orderBy("id")


# ---------------------------------------------------------------- sessions


def session_rows(sessions: DataFrame) -> DataFrame:
    """Session columns as shown to users: addresses decoded, null defaults applied."""
    return sessions.select(
        "id", "session_id", "msisdn", "site",
        ip_decode("private_ip").alias("private_ip"),
        ip_decode("public_ip").alias("public_ip"),
        F.coalesce("ipv6", F.lit("")).alias("ipv6"),
        F.coalesce("start_port", F.lit(0)).alias("start_port"),
        F.coalesce("end_port", F.lit(0)).alias("end_port"),
        "packets", "wl_status", "start_time", "end_time",
    )


def session_list(sessions: DataFrame, limit: int = 50) -> DataFrame:
    """The `limit` most recently ended sessions, newest first (ties on end_time by id descending).

    A top-k (TakeOrderedAndProject): each task keeps its best `limit` rows and
    only those are decoded. Rows equal on (end_time, id) are copies, so no
    further tie-breaker can change which rows fill the page.
    """
    if limit < 0:
        raise ValueError("limit must be >= 0")
    return session_rows(sessions.orderBy(F.desc("end_time"), F.desc("id")).limit(limit))


def session_find_msisdn(sessions: DataFrame, msisdn: str, collation: str | None = None) -> DataFrame:
    """Every session of one subscriber, newest first (the exact msisdn filter reaches the scan)."""
    return session_rows(sessions.where(text_equals("msisdn", msisdn, collation))).orderBy(F.desc("end_time"), "id")


def end_time_window(start: datetime, end: datetime, column: str = "end_time") -> Column:
    return F.col(column).between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))


def session_range(sessions: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Sessions with start <= end_time <= end, newest first; start > end gives no rows.

    On a table stored by end hour, :func:`natlens.operators.partitions.session_range_stored`
    adds the partition predicate so only the needed hour directories are read.
    """
    return session_rows(sessions.where(end_time_window(start, end))).orderBy(F.desc("end_time"), "id")


# ------------------------------------------------------------------ alarms

def alarm_rows(alarms: DataFrame) -> DataFrame:
    return alarms.select(
        "id", "alarm_id", "block_id", "site", "time_raised", "severity", "module",
        F.coalesce("message", F.lit("")).alias("message"), "status", "updated_by",
    )


def _alarm_order(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc_nulls_last("time_raised"), "id")


def alarm_list(alarms: DataFrame) -> DataFrame:
    return _alarm_order(alarm_rows(alarms))


def alarm_severity(alarms: DataFrame, severity: str, collation: str | None = None) -> DataFrame:
    return _alarm_order(alarm_rows(alarms.where(text_equals("severity", severity, collation))))


def alarm_status(alarms: DataFrame, status: str, collation: str | None = None) -> DataFrame:
    return _alarm_order(alarm_rows(alarms.where(text_equals("status", status, collation))))


def alarm_site(alarms: DataFrame, site: str, collation: str | None = None) -> DataFrame:
    """Alarms raised at `site`; pass collation='UNICODE_CI_AI' to ignore case and accents."""
    return _alarm_order(alarm_rows(alarms.where(text_equals("site", site, collation))))
