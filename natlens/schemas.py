"""Explicit schemas of the operational tables (never inferred).

The relational tables mirror the operational database: `cgnat_table`,
`whitelist_table`, `user_table`, `session_table` and `alarm_table`. In storage
they are the Parquet tables named in :data:`STORED_NAME`.
"""

from pyspark.sql import types as T

L, I, S, B, BIN = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.BinaryType()
TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


NAT_MAPPINGS = _struct(("id", L), ("private_ip", BIN), ("public_ip", BIN), ("start_port", I), ("end_port", I))

MSISDN_WHITELIST = _struct(("id", L), ("msisdn", S))

CONSOLE_USERS = _struct(
    ("id", I), ("username", S), ("email", S), ("password_hash", S),
    ("user_type", S), ("status", B), ("last_login", TS),
)

SUBSCRIBER_SESSIONS = _struct(
    ("id", L), ("session_id", S), ("msisdn", S), ("site", S), ("private_ip", BIN), ("public_ip", BIN),
    ("ipv6", S), ("start_port", I), ("end_port", I), ("packets", I), ("wl_status", B),
    ("start_time", TS), ("end_time", TS),
)

ALARMS = _struct(
    ("id", L), ("alarm_id", S), ("block_id", S), ("site", S), ("time_raised", TS), ("severity", S),
    ("module", S), ("message", S), ("status", S), ("updated_by", I),
)

ALARM_STATUS_LOG = _struct(("log_id", L), ("alarm_row_id", L), ("changed_at", TS), ("status", S))

ABUSE_REPORTS = _struct(("report_id", L), ("public_ip", S), ("port", I), ("from_time", TS), ("to_time", TS))

SESSION_FEED = _struct(("seq", L), ("routing_key", S), ("received_at", TS), ("body", S))

FEED_REPAIRS = _struct(("repair_id", L), ("seq", L), ("repaired_at", TS), ("body", S))

ROW_IMAGE = _struct(("private_ip", BIN), ("public_ip", BIN), ("start_port", I), ("end_port", I), ("msisdn", S))

ROW_CHANGES = _struct(
    ("change_id", L), ("event_time", TS), ("table_name", S), ("action", S), ("row_id", L),
    ("n_cols", I), ("before", ROW_IMAGE), ("after", ROW_IMAGE),
)

SESSION_PARTITIONS = _struct(("partition_name", S), ("ordinal", I))

TABLES = {
    "nat_mappings": NAT_MAPPINGS,
    "nat_mappings_later": NAT_MAPPINGS,
    "msisdn_whitelist": MSISDN_WHITELIST,
    "console_users": CONSOLE_USERS,
    "subscriber_sessions": SUBSCRIBER_SESSIONS,
    "alarms": ALARMS,
    "abuse_reports": ABUSE_REPORTS,
    "alarm_status_log": ALARM_STATUS_LOG,
    "session_feed": SESSION_FEED,
    "feed_repairs": FEED_REPAIRS,
    "row_changes": ROW_CHANGES,
    "session_partitions": SESSION_PARTITIONS,
}

# Relational table name -> stored table name.
STORED_NAME = {
    "cgnat_table": "nat_mappings",
    "whitelist_table": "msisdn_whitelist",
    "user_table": "console_users",
    "session_table": "subscriber_sessions",
    "alarm_table": "alarms",
}

# Enumerated column values allowed by the table definitions.
USER_TYPES = ("admin", "viewer", "whitelist")
SEVERITIES = ("critical", "high", "normal", "low")
MODULES = ("network", "system", "application")
ALARM_STATUSES = ("new", "resolved")

# Message routes: the six queues bound on the topic exchange, each by its own name.
ROUTES = ("session.start", "session.stop", "session.final", "session.stats", "bootstrap.cgnat", "bootstrap.whitelist")
ROUTE_SESSION_FINAL = "session.final"
ROUTE_BOOTSTRAP_CGNAT = "bootstrap.cgnat"
ROUTE_BOOTSTRAP_WHITELIST = "bootstrap.whitelist"
