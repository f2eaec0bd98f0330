"""Integrity rules of the relational schema, checked as audits over stored rows.

The operational database enforces NOT NULL, enumerations, column widths,
integer ranges, uniqueness and one foreign key when rows are written. Stored
copies can drift, so each rule is an audit here that returns its violations
(zero rows means clean). All rules of one table are evaluated in one scan:
each row yields an array of its violations, which is exploded and grouped.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natlens import schemas
from natlens.operators.joins import broadcast_if_small

INT24 = (-8388608, 8388607)
INT8 = (-128, 127)

# Per relational table: NOT NULL columns, enumerations, widths (characters for
# text, bytes for binary), integer ranges.
RULES = {
    "cgnat_table": {
        "not_null": ["id", "private_ip", "public_ip", "start_port", "end_port"],
        "enum": {},
        "length": {"private_ip": 16, "public_ip": 16},
        "range": {"start_port": INT24, "end_port": INT24},
    },
    "whitelist_table": {
        "not_null": ["id", "msisdn"],
        "enum": {},
        "length": {"msisdn": 20},
        "range": {},
    },
    "user_table": {
        "not_null": ["id", "username", "password_hash", "user_type", "status", "last_login"],
        "enum": {"user_type": schemas.USER_TYPES},
        "length": {"username": 50, "email": 70, "password_hash": 255},
        "range": {"id": INT8},
    },
    "session_table": {
        "not_null": ["id", "session_id", "msisdn", "site", "private_ip", "packets", "wl_status", "start_time",
                     "end_time"],
        "enum": {},
        "length": {"private_ip": 16, "public_ip": 16, "msisdn": 20, "session_id": 50, "site": 20, "ipv6": 40},
        "range": {"start_port": INT24, "end_port": INT24, "packets": INT24},
    },
    "alarm_table": {
        "not_null": ["id", "alarm_id", "block_id", "site", "time_raised", "severity", "module", "status",
                     "updated_by"],
        "enum": {"severity": schemas.SEVERITIES, "module": schemas.MODULES, "status": schemas.ALARM_STATUSES},
        "length": {"alarm_id": 50, "block_id": 50, "site": 20, "message": 255},
        "range": {"updated_by": INT8},
    },
}

_VIOLATION = "struct<rule:string,column_name:string,length:int,max_length:int,value:bigint,text:string>"


def _violation(rule: str, column: str, cond: Column, length=None, max_length=None, value=None, text=None) -> Column:
    v = F.struct(
        F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
        (length if length is not None else F.lit(None)).cast("int").alias("length"),
        F.lit(max_length).cast("int").alias("max_length"),
        (value if value is not None else F.lit(None)).cast("bigint").alias("value"),
        (text if text is not None else F.lit(None)).cast("string").alias("text"),
    )
    return F.when(cond, v)


def row_violations(table_name: str, rules: tuple[str, ...] = ("not_null", "enum", "length", "range")) -> Column:
    """Array of the rule violations of one row of `table_name` (empty when the row is clean)."""
    spec = RULES[table_name]
    items = []
    if "not_null" in rules:
        items += [_violation("not_null", c, F.col(c).isNull()) for c in spec["not_null"]]
    if "enum" in rules:
        items += [_violation("enum", c, F.col(c).isNotNull() & ~F.col(c).isin(*allowed), text=F.col(c))
                  for c, allowed in spec["enum"].items()]
    if "length" in rules:
        items += [_violation("length", c, F.length(c) > limit, length=F.length(c), max_length=limit)
                  for c, limit in spec["length"].items()]
    if "range" in rules:
        items += [_violation("range", c, ~F.col(c).between(lo, hi), value=F.col(c))
                  for c, (lo, hi) in spec["range"].items()]
    if not items:
        return F.array().cast(f"array<{_VIOLATION}>")
    return F.filter(F.array(*items), lambda v: v.isNotNull())


def _exploded(tables: dict[str, DataFrame], rule: str) -> DataFrame:
    parts = []
    for table_name, df in tables.items():
        vs = row_violations(table_name, (rule,))
        parts.append(df.select(F.lit(table_name).alias("table_name"), F.col("id").cast("bigint").alias("id"),
                               F.explode(vs).alias("v")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("v.column_name").alias("column_name"), "id",
                      *[F.col(f"v.{f}").alias(f) for f in ("length", "max_length", "value", "text")])


def chk_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, id) where a NOT NULL column is null in some row with that id."""
    return _exploded(tables, "not_null").select("table_name", "column_name", "id").distinct()


def chk_enum(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, id, value) for enumerated values outside the schema's lists."""
    return (_exploded(tables, "enum").groupBy("table_name", "column_name", "id")
            .agg(F.min("text").alias("value")))


def chk_length(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, id, length, max_length) for values wider than their column."""
    return (_exploded(tables, "length").groupBy("table_name", "column_name", "id")
            .agg(F.max("length").alias("length"), F.max("max_length").alias("max_length")))


def chk_range(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, id, value) for integers outside their declared range."""
    return (_exploded(tables, "range").groupBy("table_name", "column_name", "id")
            .agg(F.max("value").alias("value")))


def fk_alarm_user(alarms: DataFrame, users: DataFrame, max_broadcast_rows: int = 100_000) -> DataFrame:
    """Alarms whose updated_by matches no console user id."""
    ids = broadcast_if_small(users.select(F.col("id").alias("updated_by")).where(F.col("updated_by").isNotNull())
                             .distinct(), max_broadcast_rows)
    return alarms.join(ids, "updated_by", "left_anti").select("id", "alarm_id", "updated_by")


# Unique keys per relational table: key name -> columns.
UNIQUE_KEYS = {
    "cgnat_table": {"id": ["id"], "private_ip": ["private_ip"]},
    "whitelist_table": {"id": ["id"], "msisdn": ["msisdn"]},
    "user_table": {"id": ["id"], "username": ["username"], "email": ["email"]},
    "session_table": {"id,end_time": ["id", "end_time"], "session_id,end_time": ["session_id", "end_time"]},
    "alarm_table": {"id": ["id"]},
}


def key_text(df: DataFrame, column: str) -> Column:
    """Text form of a key value: bytes as lower-case hex, times as yyyy-MM-dd HH:mm:ss."""
    dtype = df.schema[column].dataType.simpleString()
    c = F.col(column)
    if dtype == "binary":
        return F.lower(F.hex(c))
    if dtype.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def chk_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Unique-key values held by two or more rows; rows with a null key part are exempt.

    Each key is counted on its typed columns (a few bytes per row through the
    shuffle, combined map-side); only the duplicated values are turned into
    text.
    """
    parts = []
    for table_name, df in tables.items():
        for key_name, cols in UNIQUE_KEYS[table_name].items():
            complete = F.lit(True)
            for c in cols:
                complete = complete & F.col(c).isNotNull()
            dupes = (df.where(complete).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
                     .where(F.col("occurrences") >= 2))
            parts.append(dupes.select(F.lit(table_name).alias("table_name"), F.lit(key_name).alias("key_name"),
                                      F.concat_ws("|", *[key_text(df, c) for c in cols]).alias("key_value"),
                                      "occurrences"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_defaults(alarms: DataFrame, users: DataFrame, now: datetime) -> DataFrame:
    """Fill omitted (null) alarm and user columns with the schema defaults; `now` for time defaults."""
    now_col = F.lit(now).cast("timestamp_ntz")
    nul_s, nul_t = F.lit(None).cast("string"), F.lit(None).cast("timestamp_ntz")
    a = alarms.select(
        F.lit("alarm_table").alias("table_name"), F.col("id").cast("bigint").alias("id"),
        F.coalesce("severity", F.lit("normal")).alias("severity"),
        F.coalesce("module", F.lit("network")).alias("module"),
        F.coalesce("status", F.lit("new")).alias("status"),
        F.coalesce("time_raised", now_col).alias("time_raised"),
        nul_s.alias("user_type"), nul_t.alias("last_login"),
    )
    u = users.select(
        F.lit("user_table").alias("table_name"), F.col("id").cast("bigint").alias("id"),
        nul_s.alias("severity"), nul_s.alias("module"), nul_s.alias("status"), nul_t.alias("time_raised"),
        F.coalesce("user_type", F.lit("viewer")).alias("user_type"),
        F.coalesce("last_login", now_col).alias("last_login"),
    )
    return a.unionByName(u)
