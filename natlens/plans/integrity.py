"""Integrity audit jobs over the five relational tables, and filling of defaults."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from natlens import schemas
from natlens.operators import integrity as ops
from natlens.sources import read_table

DEFAULT_NOW = datetime(2026, 4, 20, 2, 15, 0)


def load_relational(spark: SparkSession, tables_dir: str, names=None) -> dict[str, DataFrame]:
    """Relational table name -> typed DataFrame of its stored table."""
    names = names or list(schemas.STORED_NAME)
    return {n: read_table(spark, tables_dir, schemas.STORED_NAME[n]) for n in names}


def chk_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.chk_unique(load_relational(spark, tables_dir))


def chk_enum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.chk_enum(load_relational(spark, tables_dir, ["user_table", "alarm_table"]))


def chk_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.chk_not_null(load_relational(spark, tables_dir))


def chk_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.chk_length(load_relational(spark, tables_dir))


def chk_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.chk_range(load_relational(spark, tables_dir, ["cgnat_table", "user_table", "session_table",
                                                              "alarm_table"]))


def apply_defaults(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    return ops.apply_defaults(read_table(spark, tables_dir, "alarms"), read_table(spark, tables_dir, "console_users"),
                              now)


# ------------------------------------------------------ equivalent SQL

def _union(selects):
    return " UNION ALL ".join(selects)


def _stored(table_name):
    return schemas.STORED_NAME[table_name]


CHK_NOT_NULL_SQL = "SELECT DISTINCT * FROM (" + _union(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, id::BIGINT AS id FROM {_stored(t)} WHERE {c} IS NULL"
    for t, spec in ops.RULES.items() for c in spec["not_null"]) + ")"

CHK_ENUM_SQL = "SELECT table_name, column_name, id, min(value) AS value FROM (" + _union(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, id::BIGINT AS id, {c} AS value FROM {_stored(t)} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in allowed)})"
    for t, spec in ops.RULES.items() for c, allowed in spec["enum"].items()) + ") GROUP BY ALL"


def _len_sql(table_name, column):
    dtype = schemas.TABLES[_stored(table_name)][column].dataType.simpleString()
    return f"octet_length({column})" if dtype == "binary" else f"length({column})"


CHK_LENGTH_SQL = "SELECT table_name, column_name, id, max(length)::INTEGER AS length, max(max_length) AS max_length " \
    "FROM (" + _union(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, id::BIGINT AS id, {_len_sql(t, c)} AS length, "
        f"{limit} AS max_length FROM {_stored(t)} WHERE {_len_sql(t, c)} > {limit}"
        for t, spec in ops.RULES.items() for c, limit in spec["length"].items()) + ") GROUP BY ALL"

CHK_RANGE_SQL = "SELECT table_name, column_name, id, max(value) AS value FROM (" + _union(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, id::BIGINT AS id, {c}::BIGINT AS value FROM {_stored(t)} "
    f"WHERE {c} NOT BETWEEN {lo} AND {hi}"
    for t, spec in ops.RULES.items() for c, (lo, hi) in spec["range"].items()) + ") GROUP BY ALL"


def _key_text_sql(table_name, column):
    dtype = schemas.TABLES[_stored(table_name)][column].dataType.simpleString()
    if dtype == "binary":
        return f"lower(hex({column}))"
    if dtype.startswith("timestamp"):
        return f"strftime({column}, '%Y-%m-%d %H:%M:%S')"
    return f"{column}::VARCHAR"


CHK_UNIQUE_SQL = "SELECT table_name, key_name, key_value, count(*) AS occurrences FROM (" + _union(
    f"SELECT '{t}' AS table_name, '{k}' AS key_name, "
    f"concat_ws('|', {', '.join(_key_text_sql(t, c) for c in cols)}) AS key_value FROM {_stored(t)} "
    f"WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)}"
    for t, keys in ops.UNIQUE_KEYS.items() for k, cols in keys.items()) + ") GROUP BY ALL HAVING count(*) >= 2"

APPLY_DEFAULTS_SQL = (
    "SELECT 'alarm_table' AS table_name, id::BIGINT AS id, coalesce(severity, 'normal') AS severity, "
    "coalesce(module, 'network') AS module, coalesce(status, 'new') AS status, "
    "coalesce(time_raised, TIMESTAMP '2026-04-20 02:15:00') AS time_raised, NULL::VARCHAR AS user_type, "
    "NULL::TIMESTAMP AS last_login FROM alarms UNION ALL "
    "SELECT 'user_table', id::BIGINT, NULL, NULL, NULL, NULL, coalesce(user_type, 'viewer'), "
    "coalesce(last_login, TIMESTAMP '2026-04-20 02:15:00') FROM console_users"
)
