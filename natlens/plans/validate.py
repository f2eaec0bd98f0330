"""Load the five relational tables with fixed schemas, check every row rule, split clean from quarantined.

Each table is read once with its explicit schema; each row gets the list of
rules it breaks (NOT NULL, enumeration, width, range and, for alarms, the
user foreign key). Rows are written once, partitioned by a ``quarantined``
flag, so clean and quarantined rows come out of the same pass; the report
counts are read from that output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natlens import schemas
from natlens.operators.integrity import row_violations
from natlens.operators.joins import broadcast_if_small
from natlens.session import new_work_dir
from natlens.sources import read_table


def with_broken_rules(table_name: str, df: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Add `broken_rules` (array of 'rule:column' names) and `quarantined` to the rows of one table."""
    names = F.transform(row_violations(table_name), lambda v: F.concat(v["rule"], F.lit(":"), v["column_name"]))
    out = df.withColumn("broken_rules", names)
    if table_name == "alarm_table" and users is not None:
        known = broadcast_if_small(users.select(F.col("id").alias("_uid")).where(F.col("_uid").isNotNull())
                                   .distinct(), 100_000)
        out = out.join(known, out["updated_by"] == known["_uid"], "left")
        orphan = F.col("updated_by").isNotNull() & F.col("_uid").isNull()
        out = out.withColumn("broken_rules", F.when(orphan, F.array_append("broken_rules", F.lit("fk:updated_by")))
                             .otherwise(F.col("broken_rules"))).drop("_uid")
    return out.withColumn("quarantined", F.size("broken_rules") > 0)


def table_load_validate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the five tables; write `out_dir/<table>/quarantined=false|true`; report counts per table."""
    out = out_dir or new_work_dir(spark, "validated")
    users = read_table(spark, tables_dir, "console_users")
    for table_name, stored in schemas.STORED_NAME.items():
        checked = with_broken_rules(table_name, read_table(spark, tables_dir, stored), users)
        checked.write.partitionBy("quarantined").parquet(f"{out}/{table_name}")
    reports = []
    for table_name in schemas.STORED_NAME:
        written = spark.read.schema("broken_rules array<string>, quarantined boolean").parquet(f"{out}/{table_name}")
        flagged = F.col("quarantined")
        reports.append(written.agg(
            F.lit(table_name).alias("table_name"), F.count(F.lit(1)).alias("rows_read"),
            F.count(F.when(~flagged, 1)).alias("rows_clean"),
            F.count(F.when(flagged, 1)).alias("rows_quarantined")))
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


# ------------------------------------------------------ equivalent SQL

def _broken_sql(table_name: str) -> str:
    from natlens.operators.integrity import RULES
    spec = RULES[table_name]
    stored = schemas.TABLES[schemas.STORED_NAME[table_name]]
    terms = [f"{c} IS NULL" for c in spec["not_null"]]
    terms += [f"{c} NOT IN ({', '.join(repr(v) for v in allowed)})" for c, allowed in spec["enum"].items()]
    for c, limit in spec["length"].items():
        fn = "octet_length" if stored[c].dataType.simpleString() == "binary" else "length"
        terms.append(f"{fn}({c}) > {limit}")
    terms += [f"{c} NOT BETWEEN {lo} AND {hi}" for c, (lo, hi) in spec["range"].items()]
    if table_name == "alarm_table":
        terms.append("updated_by NOT IN (SELECT id FROM console_users WHERE id IS NOT NULL)")
    return " OR ".join(f"coalesce({t}, false)" for t in terms)


TABLE_LOAD_VALIDATE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT ({_broken_sql(t)})) AS rows_clean, "
    f"count(*) FILTER (WHERE {_broken_sql(t)}) AS rows_quarantined FROM {s}"
    for t, s in schemas.STORED_NAME.items())
