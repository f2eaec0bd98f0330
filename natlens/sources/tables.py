"""Typed batch scans of the stored tables.

Every table is read with its explicit schema from :mod:`natlens.schemas`, so a
file with a drifting schema fails loudly instead of being silently re-typed,
and Catalyst sees only the columns the caller later selects (column pruning
reaches the Parquet scan's ReadSchema).
"""

import os

from pyspark.sql import DataFrame, SparkSession

from natlens import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read stored table `name` (e.g. 'subscriber_sessions') from `tables_dir`."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))
