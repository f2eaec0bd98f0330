"""Value coercions for loosely typed inputs (change-log row images, message fields)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_coerce(value) -> Column:
    """Any integer-like value as bigint; null or anything that is not an integer becomes 0."""
    col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(col.try_cast("bigint"), F.lit(0).cast("bigint"))
