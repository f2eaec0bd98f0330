"""Address mappings stored for lookups by address.

The mapping table holds each address in one of several byte forms, so a lookup
there has to decode every row. The store holds the decoded mappings once by
private and once by public address, each sorted. Files, row groups and pages
then cover short ranges of addresses, and Parquet's statistics let a lookup skip
all others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natlens.functions.ipaddr import check_ip_parameter
from natlens.operators.lookups import cgnat_rows

SIDES = ("private_ip", "public_ip")
MAPPING_COLUMNS = "id bigint, private_ip string, public_ip string, start_port int, end_port int"


def write_by_address(mappings: DataFrame, path: str, sides: tuple[str, ...] = SIDES) -> None:
    """Write the decoded mappings under `path`, one folder for each of `sides`.

    Mappings of one address are ordered by id, so those of a very common address
    are spread over several files.
    """
    spark = mappings.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    for side in sides:
        (cgnat_rows(mappings).repartitionByRange(parts, side, "id").sortWithinPartitions(side, "id")
         .write.parquet(f"{path}/{side}"))


def find_by_address(spark: SparkSession, path: str, side: str, ip: str) -> DataFrame:
    """Mappings whose address on `side` is `ip`; none for an IPv6 address, an error for an invalid one."""
    if side not in SIDES:
        raise ValueError(f"side must be one of {SIDES}")
    wanted = F.col(side) == ip if check_ip_parameter(ip) else F.lit(False)
    return spark.read.schema(MAPPING_COLUMNS).parquet(f"{path}/{side}").where(wanted)
