"""Address-centred operators over the mapping and session tables.

Decoding every stored form, profiling the storage forms, canonical integers,
sharing of public addresses, overlapping port blocks and port-pool coverage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natlens.functions.ipaddr import ip_ambiguous, ip_decode, ip_form, ip_from_int, ip_to_int
from natlens.operators.joins import bucket_of, explode_buckets
from natlens.operators.prefix import chunked_prefix


def _raw_addresses(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, raw) for both address columns, from one scan of `df`."""
    pairs = F.array(
        F.struct(F.lit("private_ip").alias("column_name"), F.col("private_ip").alias("raw")),
        F.struct(F.lit("public_ip").alias("column_name"), F.col("public_ip").alias("raw")),
    )
    return df.select(F.lit(table_name).alias("table_name"), F.explode(pairs).alias("a")).select(
        "table_name", "a.column_name", "a.raw"
    )


def decode_distinct(mappings: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per distinct non-null raw address of either table, with its decoded text.

    Distinct raw values are found first (partial aggregation before the
    shuffle), so the decoding runs once per value, not once per row.
    """
    raws = _raw_addresses(mappings, "cgnat_table").unionByName(_raw_addresses(sessions, "session_table"))
    return (raws.where(F.col("raw").isNotNull()).select("raw").distinct()
            .select("raw", ip_decode("raw").alias("address")))


def ip_kind(mappings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Rows per (table, column, storage form), and how many the length-first rule misreads."""
    raws = _raw_addresses(mappings, "cgnat_table").unionByName(_raw_addresses(sessions, "session_table"))
    return (raws.groupBy("table_name", "column_name", ip_form("raw").alias("form"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(ip_ambiguous("raw"), 1)).alias("ambiguous")))


def ip_to_int_rows(mappings: DataFrame) -> DataFrame:
    """Per mapping: canonical 32-bit integers of the decoded addresses (null when not IPv4)."""
    return mappings.select(
        "id",
        ip_to_int(ip_decode("private_ip")).alias("private_int"),
        ip_to_int(ip_decode("public_ip")).alias("public_int"),
    )


def cgnat_sharing(mappings: DataFrame) -> DataFrame:
    """Per decoded public address: mappings, distinct private addresses, port span and ports used."""
    inverted = F.col("start_port") > F.col("end_port")
    block_ports = (F.col("end_port").cast("bigint") - F.col("start_port").cast("bigint") + 1)
    return (mappings.select(ip_decode("public_ip").alias("public_ip"), ip_decode("private_ip").alias("private_ip"),
                            "start_port", "end_port")
            .groupBy("public_ip")
            .agg(F.count(F.lit(1)).alias("mappings"),
                 F.countDistinct("private_ip").alias("private_addresses"),
                 F.min("start_port").alias("min_start_port"),
                 F.max("end_port").alias("max_end_port"),
                 F.coalesce(F.sum(F.when(~inverted, block_ports)), F.lit(0)).cast("bigint").alias("ports")))


def public_pool_blocks(mappings: DataFrame) -> DataFrame:
    """The fewest address blocks that hold exactly the public addresses in use: block, addresses, mappings.

    Every address is counted in the aligned block of each size that holds it. The
    blocks whose count is their size are full, and those that lie in no larger
    full block are the answer. Mappings are counted per address first, so a much
    shared address is one row.
    """
    used = (mappings.select(ip_to_int(ip_decode("public_ip")).alias("address")).where("address is not null")
            .groupBy("address").agg(F.count(F.lit(1)).alias("mappings")))
    sizes = used.select("address", "mappings", F.explode(F.sequence(F.lit(0), F.lit(32))).alias("bits"))
    full = (sizes.groupBy("bits", F.expr("shiftright(address, bits)").alias("place"))
            .agg(F.count(F.lit(1)).alias("addresses"), F.sum("mappings").alias("mappings"))
            .where("addresses = shiftleft(1L, bits)"))
    larger = full.select((F.col("bits") - 1).alias("bits"), F.explode(F.expr("array(2 * place, 2 * place + 1)")).alias("place"))
    first = ip_from_int(F.expr("shiftleft(place, bits)"))
    return (full.join(larger, ["bits", "place"], "left_anti")
            .select(F.concat(first, F.lit("/"), 32 - F.col("bits")).alias("block"), "addresses", "mappings"))


def duplicate_addresses(mappings: DataFrame) -> DataFrame:
    """Decoded private addresses held by two or more mappings (different byte forms included)."""
    return (mappings.select(ip_decode("private_ip").alias("address"), "private_ip", "id")
            .groupBy("address")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("private_ip").alias("forms"),
                 F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("rows") >= 2))


def port_block_overlap(mappings: DataFrame, bucket_ports: int = 4096) -> DataFrame:
    """Overlapping port-block pairs on one public address, plus inverted blocks.

    Blocks are exploded into fixed port buckets and self-joined on (public
    address, bucket): only blocks sharing a bucket meet. A pair is reported
    once, in the bucket holding the first port of the overlap.
    """
    blocks = mappings.select("id", ip_decode("public_ip").alias("public_ip"), "start_port", "end_port")
    valid = blocks.where(F.col("start_port") <= F.col("end_port"))
    exploded = valid.select("*", F.explode(explode_buckets(F.col("start_port"), F.col("end_port"),
                                                           bucket_ports)).alias("bucket"))
    a, b = exploded.alias("a"), exploded.alias("b")
    overlap_lo = F.greatest(F.col("a.start_port"), F.col("b.start_port"))
    overlap_hi = F.least(F.col("a.end_port"), F.col("b.end_port"))
    pairs = (a.join(b, on=(F.col("a.public_ip") == F.col("b.public_ip")) & (F.col("a.bucket") == F.col("b.bucket"))
                    & (F.col("a.id") < F.col("b.id")))
             .where((overlap_lo <= overlap_hi) & (F.col("a.bucket") == bucket_of(overlap_lo, bucket_ports)))
             .select(F.col("a.public_ip").alias("public_ip"), F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"),
                     (overlap_hi - overlap_lo + 1).cast("int").alias("overlap_ports")))
    inverted = (blocks.where(F.col("start_port") > F.col("end_port"))
                .select("public_ip", F.col("id").alias("id_a"), F.lit(None).cast("bigint").alias("id_b"),
                        F.lit(0).alias("overlap_ports")))
    return pairs.unionByName(inverted)


USABLE_PORTS = (1024, 65535)


def nat_pool_utilisation(mappings: DataFrame, chunk_ports: int = 4096) -> DataFrame:
    """Per decoded public address: how much of the usable port range (1024-65535) its blocks cover.

    ports_covered is the size of the union of the non-inverted blocks clipped
    to the usable range; overlap_ports counts ports assigned to more than one
    block; utilisation = ports_covered / 64512. The union is a gaps-and-islands
    pass in port order done with chunked prefix scans (chunks of
    `chunk_ports`), so one crowded address is not sorted whole in one task.
    """
    lo, hi = USABLE_PORTS
    blocks = mappings.select(ip_decode("public_ip").alias("public_ip"), "id",
                             F.greatest(F.col("start_port"), F.lit(lo)).alias("s"),
                             F.least(F.col("end_port"), F.lit(hi)).alias("e"),
                             (F.col("start_port") <= F.col("end_port")).alias("valid"))
    counts = blocks.groupBy("public_ip").agg(F.count(F.lit(1)).alias("mappings"))
    usable = blocks.where(F.col("valid") & (F.col("s") <= F.col("e"))).withColumn(
        "chunk", F.floor(F.col("s") / chunk_ports))
    order = [F.col("s"), F.col("e"), F.col("id")]
    usable = chunked_prefix(usable, ["public_ip"], "chunk", order, "e", "prev_end", how="max", include_current=False)
    usable = usable.withColumn("is_start", F.when(F.col("prev_end").isNull() | (F.col("s") > F.col("prev_end")), 1)
                               .otherwise(0))
    usable = chunked_prefix(usable, ["public_ip"], "chunk", order, "is_start", "island", how="sum")
    islands = (usable.groupBy("public_ip", "island")
               .agg(F.min("s").alias("s"), F.max("e").alias("e"),
                    F.sum((F.col("e") - F.col("s") + 1).cast("bigint")).alias("assigned")))
    per_ip = islands.groupBy("public_ip").agg(
        F.sum((F.col("e") - F.col("s") + 1).cast("bigint")).alias("ports_covered"),
        F.sum("assigned").alias("assigned"))
    size = hi - lo + 1
    return (counts.join(per_ip, "public_ip", "left")
            .select("public_ip", "mappings",
                    F.coalesce("ports_covered", F.lit(0)).cast("bigint").alias("ports_covered"),
                    F.coalesce(F.col("assigned") - F.col("ports_covered"), F.lit(0)).cast("bigint")
                    .alias("overlap_ports"),
                    (F.coalesce("ports_covered", F.lit(0)) / F.lit(size)).alias("utilisation")))
