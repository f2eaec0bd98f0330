"""Address jobs: decoding, storage-form profile, canonical integers, sharing, overlaps."""

from pyspark.sql import DataFrame, SparkSession

from natlens.operators import addresses as ops
from natlens.plans.sqltext import ip_decode_sql, ip_to_int_sql
from natlens.sources import read_table


def ip_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.decode_distinct(read_table(spark, tables_dir, "nat_mappings"),
                               read_table(spark, tables_dir, "subscriber_sessions"))


def ip_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ip_kind(read_table(spark, tables_dir, "nat_mappings"),
                       read_table(spark, tables_dir, "subscriber_sessions"))


def ip_to_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ip_to_int_rows(read_table(spark, tables_dir, "nat_mappings"))


def cgnat_sharing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cgnat_sharing(read_table(spark, tables_dir, "nat_mappings"))


def chk_unique_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_addresses(read_table(spark, tables_dir, "nat_mappings"))


def port_block_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.port_block_overlap(read_table(spark, tables_dir, "nat_mappings"))


def nat_pool_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port-range coverage of every public address by its mapping blocks."""
    return ops.nat_pool_utilisation(read_table(spark, tables_dir, "nat_mappings"))


def public_pool_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address blocks of the public pool, for firewall rules and for telling other networks."""
    return ops.public_pool_blocks(read_table(spark, tables_dir, "nat_mappings"))


# ------------------------------------------------------ equivalent SQL

_RAW_ADDRESSES_SQL = """
    SELECT 'cgnat_table' AS table_name, 'private_ip' AS column_name, private_ip AS raw FROM nat_mappings
    UNION ALL SELECT 'cgnat_table', 'public_ip', public_ip FROM nat_mappings
    UNION ALL SELECT 'session_table', 'private_ip', private_ip FROM subscriber_sessions
    UNION ALL SELECT 'session_table', 'public_ip', public_ip FROM subscriber_sessions"""

IP_DECODE_SQL = (f"SELECT raw, {ip_decode_sql('raw')} AS address FROM "
                 f"(SELECT DISTINCT raw FROM ({_RAW_ADDRESSES_SQL}) WHERE raw IS NOT NULL)")

_TEXT = "try(decode(raw))"
_STRIPPED = f"ltrim({_TEXT}, '0')"
_FORM_SQL = (
    "CASE WHEN raw IS NULL THEN 'null' WHEN octet_length(raw) = 4 THEN 'bin4' WHEN octet_length(raw) = 8 THEN 'bin8' "
    f"WHEN regexp_full_match({_TEXT}, '[0-9]+') AND (length({_STRIPPED}) < 20 OR (length({_STRIPPED}) = 20 "
    f"AND {_STRIPPED} <= '18446744073709551615')) THEN 'int_text' "
    f"WHEN {ip_to_int_sql(_TEXT)} IS NOT NULL THEN 'dotted' ELSE 'other' END"
)

IP_KIND_SQL = (
    f"SELECT table_name, column_name, {_FORM_SQL} AS form, count(*) AS rows, "
    f"count(*) FILTER (WHERE octet_length(raw) IN (4, 8) AND regexp_full_match({_TEXT}, '[0-9.]+')) AS ambiguous "
    f"FROM ({_RAW_ADDRESSES_SQL}) GROUP BY ALL"
)

IP_TO_INT_SQL = (f"SELECT id, {ip_to_int_sql(ip_decode_sql('private_ip'))} AS private_int, "
                 f"{ip_to_int_sql(ip_decode_sql('public_ip'))} AS public_int FROM nat_mappings")

_DECODED_MAPPINGS_SQL = (f"SELECT id, {ip_decode_sql('private_ip')} AS private_ip, private_ip AS raw_private, "
                         f"{ip_decode_sql('public_ip')} AS public_ip, start_port, end_port FROM nat_mappings")

CGNAT_SHARING_SQL = (
    "SELECT public_ip, count(*) AS mappings, count(DISTINCT private_ip) AS private_addresses, "
    "min(start_port) AS min_start_port, max(end_port) AS max_end_port, "
    "coalesce(sum(CASE WHEN start_port <= end_port THEN end_port::BIGINT - start_port + 1 END), 0)::BIGINT AS ports "
    f"FROM ({_DECODED_MAPPINGS_SQL}) GROUP BY public_ip"
)

CHK_UNIQUE_IP_SQL = (
    "SELECT private_ip AS address, count(*) AS rows, count(DISTINCT raw_private) AS forms, list_sort(list(id)) AS ids "
    f"FROM ({_DECODED_MAPPINGS_SQL}) GROUP BY private_ip HAVING count(*) >= 2"
)

PORT_BLOCK_OVERLAP_SQL = (
    f"WITH m AS ({_DECODED_MAPPINGS_SQL}) "
    "SELECT a.public_ip, a.id AS id_a, b.id AS id_b, "
    "(least(a.end_port, b.end_port) - greatest(a.start_port, b.start_port) + 1)::INTEGER AS overlap_ports "
    "FROM m a JOIN m b ON a.public_ip = b.public_ip AND a.id < b.id "
    "WHERE a.start_port <= a.end_port AND b.start_port <= b.end_port "
    "AND greatest(a.start_port, b.start_port) <= least(a.end_port, b.end_port) "
    "UNION ALL SELECT public_ip, id, NULL, 0 FROM m WHERE start_port > end_port"
)

NAT_POOL_UTILISATION_SQL = (
    f"WITH m AS ({_DECODED_MAPPINGS_SQL}), "
    "b AS (SELECT public_ip, id, greatest(start_port, 1024) AS s, least(end_port, 65535) AS e FROM m "
    "WHERE start_port <= end_port AND greatest(start_port, 1024) <= least(end_port, 65535)), "
    "p AS (SELECT *, max(e) OVER (PARTITION BY public_ip ORDER BY s, e, id "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM b), "
    "i AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY public_ip ORDER BY s, e, id ROWS UNBOUNDED PRECEDING) AS island FROM p), "
    "isl AS (SELECT public_ip, island, max(e) - min(s) + 1 AS covered, sum(e - s + 1) AS assigned FROM i "
    "GROUP BY public_ip, island), "
    "u AS (SELECT public_ip, sum(covered)::BIGINT AS ports_covered, sum(assigned)::BIGINT AS assigned FROM isl "
    "GROUP BY public_ip), "
    "c AS (SELECT public_ip, count(*) AS mappings FROM m GROUP BY public_ip) "
    "SELECT c.public_ip, c.mappings, coalesce(u.ports_covered, 0) AS ports_covered, "
    "coalesce(u.assigned - u.ports_covered, 0) AS overlap_ports, coalesce(u.ports_covered, 0) / 64512.0 AS utilisation "
    "FROM c LEFT JOIN u ON c.public_ip = u.public_ip"
)

PUBLIC_POOL_BLOCKS_SQL = f"""
WITH used AS (SELECT {ip_to_int_sql(ip_decode_sql('public_ip'))} AS address, count(*) AS mappings FROM nat_mappings
              GROUP BY 1 HAVING address IS NOT NULL),
full_blocks AS (SELECT bits, address // (1::BIGINT << bits) AS place, count(*) AS addresses, sum(mappings) AS mappings
                FROM used, range(33) s(bits) GROUP BY 1, 2 HAVING count(*) = 1::BIGINT << bits)
SELECT concat_ws('.', first // 16777216, first // 65536 % 256, first // 256 % 256, first % 256) || '/' || (32 - bits) AS block,
  addresses, mappings
FROM (SELECT *, place * (1::BIGINT << bits) AS first FROM full_blocks) f
WHERE NOT EXISTS (SELECT 1 FROM full_blocks g WHERE g.bits = f.bits + 1 AND g.place = f.place // 2)"""
