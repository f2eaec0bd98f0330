"""SQL text fragments used to state what some jobs return, as plain SQL.

The equivalent-SQL constants beside the jobs in :mod:`natlens.plans` are
written in a portable dialect (DuckDB) over views named like the stored
tables; tests run them and compare the rows with the Spark job. The address
decoding rule is long, so it is spelled once here.
"""


def dotted_sql(n: str) -> str:
    """Dotted text of the low 32 bits of integer expression `n`."""
    return (f"concat_ws('.', ((({n}) >> 24) & 255)::VARCHAR, ((({n}) >> 16) & 255)::VARCHAR, "
            f"((({n}) >> 8) & 255)::VARCHAR, (({n}) & 255)::VARCHAR)")


def ip_decode_sql(c: str) -> str:
    """Length-first decoding of raw address bytes `c` to text ('' for null, 0x-hex when not UTF-8)."""
    text = f"try(decode({c}))"
    stripped = f"ltrim({text}, '0')"
    fits = (f"(regexp_full_match({text}, '[0-9]+') AND (length({stripped}) < 20 OR "
            f"(length({stripped}) = 20 AND {stripped} <= '18446744073709551615')))")
    int_value = f"((CASE WHEN {stripped} = '' THEN 0 ELSE {stripped}::HUGEINT END) % 4294967296)::BIGINT"
    binary_value = f"('0x' || hex({c}))::UBIGINT"
    return (f"(CASE WHEN {c} IS NULL THEN '' "
            f"WHEN octet_length({c}) IN (4, 8) THEN {dotted_sql(binary_value)} "
            f"WHEN {fits} THEN {dotted_sql(int_value)} "
            f"WHEN {text} IS NOT NULL THEN {text} "
            f"ELSE '0x' || lower(hex({c})) END)")


DOTTED_QUAD_SQL_RE = (r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])\."
                      r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])\."
                      r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])\."
                      r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])")


def ip_to_int_sql(t: str) -> str:
    """Integer of dotted-quad text `t`, NULL unless it is a valid quad."""
    parts = [f"split_part({t}, '.', {i})::BIGINT" for i in range(1, 5)]
    value = f"({parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]})"
    return f"(CASE WHEN regexp_full_match({t}, '{DOTTED_QUAD_SQL_RE}') THEN {value} END)"
