"""Address decoding and parsing on literal vectors, including odd stored forms."""

import pytest
from pyspark.sql import functions as F

from natlens.functions.ipaddr import check_ip_parameter, ip_decode, ip_form, ip_from_int, ip_to_int

VECTORS = [
    (bytes([0xCB, 0x00, 0x71, 0x1E]), "203.0.113.30", "bin4"),
    (bytes([0, 0, 0, 0, 0xCB, 0x00, 0x71, 0x1E]), "203.0.113.30", "bin8"),
    (b"3405803806", "203.0.113.30", "int_text"),
    (b"203.0.113.30", "203.0.113.30", "dotted"),
    (b"167772165", "10.0.0.5", "int_text"),
    (b"10.0.0.5", "46.48.46.53", "bin8"),
    (b"16777216", "55.50.49.54", "bin8"),
    (b"\xff" * 8, "255.255.255.255", "bin8"),
    (b"18446744073709551615", "255.255.255.255", "int_text"),
    (b"18446744073709551616", "18446744073709551616", "other"),
    (b"0000000000000000000000167772165", "10.0.0.5", "int_text"),
    (b"99999999999999999999999", "99999999999999999999999", "other"),
    (b"n/a", "n/a", "other"),
    (b"", "", "other"),
    (bytes.fromhex("20010db8000000000000000000000001"), "0x20010db8000000000000000000000001", "other"),
    (None, "", "null"),
]


def test_decode_vectors(spark):
    df = spark.createDataFrame([(v[0],) for v in VECTORS], "raw binary")
    got = df.select(ip_decode("raw").alias("a"), ip_form("raw").alias("f")).collect()
    assert [(r.a, r.f) for r in got] == [(v[1], v[2]) for v in VECTORS]


def test_null_stays_null_when_asked(spark):
    df = spark.createDataFrame([(None,)], "raw binary")
    assert df.select(ip_decode("raw", null_as_empty=False)).first()[0] is None


def test_int_round_trip(spark):
    texts = ["0.0.0.0", "10.0.0.5", "255.255.255.255", "100.127.255.1", "10.0.0.05", "1.2.3", "::1", " 1.2.3.4", "256.1.1.1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", ip_to_int("t").alias("n")).select("t", "n", ip_from_int("n").alias("back")).collect()
    for r in rows:
        if r.t in ("10.0.0.05", "1.2.3", "::1", " 1.2.3.4", "256.1.1.1"):
            assert r.n is None
        else:
            assert r.back == r.t


def test_parameter_validation():
    assert check_ip_parameter("10.255.255.1") is True
    assert check_ip_parameter("2001:db8::1") is False
    for bad in ["10.0.0.01", "fe80::1%eth0", "1.2.3", "", " 10.0.0.1", "abc"]:
        with pytest.raises(ValueError):
            check_ip_parameter(bad)


def test_safe_mode_reads_eight_character_text_as_text(spark):
    df = spark.createDataFrame([(b"10.0.0.5",), (bytes([0, 0, 0, 0, 10, 0, 0, 5]),), (b"16777216",)], "raw binary")
    got = [r[0] for r in df.select(ip_decode("raw", mode="safe")).collect()]
    assert got == ["10.0.0.5", "10.0.0.5", "1.0.0.0"]


def test_int_coerce(spark):
    from natlens.functions.values import int_coerce
    df = spark.createDataFrame([("12",), ("x",), (None,), ("-3",)], "v string")
    assert [r[0] for r in df.select(int_coerce("v")).collect()] == [12, 0, 0, -3]


def test_collated_lookup_ignores_case_and_accents(spark):
    from natlens.operators.lookups import alarm_site
    # Alarm rows made up for the test.
    rows = [(1, "A1", "B", "siteR"), (2, "A2", "B", "SITER"), (3, "A3", "B", "sitéR"), (4, "A4", "B", "siteA")]
    missing = [("time_raised", "timestamp_ntz"), ("severity", "string"), ("module", "string"), ("message", "string"),
               ("status", "string"), ("updated_by", "int")]
    alarms = spark.createDataFrame(rows, "id long, alarm_id string, block_id string, site string").select(
        "id", "alarm_id", "block_id", "site", *[F.lit(None).cast(t).alias(c) for c, t in missing])
    assert sorted(r.id for r in alarm_site(alarms, "siteR").collect()) == [1]
    assert sorted(r.id for r in alarm_site(alarms, "siteR", collation="UNICODE_CI_AI").collect()) == [1, 2, 3]


def _python_decode(raw):
    """Plain-Python statement of the length-first decoding rule, for comparison."""
    if raw is None:
        return ""

    def dotted(n):
        return ".".join(str((n >> s) & 255) for s in (24, 16, 8, 0))

    if len(raw) in (4, 8):
        return dotted(int.from_bytes(raw, "big"))
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "0x" + raw.hex()
    if text and all("0" <= c <= "9" for c in text) and int(text) <= 2 ** 64 - 1:
        return dotted(int(text))
    return text


def test_decode_matches_python_rule_on_random_bytes(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    samples = []

    digits = st.text(alphabet="0123456789", min_size=1, max_size=24).map(str.encode)
    dotted = st.tuples(*[st.integers(0, 300)] * 4).map(lambda t: ".".join(map(str, t)).encode())

    @settings(max_examples=400, suppress_health_check=list(HealthCheck), database=None)
    @given(st.one_of(st.binary(max_size=17), digits, dotted))
    def collect(raw):
        samples.append(raw)

    collect()
    samples += [b"18446744073709551615", b"18446744073709551616", b"0" * 30 + b"5", b"\xc3\xa9t\xc3\xa9"]
    df = spark.createDataFrame([(s,) for s in samples], "raw binary")
    got = [r[0] for r in df.select(ip_decode("raw")).collect()]
    assert got == [_python_decode(s) for s in samples]
