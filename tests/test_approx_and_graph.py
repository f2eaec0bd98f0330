"""Approximate aggregates within their error bounds; connected components against a union-find."""

import datetime as dt

import duckdb

from natlens.operators.components import connected_components
from natlens.plans import analytics as N
from natlens.plans.sqltext import ip_decode_sql, ip_to_int_sql


def test_distinct_subscribers_within_bound(spark, sf_mid):
    exact = dict(((d, s), n) for d, s, n in duckdb.connect().execute(
        f"SELECT end_time::DATE, site, count(DISTINCT msisdn) FROM '{sf_mid}/subscriber_sessions.parquet' "
        "GROUP BY ALL").fetchall())
    got = {(r.end_date, r.site): r.subscribers for r in N.subscriber_distinct_approx(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(2 if n < 40 else 0, 0.05 * n), (k, got[k], n)


def test_duration_quantiles_within_rank_bound(spark, sf_mid):
    con = duckdb.connect()
    rows = con.execute(
        "SELECT site, list(date_diff('second', start_time, end_time) ORDER BY 1) FROM (SELECT DISTINCT id, end_time, "
        f"start_time, site FROM '{sf_mid}/subscriber_sessions.parquet' WHERE start_time <= end_time) GROUP BY site"
    ).fetchall()
    durations = {site: sorted(v) for site, v in rows}
    got = {r.site: r for r in N.session_duration_quantiles(spark, sf_mid).collect()}
    assert set(got) == set(durations)
    for site, values in durations.items():
        n = len(values)
        r = got[site]
        assert r.sessions == n
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for v in values if v < value)
            hi = sum(1 for v in values if v <= value)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (site, q, value)


def _union_find(edges, nodes):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for n in nodes:
        find(("m", n))
    for m, a in edges:
        ra, rb = find(("m", m)), find(("a", a))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for n in nodes:
        groups.setdefault(find(("m", n)), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark, sf_mid):
    con = duckdb.connect()
    t = f"'{sf_mid}/subscriber_sessions.parquet'"
    nodes = [r[0] for r in con.execute(f"SELECT DISTINCT msisdn FROM {t} WHERE msisdn IS NOT NULL").fetchall()]
    dec = ip_decode_sql("private_ip")
    edges = con.execute(f"SELECT DISTINCT msisdn, a FROM (SELECT msisdn, {dec} AS a FROM {t}) "
                        f"WHERE msisdn IS NOT NULL AND {ip_to_int_sql('a')} IS NOT NULL").fetchall()
    want = _union_find(edges, nodes)
    got = {r.msisdn: (r.component, r.size) for r in N.subscriber_ip_components(spark, sf_mid).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(size == sizes[comp] for comp, size in got.values())


def test_components_collapse_a_long_chain(spark):
    # A path of 40 subscribers, each sharing an address with the next.
    links = spark.createDataFrame([(f"s{i:03d}", f"s{i + 1:03d}") for i in range(40)], "msisdn string, lead string")
    comps = {r.node: r.component for r in connected_components(links).collect()}
    assert len(comps) == 41 and set(comps.values()) == {"s000"}
