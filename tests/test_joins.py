"""Join building blocks: the dyadic interval cover, chunked prefix scans, size-checked broadcast."""

import random
from pyspark.sql import functions as F

from natlens.operators.joins import broadcast_if_small, dyadic_cover, dyadic_points


def test_dyadic_cover_matches_brute_force(spark):
    rng = random.Random(3)
    intervals = [(i, lo, lo + rng.choice([0, 1, 2, 5, 63, 64, 1000, 5000])) for i, lo in
                 enumerate(rng.randrange(-5000, 20000) for _ in range(300))]
    points = [(j, rng.randrange(-6000, 26000)) for j in range(400)]
    iv = spark.createDataFrame(intervals, "iid int, lo long, hi long")
    pt = spark.createDataFrame(points, "pid int, t long")
    cover = iv.select("iid", F.explode(dyadic_cover(F.col("lo"), F.col("hi"))).alias("d"))
    expanded = pt.select("pid", F.explode(dyadic_points(F.col("t"), 40)).alias("d"))
    got = sorted((r.pid, r.iid) for r in expanded.join(cover, "d").select("pid", "iid").collect())
    want = sorted((j, i) for j, t in points for i, lo, hi in intervals if lo <= t <= hi)
    assert got == want


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))


def test_broadcast_only_when_small(spark):
    small = spark.range(10)
    big = spark.range(1000)
    assert "strategy=broadcast" in str(small.join(broadcast_if_small(small, 100), "id")._jdf.queryExecution().logical())
    assert "strategy=broadcast" not in str(big.join(broadcast_if_small(big, 100), "id")._jdf.queryExecution().logical())


def test_attribution_matches_brute_force_at_any_grain(spark):
    import datetime as dt

    from natlens.operators.bulk import session_attribution

    # Sessions and probes below are made up for the test.
    rng = random.Random(11)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(300):
        start = base + dt.timedelta(seconds=rng.randrange(0, 4 * 3600))
        end = start + dt.timedelta(seconds=rng.choice([0, 1, 5, 59, 60, 61, 700, 3600]))
        port = rng.choice([1024, 3024, 5024])
        rows.append((i, f"S{i}", f"m{i % 7}", b"1681915905", port, port + 1999, start, end))
    sessions = spark.createDataFrame(rows, "id long, session_id string, msisdn string, public_ip binary, "
                                           "start_port int, end_port int, start_time timestamp_ntz, "
                                           "end_time timestamp_ntz")
    probes_rows = [(j, "100.64.0.1", rng.choice([1024, 2000, 3100, 6000, 9000]),
                    base + dt.timedelta(seconds=rng.randrange(0, 4 * 3600 + 60))) for j in range(400)]
    probes = spark.createDataFrame(probes_rows, "probe_id long, public_ip string, port int, at timestamp_ntz")
    want = {}
    for pid, _, port, at in probes_rows:
        hits = [r for r in rows if r[4] <= port <= r[5] and r[6] <= at <= r[7]]
        best = max(hits, key=lambda r: (r[6], -r[0])) if hits else None
        want[pid] = (len(hits), best[2] if best else None, best[1] if best else None)
    for grain in (1, 60, 3600):
        got = {r.probe_id: (r.matches, r.msisdn, r.session_id)
               for r in session_attribution(sessions, probes, grain_seconds=grain).collect()}
        assert got == want, grain
