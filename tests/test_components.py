"""Connected components against a union-find, on shapes that are slow for label passing."""

import random

from natlens.operators import components
from natlens.operators.components import connected_components


def union_find(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def run(spark, pairs):
    rows = connected_components(spark.createDataFrame(pairs, "x long, y long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_long_path_with_falling_numbers(spark, monkeypatch):
    """The smallest numbers sit at both ends and the ones between fall: still few passes, one component."""
    passes = []
    least = components.F.least
    monkeypatch.setattr(components.F, "least", lambda *a: passes.append(1) or least(*a))
    path = [0, *range(1000, 1, -1), 1]
    assert run(spark, list(zip(path, path[1:]))) == dict.fromkeys(path, 0)
    assert len(passes) <= 20


def test_random_graph_loops_and_repeats(spark):
    draw = random.Random(5)
    pairs = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)]
    pairs += pairs[:20] + [(b, a) for a, b in pairs[:20]] + [(7, 7)]
    assert run(spark, pairs) == union_find([p for p in pairs if p[0] != p[1]])


def test_no_links(spark):
    assert run(spark, []) == {}
    assert run(spark, [(3, 3), (None, 4)]) == {}
