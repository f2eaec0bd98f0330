import random

import numpy as np
import pytest
import xxhash

from natlens.llm import simhash


def plain_fingerprint(text, shingle):
    words = text.encode().lower().split()
    parts = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(part, 42) for part in parts]
    value = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    return value - (value >> 63 << 64)


def test_fingerprints_equal_a_plain_count():
    draw = random.Random(1)
    texts = ["", " \n", "One", "a b C", "É a  b c d"] + [" ".join(draw.choice("abcdefgh") for _ in range(n))
                                                        for n in (4, 5, 255, 258, 259, 600, 3000)]
    assert simhash.fingerprints(texts, 4).tolist() == [plain_fingerprint(text, 4) for text in texts]
    assert simhash.fingerprints([], 4).tolist() == []


@pytest.mark.parametrize("max_bits, block", [(4, 512), (4, 5), (2, 512)])
def test_links_connect_like_all_pairs(spark, monkeypatch, max_bits, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    draw = random.Random(max_bits)
    values = {draw.getrandbits(64) for _ in range(60)}
    for value in list(values)[:40]:  # chains and dense groups of neighbours at 0 to 6 bits
        for _ in range(8):
            for bit in draw.sample(range(64), draw.randrange(7)):
                value ^= 1 << bit
            values.add(value)
    values = np.array(sorted(values), np.uint64).astype(np.int64)
    marks = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    got = {r.node: r.component for r in simhash.connected_components(simhash.near_links(marks, max_bits)).collect()}
    group = {int(v): int(v) for v in values}
    for a in group:
        for b in list(group):
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits and group[a] != group[b]:
                old, new = group[b], group[a]
                group = {k: new if g == old else g for k, g in group.items()}
    sides = {}
    for v, g in group.items():
        sides.setdefault(g, set()).add(v)
    assert {frozenset(s) for s in sides.values() if len(s) > 1} == {
        frozenset(k for k, c in got.items() if c == d) for d in set(got.values())}


def test_groups_and_survivors_of_odd_rows(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    groups = {(r.doc_id, r.component_id) for r in rows}
    assert len(rows) == 12 and {(1, 1), (2, 1), (3, 3), (4, 3), (5, 3), (None, 1), (None, 3)} <= groups
    kept = simhash.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    # Document 7 repeats the prose of document 1 over and over, which gives nearly the same shingles.
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 6, 8, 9]
    assert simhash.near_duplicates(no_docs).collect() == simhash.without_near_duplicates(no_docs).collect() == []


def test_fingerprints_that_differ_in_the_top_bit_are_linked():
    values = np.array([0x799105063924CC8B, 0xF99105263924CC8B, 1], np.uint64).view(np.int64)
    assert simhash.tree_links(values, 4) == [(int(values[0]), int(values[1]))]


def test_one_doc_id_for_two_texts_loses_no_group(spark):
    other = " ".join(f"word{i}" for i in range(40))
    text = " ".join(f"text{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (2, text), (2, other), (3, other), (None, other), (None, "x y")], "doc_id long, text string")
    kept = simhash.without_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "x y"), (1, text), (2, other)]


def test_distance_beyond_the_index_is_refused(odd_docs):
    with pytest.raises(ValueError):
        simhash.near_duplicates(odd_docs, max_bits=5)


def test_filing_stays_out_of_broadcasts(spark, capsys):
    # Few bytes before filing, 66 times as many rows after it: a size estimate made before would allow a broadcast.
    marks = spark.range(2000).selectExpr("xxhash64(id div 2) ^ (id % 2) AS fingerprint").distinct()
    links = simhash.near_links(marks)
    assert len({frozenset(link) for link in links.collect()}) == 1000
    links.explain()
    final = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert "SortMergeJoin" in final and "Broadcast" not in final
