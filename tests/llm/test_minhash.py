import random

import numpy as np
import pyarrow as pa
import pytest

from natlens.llm import minhash


def plain_set(text, shingle):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()


def plain_components(rows, shingle, percent):
    sets = [plain_set(text, shingle) for _, text in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                group[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min(doc_id, least.get(top(i), doc_id))
    return {(doc_id, len(sets[i]), least[top(i)]) for i, (doc_id, _) in enumerate(rows)}


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"w{draw.randrange(10_000)}"
    return words


def families(draw, copies):
    """Originals with copies of none to many edits, copies of copies, copies of one text that only the original links."""
    rows = []
    for _ in range(12):
        base = [f"w{draw.randrange(3000)}" for _ in range(draw.randrange(20, 200))]
        rows += [edited(draw, base, draw.randrange(1 + len(base) // 15)) for _ in range(copies)]
        for _ in range(copies):
            base = edited(draw, base, max(1, len(base) // 40))
            rows.append(base)
    star = [f"s{i}" for i in range(120)]
    rows += [star] + [edited(draw, star, 4) for _ in range(4 * copies)]
    texts = [" ".join(words) for words in rows] + ["", "one", "One", "one two", "Two words", "two words", "É é", "é É"]
    draw.shuffle(texts)
    return list(enumerate(texts, 5))


@pytest.mark.parametrize("shingle, percent, block", [(3, 85, 256), (5, 80, 7)])
def test_components_equal_comparing_all_pairs(spark, monkeypatch, shingle, percent, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    rows = families(random.Random(shingle), 12)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = minhash.near_duplicates(docs, shingle, percent).collect()
    assert {tuple(row) for row in found} == plain_components(rows, shingle, percent)


def test_shingle_sets_and_signatures_follow_the_similarity():
    draw = random.Random(1)
    words = [f"w{i}" for i in range(4000)]
    texts = [" ".join(words), " ".join(edited(draw, words, 120)), "", "a", "A", "a b", "b a", "a a a a a a"]
    values, starts = minhash.shingle_sets(pa.array(texts), 3)
    assert np.diff(starts).tolist() == [len(plain_set(text, 3)) for text in texts]
    sets = [set(values[a:b].tolist()) for a, b in zip(starts, starts[1:])]
    assert sets[3] == sets[4] != sets[5] != sets[6]
    true = len(plain_set(texts[0], 3) & plain_set(texts[1], 3)) / len(plain_set(texts[0], 3) | plain_set(texts[1], 3))
    assert len(sets[0] & sets[1]) / len(sets[0] | sets[1]) == true
    found = minhash.signatures(values, starts)
    assert abs((found[0] == found[1]).mean() - true) < 0.15
    odd = minhash.parities(values, starts)
    differ = np.bitwise_count(odd[:, None] ^ odd[None, :]).sum(2, dtype=int)
    apart = np.array([[len(a ^ b) for a in sets] for b in sets])
    assert (differ <= apart).all() and differ[5, 6] == apart[5, 6] == 2 and differ[0, 1] > 0.5 * apart[0, 1]
    assert (found[2] == 0xFFFFFFFF).all() and (found[3] == found[4]).all()


def test_pairs_at_the_threshold_are_hardly_ever_given_up():
    draw = np.random.default_rng(2)
    needed = minhash.least_matches(0.85)

    def share_kept(similarity, pairs=20_000):
        same = draw.random((pairs, minhash.PLACES)) < similarity
        return len(minhash.surviving(same, np.ones_like(same), needed)) / pairs

    assert share_kept(0.85) > 0.999 and share_kept(0.5) < 0.01 and share_kept(0.3) == 0


def test_odd_rows(odd_docs, no_docs):
    rows = minhash.near_duplicates(odd_docs).collect()
    assert len(rows) == 12
    assert {(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 6), (7, 1), (None, 1), (None, None), (9, 9)} <= {
        (r.doc_id, r.component_id) for r in rows}
    assert minhash.near_duplicates(no_docs).collect() == []
    with pytest.raises(ValueError):
        minhash.near_duplicates(odd_docs, min_percent=0)
