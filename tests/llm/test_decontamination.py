import random

import numpy as np
from pyspark.sql import functions as F

from natlens.llm import decontamination


def plain_alignment(item, text):
    best, above = 0.0, [0.0] * (len(text) + 1)
    for a in item:
        row = [0.0]
        for j, b in enumerate(text, 1):
            row.append(max(0.0, above[j - 1] + (1 if a == b else -0.5), above[j] - 0.5, row[-1] - 0.5))
        best, above = max(best, *row), row
    return best


def test_alignment_equals_cell_by_cell():
    draw = np.random.default_rng(1)
    left, right = draw.integers(0, 4, (50, 12)), draw.integers(0, 4, (50, 30))
    want = [plain_alignment(a, b) for a, b in zip(left.tolist(), right.tolist())]
    assert np.allclose(decontamination.align(left, right), want)


def words(draw, count):
    return ["".join(draw.choice("aeiourstln") for _ in range(draw.randrange(3, 9))) for _ in range(count)]


def test_copies_and_edited_copies_are_found_and_others_left_alone(spark):
    draw = random.Random(3)
    items = [words(draw, draw.randrange(15, 50)) for _ in range(8)]
    docs, want = [], set()
    for number, item in enumerate(items):
        edited = [w if i % 6 else "other" for i, w in enumerate(item)]
        longer = [x for i, w in enumerate(item) for x in ([w, "and"] if i % 5 == 0 else [w])]
        for copy in (item, edited, longer, [w.upper() + "," for w in item]):
            want.add((len(docs), number))
            docs.append(words(draw, 300) + copy + words(draw, 90))
        docs.append(words(draw, 200) + item[:6] + words(draw, 50))
    docs += [items[0] + words(draw, 20)] * 300  # a passage that very many documents share
    want |= {(i, 0) for i in range(40, 340)}
    table = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    rows = decontamination.contamination(table, bench).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == want and len(rows) == len(want)
    assert all(r.score == 1 for r in rows if r.doc_id % 5 in (0, 3) and r.doc_id < 40)
    clean = decontamination.without_contamination(table, bench)
    assert {r.doc_id for r in clean.collect()} == set(range(len(docs))) - {doc for doc, _ in want}


def test_an_edited_passage_that_many_documents_share_is_found_in_all(spark):
    draw = random.Random(6)
    item = words(draw, 38)
    edited = [w if i % 5 else "other" for i, w in enumerate(item)]
    docs = [" ".join(words(draw, 20) + edited + words(draw, 20)) for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert decontamination.contamination(table, bench).count() == 300
    assert decontamination.without_contamination(table, bench).count() == 0


def edit(draw, item, edits):
    text = [[w] for w in item]
    for _ in range(edits):
        at, kind = draw.randrange(len(text)), draw.randrange(4)
        text[at] = [words(draw, 1), [], text[at] + words(draw, 1), text[at] + words(draw, 2)][kind]
    return [w for part in text for w in part]


def test_all_copies_above_the_limit_are_found_as_by_aligning_everything(spark):
    draw = random.Random(8)
    phrase = words(draw, 4)  # many items share it
    common = words(draw, 30)
    items = [phrase + [draw.choice(common) if draw.random() < 0.3 else words(draw, 1)[0] for _ in range(draw.randrange(3, 40))]
             for _ in range(60)]
    docs = [words(draw, 25) + edit(draw, item, round(len(item) * share)) + phrase + words(draw, draw.randrange(30))
            for item in items for share in (0.2, 0.3, 0.35, 0.4, 0.5)]
    docs += [[w if i % 3 != 1 else "other" for i, w in enumerate(item)] for item in items]
    docs += [[x for w in item for x in (w, "and")][:-1] for item in items]
    number = {}
    coded = [np.array([number.setdefault(w, len(number)) for w in doc]) for doc in docs]
    wide = np.full((len(docs), max(map(len, docs))), -1)
    for row, doc in zip(wide, coded):
        row[:len(doc)] = doc
    want = {}
    for i, item in enumerate(items):
        left = np.tile([number.setdefault(w, len(number)) for w in item], (len(docs), 1))
        want |= {(doc, i): score for doc, score in enumerate((decontamination.align(left, wide) / len(item)).tolist())
                 if score >= 0.5}
    near = sum(score < 0.6 for score in want.values())
    assert near > 100
    table = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.contamination(table, bench).collect()}
    assert found == want


def test_a_phrase_of_many_items_proposes_none_of_them():
    draw = random.Random(9)
    phrase = ["which", "of", "the", "following"]
    items = decontamination.index_items(list(range(500)), [" ".join(phrase + words(draw, 20)) for _ in range(500)])
    number = {w: i for i, w in enumerate(items.vocabulary.to_pylist())}
    text = np.array([number[w] for w in phrase] * 1000)
    assert len(decontamination._places(items, text, np.array([0, len(text)]))[0]) == 0


def test_a_large_benchmark_is_searched_in_blocks(spark):
    draw = random.Random(4)
    items = [" ".join(words(draw, 20)) for _ in range(12)]
    table = spark.createDataFrame(list(enumerate(items)), "doc_id long, text string")
    bench = table.withColumnRenamed("doc_id", "item_id")
    blocks = list(decontamination.benchmark_blocks(bench, block_words=60))
    assert len(blocks) > 1 and sorted(i for block in blocks for i in block.ids) == list(range(12))


def test_odd_rows(spark, odd_docs, no_docs):
    items = [(1, None), (2, ""), (3, "two words"), (None, "dachten"), (4, "der hund und die KATZE schliefen"), (4, "auf dem warmen Ofen")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination(odd_docs, bench).select("doc_id", "item_id").collect()
    assert [tuple(r) for r in found] == [(9, 4)] * 2
    kept = decontamination.without_contamination(odd_docs, bench)
    assert kept.columns == odd_docs.columns and kept.count() == 11
    assert decontamination.contamination(odd_docs, bench.where(F.lit(False))).count() == 0
    assert decontamination.contamination(no_docs, bench).count() == 0
