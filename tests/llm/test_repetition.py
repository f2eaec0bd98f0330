import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from natlens.llm import repetition


def plain_lengths(words):
    def common(i, j):
        size = 0
        while max(i, j) + size < len(words) and words[i + size] == words[j + size]:
            size += 1
        return size

    return [max((common(i, j) for j in range(len(words)) if j != i), default=0) for i in range(len(words))]


def test_repeats_equal_all_comparisons():
    draw = random.Random(1)
    for _ in range(150):
        texts = [[draw.randrange(draw.choice((1, 2, 3, 9))) for _ in range(draw.randrange(30))] for _ in range(draw.randrange(1, 5))]
        starts = np.cumsum([0] + [len(text) for text in texts])
        got = repetition.repeat_lengths(np.array(sum(texts, []), int), starts)
        assert got.tolist() == [x for text in texts for x in plain_lengths(text)]


def test_counts_of_a_text():
    line = "one two three four five six seven eight"
    text = f"{line}\n\n{line}\n \n#a $ | {line} <é>"
    counts = repetition.measure(pa.array([text, ""]), 8).to_pylist()
    assert counts[0] == {"n_words": 28, "word_chars": len("".join(text.split())), "n_symbols": 5, "n_dup_lines": 1,
                         "n_repeat_words": 24, "repeated_words": 24, "longest_repeat": 8}
    assert set(counts[1].values()) == {0}


def test_verdicts_and_odd_rows(odd_docs, no_docs):
    counts = repetition.repetition_of(F.col("text"))
    rows = odd_docs.select("doc_id", counts.alias("c")).withColumn("ok", repetition.passes_repetition(F.col("c"))).collect()
    assert {r.doc_id for r in rows if not r.ok} == {7}
    assert next(r.c for r in rows if r.doc_id == 7).longest_repeat == 799 * 36
    assert no_docs.select(counts).collect() == []
