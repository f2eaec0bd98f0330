from itertools import product

import numpy as np
from pyspark.sql import functions as F

from natlens.llm import language

ENGLISH = "the people of this town were walking with their children and thinking about what should happen"
GERMAN = "die Menschen dieser Stadt gingen mit ihren Kindern und dachten nach was geschehen sollte"


def test_forward_backward_equals_enumeration():
    draw = np.random.default_rng(1)
    scores, steps = draw.normal(size=(9, 2)), draw.normal(size=(2, 2))
    starts = np.array([0, 6, 6, 9])
    expected = np.zeros((2, 2))
    got = language.forward_backward(scores, starts, steps, expected)
    for a, b in ((0, 6), (6, 9)):
        total = np.zeros((b - a, 2))
        for path in product(range(2), repeat=b - a):
            weight = np.exp(steps[:, path[0]]).sum()
            weight *= np.exp(sum(scores[a + t, s] for t, s in enumerate(path))
                             + sum(steps[s, t] for s, t in zip(path, path[1:])))
            for t, s in enumerate(path):
                total[t, s] += weight
        assert np.allclose(got[a:b], total / total.sum(1, keepdims=True), atol=1e-5)
    assert np.isclose(expected.sum(), 9, atol=1e-4)


def test_long_texts_are_chained_across_lanes(monkeypatch):
    draw = np.random.default_rng(2)
    scores, steps, starts = draw.normal(size=(700, 3)), draw.normal(size=(3, 3)), np.array([0, 400, 410, 700])
    cut = language.forward_backward(scores, starts, steps)
    monkeypatch.setattr(language, "LANE", 1024)
    assert np.allclose(cut, language.forward_backward(scores, starts, steps), atol=1e-4)


def test_code_switched_text_and_odd_rows(spark, odd_docs, no_docs):
    parts = [(ENGLISH.split()[i:i + 8], GERMAN.split()[i:i + 8]) for i in range(7)]
    model = language.fit([" ".join(x) for pair in parts for x in pair], ["en", "de"] * 7)
    mixed = spark.createDataFrame([(f"{ENGLISH} {GERMAN}",)], "text string")
    runs = mixed.select(language.language_of(F.col("text"), model).alias("l")).first().l.runs
    assert [run.lang for run in runs] == ["en", "de"] and abs(runs[1].first_word - len(ENGLISH.split())) <= 1
    rows = odd_docs.select("doc_id", "text", language.language_of(F.col("text"), model).alias("l")).collect()
    assert len(rows) == 12
    for r in rows:
        assert (r.l.lang == "und") == (not any(c.isalpha() for c in r.text or "")) and 0 <= r.l.score <= 1
        assert sum(run.words for run in r.l.runs) == len((r.text or "").split())
    assert no_docs.select(language.language_of(F.col("text"), model)).collect() == []


def test_learning_from_nothing(odd_docs, no_docs):
    model = language.learn_languages(no_docs)
    assert {r.l.lang for r in odd_docs.select(language.language_of(F.col("text"), model).alias("l")).collect()} == {"und"}
    assert language.learn_languages(odd_docs).languages == ["de", "en", "fr"]
