import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from natlens.llm import quality


def test_tables_learn_an_interaction_that_no_single_feature_shows():
    draw = np.random.default_rng(3)
    features = draw.random((3000, len(quality.FEATURES)))
    target = ((features[:, 2] > 0.5) ^ (features[:, 5] > 0.5)).astype(float)
    model = quality.fit(features[:2000], target[:2000])
    assert (2, 5) in model.pairs
    assert np.mean((quality.score(model, features[2000:]) >= 0.5) == target[2000:]) > 0.9


def test_held_out_texts_and_odd_rows(odd_docs, no_docs):
    draw = np.random.default_rng(4)
    words = ["".join(draw.choice(list("aeionrst"), draw.integers(2, 9))) for _ in range(400)]
    good = [" ".join(draw.choice(words, 80)) + "." for _ in range(120)]
    poor = [" ".join([draw.choice(words) + draw.choice(["###", "$$$"])] * 80) for _ in range(120)]
    sample = pa.table({"text": good[:80] + poor[:80], "label": [1] * 80 + [0] * 80})
    model = quality.learn_quality(sample)
    assert (quality.score(model, quality.measure(pa.array(good[80:]))) > 0.5).all()
    assert (quality.score(model, quality.measure(pa.array(poor[80:]))) < 0.5).all()
    scores = {r.doc_id: r.s for r in odd_docs.select("doc_id", quality.quality_of(F.col("text"), model).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[3] == scores[4] == scores[5]
    assert no_docs.select(quality.quality_of(F.col("text"), model)).collect() == []


def test_one_label_value_or_none():
    for labels in ([], [1, 1]):
        model = quality.learn_quality(pa.table({"text": pa.array(["a b"] * len(labels), pa.string()),
                                                "label": pa.array(labels, pa.int32())}))
        assert 0.5 <= quality.score(model, quality.measure(pa.array(["x"])))[0] < 1
