from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from natlens.llm import class_model


def plain_base(rows):
    """Unigram scores by the definition, with an end token per text."""
    tokens = [(trained, [*(text or "").encode().lower().split(), None]) for trained, text in rows]
    counts = Counter(t for trained, words in tokens if trained for t in words)
    total = sum(counts.values())
    return [(len(words), sum(counts[t] > 0 for t in words), total,
             sum(log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in words)) for _, words in tokens]


@pytest.mark.parametrize("frequent", [100_000, 510])
def test_base_score_equals_the_definition(odd_docs, monkeypatch, frequent):
    monkeypatch.setattr(class_model, "FREQUENT", frequent)
    rule = F.coalesce("doc_id", F.lit(0)) % 3 != 1
    got = class_model.text_scores(odd_docs, rule).collect()
    rows = [(r.t, r.text) for r in odd_docs.select(rule.alias("t"), "text").collect()]
    want = sorted(plain_base(rows))
    for g, w in zip(sorted((r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got), want, strict=True):
        assert g[:3] == w[:3] and g[3] == pytest.approx(w[3])
    assert all(r.score < 0 for r in got)


def test_words_outside_the_held_table_get_their_counts(odd_docs, monkeypatch):
    """With almost no held words, nearly all counts come through the shuffle."""
    monkeypatch.setattr(class_model, "CLUSTERED", 2)
    monkeypatch.setattr(class_model, "FREQUENT", 3)
    got = class_model.text_scores(odd_docs, F.lit(True)).collect()
    want = sorted(plain_base([(True, r.text) for r in odd_docs.select("text").collect()]))
    assert [r[:3] for r in sorted((r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got)] == [w[:3] for w in want]
    assert sum(r.base_score for r in got) == pytest.approx(sum(w[3] for w in want))


def test_exchange_finds_alternating_classes():
    """Words 0-4 are always followed by words 5-9 and the other way round."""
    bigrams = np.zeros((11, 11))
    bigrams[:5, 5:10] = bigrams[5:10, :5] = 20
    bigrams[10, 0] = bigrams[3, 10] = 1
    label = class_model.exchange(bigrams, 10, 2)
    assert len(set(label[:5])) == len(set(label[5:10])) == 1 and label[0] != label[5] and label[10] == 2


def test_classes_predict_word_order_and_probabilities_add_up(spark, monkeypatch):
    monkeypatch.setattr(class_model, "CLASSES", 2)
    draw = np.random.default_rng(5)
    left, right = ([f"{side}{i}" for i in range(30)] for side in "lr")
    texts = [" ".join(w for _ in range(20) for w in (draw.choice(left), draw.choice(right))) for _ in range(80)]
    docs = spark.createDataFrame([*enumerate(texts), (90, " ".join(left)), (91, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in class_model.text_scores(docs, F.col("doc_id") < 70).collect()}
    held_out = [rows[i] for i in range(70, 80)]
    assert all(r.score > r.base_score + 5 for r in held_out)  # which side follows is known
    assert rows[90].score / rows[90].n_tokens < held_out[0].score / held_out[0].n_tokens
    model = class_model.learn_model(docs.where("doc_id < 70"))
    assert np.allclose((10**model.step).sum(1), 1)


@pytest.mark.parametrize("frequent", [100_000, 12])
def test_words_beyond_those_clustered_first_get_classes_by_their_neighbours(spark, monkeypatch, frequent):
    """The words of both sides end alike, so only their neighbours tell them apart."""
    for name, value in (("CLASSES", 2), ("CLUSTERED", 10), ("FREQUENT", frequent)):
        monkeypatch.setattr(class_model, name, value)
    draw = np.random.default_rng(7)
    left, right = ([f"{side}{i}xx" for i in range(60)] for side in "lr")
    weight = 1 / np.arange(1, 61)
    weight /= weight.sum()
    texts = [" ".join(w for _ in range(20) for w in (draw.choice(left, p=weight), draw.choice(right, p=weight)))
             for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {bytes(r.word).decode(): r["class"] for r in class_model.learn_model(docs).lexicon.collect()}
    sides = [{own for word, own in classes.items() if word[0] == side} for side in "lr"]
    assert len(classes) > 100 and len(sides[0]) == len(sides[1]) == 1 and sides[0] != sides[1]
    rows = class_model.text_scores(docs, F.col("doc_id") < 120).where("not trained").collect()
    assert all(r.score > r.base_score + 8 for r in rows)


def test_likelihood_rises_from_sweep_to_sweep(spark, monkeypatch):
    """Four groups of words follow one another in a circle; the sweeps start from 12 clustered words."""
    monkeypatch.setattr(class_model, "CLASSES", 4)
    monkeypatch.setattr(class_model, "CLUSTERED", 12)
    draw = np.random.default_rng(8)
    texts = [" ".join(f"{'abcd'[i % 4]}{int(draw.exponential(12))}x" for i in range(draw.integers(30, 60))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def likelihood(sweeps):
        monkeypatch.setattr(class_model, "SWEEPS", sweeps)
        model = class_model.learn_model(docs)
        classes = {word: int(own) for word, own in zip(model.frequent, model.classes)}
        pairs = class_model.unit_bigrams(docs, classes, 4)
        return (pairs * np.log(np.maximum(pairs, 1) / np.maximum(np.outer(pairs.sum(1), pairs.sum(0)), 1))).sum()

    found = [likelihood(sweeps) for sweeps in (1, 2, 3)]
    assert found[0] < found[1] <= found[2] + 1e-6


def test_sums_and_single_neighbours_count_alike(spark, monkeypatch):
    draw = np.random.default_rng(9)
    texts = [" ".join(f"w{int(draw.exponential(5))}" for _ in range(300)) for _ in range(30)]
    docs = spark.createDataFrame([(text,) for text in texts], "text string").repartition(3)
    gain = draw.random((2 * (class_model.CLASSES + class_model.ENDINGS + 1), 7))
    found = []
    for summed in (1, 8, 10**6):
        monkeypatch.setattr(class_model, "SUMMED", summed)
        rows = class_model.neighbour_states(docs, {b"w0": 3, b"w1": 5})
        found.append({bytes(r.word): r.best for r in class_model.best_classes(rows, gain).collect()})
    expected, n_states = {}, len(gain) // 2
    for text in texts:
        words = text.encode().split()
        state = [n_states - 1, *({b"w0": 3, b"w1": 5}.get(w, class_model.CLASSES + class_model.ending(w)) for w in words), n_states - 1]
        for i, word in enumerate(words):
            expected[word] = expected.get(word, 0) + gain[state[i]] + gain[n_states + state[i + 2]]
    assert found[0] == found[1] == found[2] == {word: int(total.argmax()) for word, total in expected.items()}


def test_a_rare_word_of_many_texts_is_looked_up_once(spark, monkeypatch, rows_moved):
    monkeypatch.setattr(class_model, "CLUSTERED", 2)
    monkeypatch.setattr(class_model, "FREQUENT", 2)
    texts = [" ".join(f"w{(i + j) % 40}" for j in range(30)) for i in range(60)]
    docs = spark.createDataFrame([(i, text, True) for i, text in enumerate(texts)], "doc_id long, text string, trained boolean").coalesce(1)
    model = class_model.learn_classes(docs)
    monkeypatch.setattr(class_model, "_stored", lambda rows: rows)
    found = class_model.class_sequences(docs, model)
    # 60 texts and 38 words, moved to the words' counts and back, and the counts themselves.
    assert rows_moved(found) <= 2 * (60 + 38) + 40
    classes = {bytes(r.word).decode(): r["class"] for r in model.lexicon.collect()}
    assert {r.doc_id: list(r.classes) for r in found.collect()} == {i: [classes[w] for w in t.split()] for i, t in enumerate(texts)}


def test_nothing_to_learn_from(odd_docs, no_docs):
    assert class_model.text_scores(no_docs, F.lit(True)).collect() == []
    rows = class_model.text_scores(odd_docs, F.lit(None).cast("boolean")).collect()
    assert len(rows) == 12 and all(r.n_known == 0 and r.train_tokens == 0 for r in rows)
