import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from natlens.llm import toxicity


def test_folding_undoes_disguises():
    assert toxicity.fold("1D10T") == "idiot" and toxicity.fold("l0ser tr@sh") == "loser trash"
    assert toxicity.fold("ѕсum") == "scum" and toxicity.fold("ｓcum") == "scum"
    assert toxicity.fold("10 apples, é 2024") == "10 apples, é 2024"


def test_terms_begin_words_and_exceptions_do_not_count():
    terms = toxicity.automaton(["trash", "scum"], ("trash can",))
    assert toxicity.hits("trashy scum, atrash", terms) == [0, 1]
    assert toxicity.hits("the trash can", terms) == []
    assert toxicity.hits("the trash can is trash", terms) == [0]


def made_up(draw, stem, toxic):
    words = ["".join(draw.choice("aeionrst") for _ in range(draw.randrange(2, 8))) for _ in range(120)]
    if toxic:
        for place in draw.sample(range(120), 5):
            words[place] = stem + draw.choice(["el", "ar", "on", "is"])
    return " ".join(words)


def test_long_text_full_of_exception_phrases():
    terms = toxicity.automaton(["trash", "scum"], ("trash can", "can trash can"))
    assert toxicity.hits("a trash can, " * 200_000 + "trash", terms) == [0]
    assert toxicity.hits("can trash can trash scum can trash", terms) == [0, 1, 0]


def test_stems_of_another_language_are_learned():
    draw = random.Random(5)
    texts = [(made_up(draw, "brakz", toxic), toxic) for toxic in [1] * 60 + [0] * 200]
    model = toxicity.learn_toxicity(pa.table({"text": [t for t, _ in texts], "label": [x for _, x in texts]}))
    assert any(term.startswith("brakz") for term in model.weights)
    fresh = [made_up(draw, "brakz", toxic) for toxic in [1] * 50 + [0] * 50]
    found = toxicity.density(fresh, model, toxicity.automaton(list(model.weights), model.exceptions))
    assert (found[:50] > model.offset).all() and (found[50:] < model.offset).all()


def test_odd_rows_and_no_labels(spark, odd_docs, no_docs):
    model = toxicity.learn_toxicity(pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.int32())}))
    scores = [r.s for r in odd_docs.select(toxicity.toxicity_of(F.col("text"), model).alias("s")).collect()]
    assert len(scores) == 12 and np.max(scores) < 0.5
    insult = spark.createDataFrame([("you stupid m0ron, what an idiot",)], "text string")
    assert insult.select(toxicity.toxicity_of(F.col("text"), model)).first()[0] > 0.7
    assert no_docs.select(toxicity.toxicity_of(F.col("text"), model)).collect() == []
