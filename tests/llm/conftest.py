"""Documents with every odd case, for all corpus operators."""

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score double, label int, word string, "
          "fingerprint string, row long, ids string, counts int")
PROSE = ("It was a bright cold day and the clocks were striking while people walked along the river to work, "
         "talking about weather, trains, bread and the long winter that would not end before April came again")


def row(doc_id, text, lang="en"):
    return doc_id, text, lang, "s", 1, 0.5, 1, "w", "f", 3, "i", 2


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and blank texts, a very long one, repeated rows, and columns named like the operators' own."""
    rows = [row(1, PROSE), row(2, PROSE), row(2, PROSE), row(3, None), row(4, ""), row(5, " \n\t "), row(6, "!?"),
            row(None, PROSE, None), row(None, None, None), row(7, (PROSE + "\n") * 800), row(8, "é" * 5000, "fr"),
            (9, "Der Hund und die Katze schliefen auf dem warmen Ofen", "de", *[None] * 9)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
