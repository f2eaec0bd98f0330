import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from natlens.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(texts, min_length, min_count, ratio):
    runs = Counter(run for text in texts for run in re.findall("[a-zA-ZÀ-ÿ]+", text))
    counts = Counter()
    for run, n in runs.items():
        counts[run.encode().lower().decode()] += n
    counts = {word: n for word, n in counts.items() if len(word) >= min_length and n >= min_count}
    near = {word: [other for other in counts if one_apart(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= ratio * counts[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return {(word, forms.get(word), root(word), n, len(near[word]), counts.get(forms.get(word)))
            for word, n in counts.items()}


def misspelt(draw, word):
    at = draw.randrange(len(word))
    letter = draw.choice("abcÉéÿ")
    return draw.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]])


@pytest.mark.parametrize("partitions", [1, 23])
def test_variants_equal_comparing_all_pairs(spark, partitions):
    draw = random.Random(partitions)
    words = ["".join(draw.choice("abcé") for _ in range(draw.randrange(3, 9))) for _ in range(120)]
    words += ["aaaaaa" + "b" * n for n in range(12)] + ["Strasse", "STRASSE", "ÉTUDE", "étude", "ab" * 300]
    for _ in range(3):
        words += [misspelt(draw, draw.choice(words)) for _ in range(250)]
    texts = [", ".join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=200)) + " 12x" for _ in range(60)]
    texts += [" ".join(words)] * 3
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        found = spelling.spelling_variants(spark.createDataFrame([(text,) for text in texts], "text string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    expected = plain_variants(texts, 5, 3, 2)
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected
    assert sum(row.n_near > 0 for row in found) > 100 and any(row.root not in (row.word, row.form) for row in found)


def test_nodes_are_shared_by_exactly_the_words_with_one_beginning(spark):
    draw = random.Random(9)
    words = sorted({"".join(draw.choice("ab") for _ in range(draw.randrange(1, 10))) for _ in range(200)})
    rows = spark.createDataFrame([(word,) for word in words], "word string")
    found = spelling.with_nodes(rows, F.col("word"), "number", "nodes").collect()
    node_of = {}
    for row in found:
        for depth, node in enumerate(row.nodes):
            assert node_of.setdefault(row.word[:depth], node) == node
        shared = sum(other.startswith(row.word[:len(row.nodes)]) for other in words)
        assert len(row.nodes) == len(row.word) + 1 or shared == 1
    assert len(set(node_of.values())) == len(node_of)
    assert [row.word for row in sorted(found, key=lambda row: row.number)] == words


def test_odd_rows(odd_docs, no_docs):
    rows = {row.word: row for row in spelling.spelling_variants(odd_docs).collect()}
    assert rows["clocks"].n == 804 and "é" * 5000 not in rows and all(row.n >= 3 for row in rows.values())
    assert spelling.spelling_variants(no_docs).collect() == []
    with pytest.raises(ValueError):
        spelling.spelling_variants(no_docs, ratio=1)
