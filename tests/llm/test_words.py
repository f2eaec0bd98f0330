import random

import numpy as np
import pyarrow as pa

from natlens.llm.words import expand, split_words, steps, sums


def test_words_are_runs_of_other_characters():
    texts = [" a  b\t\x0bc\n", "", "x", "é\xa0y \x1c a"]
    words = split_words(pa.array(texts))
    distinct = words.distinct.to_pylist()
    got = [[distinct[i] for i in words.ids[a:b]] for a, b in zip(words.starts, words.starts[1:])]
    assert got == [["a", "b", "c"], [], ["x"], ["é\xa0y", "\x1c", "a"]]


def test_steps_keep_every_text():
    draw = random.Random(2)
    texts = [draw.choice([None, "", "ab" * draw.randrange(60)]) for _ in range(200)]
    parts = [part.to_pylist() for part in steps(pa.array(texts), 100)]
    assert sum(parts, []) == [text or "" for text in texts]
    assert all(len(part) == 1 or sum(map(len, part)) <= 100 for part in parts)


def test_sums_and_expand():
    assert sums(np.array([1.0, 2, 3]), np.array([0, 0, 2, 3])).tolist() == [0, 3, 3]
    assert expand(np.array([5, 0, 9]), np.array([2, 0, 3])).tolist() == [5, 6, 9, 10, 11]
