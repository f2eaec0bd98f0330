"""Text quality as a generalised additive model with pairwise interactions.

The score of a text is the sum of one table entry per feature and one per
chosen pair of features, read at the text's bins. Cyclic boosting learns the
tables: each pass fits a shallow tree on one feature, or on one pair, to what
the others leave unexplained. Scoring is binning and addition over arrays, and
every table can be read as the effect of its feature.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from natlens.llm.words import Words, split_words, steps, sums

#: What is measured of a text, in the order of the columns of :func:`measure`. Shares are of its words.
FEATURES = ("log_words", "mean_length", "distinct_share", "repeats_previous", "has_symbol", "only_symbols",
            "all_capitals", "ends_emphatic", "has_digit", "starts_capital", "ends_sentence", "short_words",
            "top_word_share", "log_lines")
MAX_BINS, PAIR_BINS = 32, 8


class Model(NamedTuple):
    base: float
    edges: list[np.ndarray]  # bin edges per feature
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_edges: list[np.ndarray]
    pair_tables: list[np.ndarray]


def measure(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per text; a text without words has zeros."""
    words: Words = split_words(texts)
    count = np.diff(words.starts)

    def traits(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(words.distinct, pattern).to_numpy(zero_copy_only=False)

    length = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)
    per_word = np.stack([length, traits(r"[#*$%&|<>=]"), traits(r"^[^\p{L}\p{N}]+$"), traits(r"^[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$"),
                         traits(r"!$"), traits(r"[0-9]"), traits(r"^\p{Lu}"), traits(r"[.?]$"), length <= 3], 1)
    share = sums(per_word.astype(np.float32)[words.ids], words.starts) / np.maximum(count, 1)[:, None]
    again = np.zeros(len(words.ids))
    again[1:] = words.ids[1:] == words.ids[:-1]
    text_of = np.repeat(np.arange(len(count), dtype=np.int64), count)
    groups, sizes = np.unique(text_of * max(1, len(words.distinct)) + words.ids, return_counts=True)
    owner = groups // max(1, len(words.distinct))
    top = np.zeros(len(count))
    np.maximum.at(top, owner, sizes)
    lines = pc.count_substring(texts, "\n").to_numpy(zero_copy_only=False) + 1
    some = np.maximum(count, 1)
    return np.column_stack([np.log1p(count), share[:, 0], np.bincount(owner, minlength=len(count)) / some,
                            sums(again, words.starts) / some, share[:, 1:], top / some,
                            np.where(count > 0, np.log(lines), 0)])


def _best_cut(gain: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    left_g, left_w = np.cumsum(gain)[:-1], np.cumsum(weight)[:-1]
    right_g, right_w = gain.sum() - left_g, weight.sum() - left_w
    value = left_g**2 / (left_w + 1) + right_g**2 / (right_w + 1)
    return (int(value.argmax()) + 1, float(value.max())) if len(value) else (0, 0.0)


def _tree(gain: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Newton step of a shallow tree over the bins of one feature."""
    cut, _ = _best_cut(gain, weight)
    if not depth or not cut:
        return np.full(len(gain), gain.sum() / (weight.sum() + 1))
    return np.concatenate([_tree(gain[:cut], weight[:cut], depth - 1), _tree(gain[cut:], weight[cut:], depth - 1)])


def _pair_tree(gain: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Newton step of the best tree that cuts the first feature once and each side by the second; with its value."""
    best, total = np.zeros_like(gain), 0.0
    for cut in range(1, len(gain)):
        step, value = np.zeros_like(gain), 0.0
        for side in (slice(None, cut), slice(cut, None)):
            g, w = gain[side].sum(0), weight[side].sum(0)
            across, side_value = _best_cut(g, w)
            value += side_value
            step[side, :across] = g[:across].sum() / (w[:across].sum() + 1)
            step[side, across:] = g[across:].sum() / (w[across:].sum() + 1)
        if value > total:
            best, total = step, value
    return best, total


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def fit(features: np.ndarray, target: np.ndarray, cycles: int = 150, rate: float = 0.1, pairs: int = 6) -> Model:
    """Learn the tables for a 0/1 target; without both values the model gives the share seen (0.5 for no rows)."""
    count, width = features.shape
    share = (target.sum() + 0.5) / (count + 1)
    model = Model(float(np.log(share / (1 - share))), [], [], [], [], [])
    if not count or target.min() == target.max():
        return model._replace(edges=[np.zeros(0)] * width, tables=[np.zeros(1)] * width)
    edges = [_edges(column, MAX_BINS) for column in features.T]
    bins = [np.searchsorted(e, column, side="right") for e, column in zip(edges, features.T)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    logit = np.full(count, model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-logit))
        return target - chance, chance * (1 - chance)

    for _ in range(cycles):
        for b, table in zip(bins, tables):
            gain, weight = slopes()
            step = rate * _tree(np.bincount(b, gain, len(table)), np.bincount(b, weight, len(table)))
            table += step
            logit += step[b]
    coarse = [_edges(column, PAIR_BINS) for column in features.T]
    cells = [np.searchsorted(e, column, side="right") for e, column in zip(coarse, features.T)]

    def pair_step(i: int, j: int) -> tuple[np.ndarray, float]:
        shape = len(coarse[i]) + 1, len(coarse[j]) + 1
        place = cells[i] * shape[1] + cells[j]
        gain, weight = (np.bincount(place, x, shape[0] * shape[1]).reshape(shape) for x in slopes())
        return _pair_tree(gain, weight)

    chosen = sorted(combinations(range(width), 2), key=lambda p: -pair_step(*p)[1])[:pairs]
    pair_tables = [np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1)) for i, j in chosen]
    for _ in range(cycles // 3):
        for (i, j), table in zip(chosen, pair_tables):
            step = rate * pair_step(i, j)[0]
            table += step
            logit += step[cells[i], cells[j]]
    return Model(model.base, edges, tables, chosen, coarse, pair_tables)


def score(model: Model, features: np.ndarray) -> np.ndarray:
    """Chance of label 1 for each row of features."""
    logit = np.full(len(features), model.base)
    for edges, table, column in zip(model.edges, model.tables, features.T):
        logit += table[np.searchsorted(edges, column, side="right")]
    for (i, j), table in zip(model.pairs, model.pair_tables):
        logit += table[np.searchsorted(model.pair_edges[i], features[:, i], side="right"),
                       np.searchsorted(model.pair_edges[j], features[:, j], side="right")]
    return 1 / (1 + np.exp(-logit))


def learn_quality(sample: pa.Table) -> Model:
    """Fit on a table of text and label (1: good, 0: poor)."""
    texts = sample["text"].combine_chunks()
    features = [measure(part) for part in steps(texts, 1 << 20)] or [np.zeros((0, len(FEATURES)))]
    return fit(np.concatenate(features), sample["label"].to_numpy().astype(float))


def quality_of(text: Column, model: Model) -> Column:
    """Chance (0 to 1) that a text is good. A null text is scored like an empty one."""
    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([score(model, measure(part)) for part in steps(texts)] or [np.zeros(0)]))

    return judge(text)
