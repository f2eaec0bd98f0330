"""Quality rules on repetition, from a suffix array over the words of each text.

Suffixes are sorted by prefix doubling, all texts of a batch at once; only those
that still tie are sorted again. Neighbours in the suffix array bound the
longest-common-prefix intervals, so the longer of a suffix's two common
prefixes is the longest repeated run of words that begins there. The union of
these runs is the text's repeated part. A text fails if that part, or the
longest run, is too large.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from natlens.llm.words import Words, split_words, steps

#: Characters that count as symbols.
SYMBOLS = "[#*$%&|<>]"
FIELDS = [("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
          ("n_repeat_words", pa.int64()), ("repeated_words", pa.int64()), ("longest_repeat", pa.int64())]
RESULT_SQL = "struct<" + ",".join(f"{name}:bigint" for name, _ in FIELDS) + ">"


def repeat_lengths(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run of words that begins there and occurs again in its text."""
    count = len(ids)
    if not count:
        return np.zeros(0, np.int64)
    text_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    # Words of different texts differ, so no run is matched across texts. One end mark of its own closes the array.
    _, rank = np.unique(text_of * (int(ids.max()) + 1) + ids, return_inverse=True)
    levels = [np.append(rank, -1)]
    sizes = np.bincount(rank)
    rank = (np.cumsum(sizes) - sizes)[rank]
    tied = np.flatnonzero(sizes[levels[0][:-1]] > 1)
    levels[0] = np.append(rank, -1)
    width = 1
    while len(tied):
        after = levels[-1][np.minimum(tied + width, count)]
        order = np.lexsort((after, rank[tied]))
        tied, after = tied[order], after[order]
        old = rank[tied]
        new_group = np.ones(len(tied), bool)
        new_group[1:] = old[1:] != old[:-1]
        split = new_group.copy()
        split[1:] |= after[1:] != after[:-1]
        place = np.arange(len(tied))
        begin = np.maximum.accumulate(np.where(new_group, place, 0))
        head = np.maximum.accumulate(np.where(split, place, 0))
        rank = rank.copy()
        rank[tied] = old + head - begin
        levels.append(np.append(rank, -1))
        run = np.diff(np.append(np.flatnonzero(split), len(tied)))
        tied = tied[np.repeat(run, run) > 1]
        width *= 2
    order = np.empty(count, np.int64)
    order[rank] = np.arange(count)
    first, second = order[:-1], order[1:]
    pairs = np.flatnonzero(levels[0][first] == levels[0][second])
    common = np.zeros(len(pairs), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = (np.minimum(side[pairs] + common, count) for side in (first, second))
        common += np.where((levels[level][a] == levels[level][b]) & (a != b), 1 << level, 0)
    longest = np.zeros(count, np.int64)
    np.maximum.at(longest, first[pairs], common)
    np.maximum.at(longest, second[pairs], common)
    return longest


def covered(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text, how many words lie in the union of the runs that begin at each word with the given lengths."""
    edge = np.zeros(len(lengths) + 1, np.int64)
    begins = np.flatnonzero(lengths)
    edge[begins] += 1
    np.subtract.at(edge, begins + lengths[begins], 1)
    total = np.concatenate([[0], np.cumsum(np.cumsum(edge[:-1]) > 0)])
    return total[starts[1:]] - total[starts[:-1]]


def repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    return len(lines) - len(set(lines))


def measure(texts: pa.Array, min_run: int) -> pa.Array:
    words: Words = split_words(texts)
    count = np.diff(words.starts)
    lengths = repeat_lengths(words.ids, words.starts)
    chars = np.concatenate([[0], np.cumsum(pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)[words.ids])])
    runs = np.where(lengths >= min_run, lengths, 0)
    longest = np.zeros(len(count), np.int64)
    filled = count > 0
    if filled.any():
        longest[filled] = np.maximum.reduceat(runs, words.starts[:-1][filled])
    columns = [count, chars[words.starts[1:]] - chars[words.starts[:-1]],
               pc.count_substring_regex(texts, SYMBOLS).to_numpy(zero_copy_only=False),
               [repeated_lines(text) for text in texts.to_pylist()],
               covered(np.where(lengths >= 3, 3, 0), words.starts), covered(runs, words.starts), longest]
    return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns],
                                      fields=[pa.field(*field) for field in FIELDS])


def repetition_of(text: Column, min_run: int = 8) -> Column:
    """Struct of counts over a whole text; a null text counts as empty.

    n_words; word_chars, their characters; n_symbols; n_dup_lines, lines with a
    word that equal an earlier line; n_repeat_words, words in three-word windows
    found twice or more; repeated_words, words covered by runs of `min_run` or
    more words that occur again; longest_repeat, the longest such run.
    """
    @F.arrow_udf(RESULT_SQL)
    def count(texts: pa.Array) -> pa.Array:
        parts = [measure(part, min_run) for part in steps(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(FIELDS))

    return count(text)


def passes_repetition(counts: Column, max_share: float = 0.3, max_run: int = 200) -> Column:
    """True if repeated runs cover at most `max_share` of the words and none is longer than `max_run` words."""
    return (counts["repeated_words"] <= max_share * counts["n_words"]) & (counts["longest_repeat"] <= max_run)
