"""Benchmark passages in training text: rare n-gram seeds, then Smith-Waterman alignment.

The seeds of a benchmark item are its rarest pairs of neighbouring words, counted
over the benchmark. A pair also counts as found with one word put in between. An
item keeps so many pairs that edits which leave its score at the limit or above
cannot break them all, so no such copy is missed, however many documents share
it; phrases that many items have in common are left out. Places where several
seeds of an item lie as they do in the item propose the stretch around them.
Local alignment of the item with that stretch, word by word with gaps and
replacements, then scores how much of the item is there, so edited and
paraphrased copies count as well.

The benchmark is the small side: it is held by every task, in blocks of a fixed
number of words if it is large. Documents are never shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natlens.llm.words import Words, expand, split_words, steps

#: Words of the shortest item that is searched for.
SHORTEST = 3
GAP, MISMATCH = 0.5, 0.5
#: The least score that an edit costs for each pair of neighbours it breaks: a replaced or lost word breaks two.
PAIR_COST = (1 + min(GAP, MISMATCH)) / 2
PUNCTUATION = "#*$%&|<>.,;:!?()[]{}\"'`-–—…"
#: Words of benchmark items that one pass over the documents searches for.
BLOCK_WORDS = 1_000_000
#: Alignments that run side by side, and seed hits that are gathered at a time.
LANES, HITS = 1024, 4_000_000
MATCH = pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int32())])


class Benchmark(NamedTuple):
    """Items as word numbers; seed i belongs to item seed_item[i] at word seed_at[i]. Seeds are sorted by key."""

    ids: list[int | None]
    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    keys: np.ndarray
    seed_item: np.ndarray
    seed_at: np.ndarray
    needed: np.ndarray  # seeds of each item that a place must have
    drift: int  # item lengths by which added words can move the end of a copy
    min_score: float


def _plain(words: Words) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words.distinct), PUNCTUATION)


def _pairs(words: np.ndarray, starts: np.ndarray, apart: int, size: int) -> np.ndarray:
    """Number of the pair of each word with the one `apart` words on; -1 beyond the text's end or for a foreign word."""
    keys = np.full(len(words), -1, np.int64)
    left, right = words[:-apart].astype(np.int64), words[apart:]
    keys[:-apart] = np.where((left >= 0) & (right >= 0), left * size + right, -1)
    for back in range(1, apart + 1):
        keys[starts[1:][np.diff(starts) >= back] - back] = -1
    return keys


def index_items(ids: list[int | None], texts: list[str], min_score: float = 0.5) -> Benchmark:
    """Index items of three words or more; shorter ones would be found everywhere and are not searched for."""
    words = split_words(pa.array(texts, pa.string()))
    coded = _plain(words).dictionary_encode()
    numbers = coded.indices.to_numpy(zero_copy_only=False)[words.ids]
    size = np.diff(words.starts)
    keys = _pairs(numbers, words.starts, 1, max(1, len(coded.dictionary)))
    at = np.flatnonzero((keys >= 0) & (np.repeat(size, size) >= SHORTEST))
    item = np.searchsorted(words.starts, at, side="right") - 1
    # Of the pairs that no edit can break beyond the limit, half are kept as well, and a third of those must be found:
    # added words can spread a copy's seeds over as many neighbouring places.
    broken = np.floor((1 - min_score) * size / PAIR_COST + 1e-9).astype(np.int64)
    drift = int(np.ceil(2 * (1 - min_score)))
    spare = np.maximum(size - 1 - broken, 0)
    spare -= spare // 2
    _, key_of, uses = np.unique(keys[at], return_inverse=True, return_counts=True)
    order = np.lexsort((at, uses[key_of], item))
    rank = np.arange(len(at)) - np.searchsorted(item, item[order])
    kept = order[rank < (broken + spare)[item[order]]]
    kept = kept[np.argsort(keys[at[kept]], kind="stable")]
    return Benchmark(ids, coded.dictionary, numbers, words.starts, keys[at[kept]], item[kept], at[kept] - words.starts[item[kept]],
                     np.maximum(-(-spare // (2 + drift)), 1), drift, min_score)


def _places(items: Benchmark, numbers: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, item, place) wherever enough seeds lie as in the item; a place is a multiple of the item's length."""
    width = len(numbers) + 2
    codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for apart in (1, 2):
        keys = _pairs(numbers, starts, apart, max(1, len(items.vocabulary)))
        at = np.flatnonzero(keys >= 0)
        low = np.searchsorted(items.keys, keys[at])
        uses = np.searchsorted(items.keys, keys[at], side="right") - low
        at, low, uses = at[uses > 0], low[uses > 0], uses[uses > 0]
        for rows in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(uses) // HITS)) + 1):
            seed, place = expand(low[rows], uses[rows]), np.repeat(at[rows], uses[rows])
            text_of, item = np.searchsorted(starts, place, side="right") - 1, items.seed_item[seed]
            begin = np.floor_divide(place - starts[text_of] - items.seed_at[seed], np.diff(items.starts)[item])
            found, count = np.unique((item * len(starts) + text_of) * width + begin + 1, return_counts=True)
            codes, where = np.unique(np.concatenate([codes, found]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([counts, count]), len(codes)).astype(np.int64)
    item, text_of = np.divmod(codes // width, len(starts))
    enough = counts >= items.needed[item]
    return text_of[enough], item[enough], codes[enough] % width - 1


def align(item: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    """Best local alignment score of each row of `item` with the same row of `stretch`; a match counts 1."""
    across = np.arange(stretch.shape[1] + 1) * np.float32(GAP)
    score = np.zeros((len(item), stretch.shape[1] + 1), np.float32)
    best = np.zeros(len(item), np.float32)
    for word in item.T:
        step = np.where(stretch == word[:, None], np.float32(1), np.float32(-MISMATCH))
        fresh = np.maximum(score - np.float32(GAP), 0)
        np.maximum(fresh[:, 1:], score[:, :-1] + step, out=fresh[:, 1:])
        # A gap in the item carries the best score so far to the right.
        score = np.maximum.accumulate(fresh + across, axis=1) - across
        best = np.maximum(best, score.max(1))
    return best


def _search(items: Benchmark, texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    known = pc.index_in(_plain(words), value_set=items.vocabulary).fill_null(-1).to_numpy(zero_copy_only=False)
    numbers, starts = known[words.ids], words.starts
    text_of, item, begin = _places(items, numbers, starts)
    size = np.diff(items.starts)
    # A copy with a seed here begins at most `drift` lengths earlier and ends as far beyond its own length.
    first = starts[text_of] + (begin - items.drift) * size[item]
    reach = 2 + 2 * items.drift
    scores = np.zeros(len(item))
    order = np.argsort(size[item], kind="stable")
    for rows in np.array_split(order, -(-len(order) // LANES)) if len(order) else []:
        length = size[item[rows]]
        inside = np.arange(length.max()) < length[:, None]
        left = np.where(inside, items.words[np.minimum(items.starts[item[rows]][:, None] + np.arange(length.max()),
                                                       len(items.words) - 1)], -2)
        place = first[rows][:, None] + np.arange(reach * length.max())
        inside = (place >= starts[text_of[rows]][:, None]) & (place < starts[text_of[rows] + 1][:, None])
        inside &= np.arange(reach * length.max()) < reach * length[:, None]
        right = np.where(inside, numbers[np.clip(place, 0, len(numbers) - 1)], -1)
        scores[rows] = align(left, right) / length
    good = np.flatnonzero(scores >= items.min_score)
    # The best stretch of each item in a text.
    good = good[np.lexsort((-scores[good], item[good], text_of[good]))]
    new = np.append(True, (np.diff(text_of[good]) > 0) | (np.diff(item[good]) != 0))[:len(good)]
    good = good[new]
    matches = pa.StructArray.from_arrays(
        [pa.array(items.ids, pa.int64()).take(pa.array(item[good])), pa.array(scores[good].astype(float)),
         pa.array(np.maximum(first[good] - starts[text_of[good]], 0), pa.int32())], fields=list(MATCH))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text_of[good], np.arange(len(starts))), pa.int32()), matches)


def matches_in(text: Column, items: Benchmark) -> Column:
    """Array of structs item_id, score and first_word of the stretch; empty for a null text."""
    @F.arrow_udf("array<struct<item_id:bigint,score:double,first_word:int>>")
    def search(texts: pa.Array) -> pa.Array:
        parts = [_search(items, part) for part in steps(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(MATCH))

    return search(text)


def benchmark_blocks(benchmark: DataFrame, min_score: float = 0.5, block_words: int = BLOCK_WORDS) -> Iterator[Benchmark]:
    """Indexes of the benchmark's items, each of about `block_words` words."""
    known = benchmark.select("item_id", "text").where("text is not null")
    words = known.agg(F.coalesce(F.sum(F.size(F.split("text", r"\s+"))), F.lit(0))).first()[0]
    blocks = max(1, -(-words // block_words))
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        if len(rows):
            yield index_items(rows["item_id"].to_pylist(), rows["text"].to_pylist(), min_score)


def contamination(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, score, first_word.

    score is the alignment's share of the item: 1 for a full copy, less by 1.5
    words for a replaced word and by 0.5 to 1.5 for an added or lost one.
    Documents without a match have no row; null texts never match. Items with a
    null or very short text (below three words) are not searched for.
    """
    found = docs.select("doc_id").limit(0).selectExpr("doc_id", "cast(null as bigint) item_id", "0D score", "0 first_word")
    for items in benchmark_blocks(benchmark, min_score):
        rows = docs.select("doc_id", F.explode(matches_in(F.col("text"), items)).alias("m"))
        found = found.unionAll(rows.select("doc_id", "m.item_id", "m.score", "m.first_word"))
    return found


def without_contamination(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """`docs` without the documents that hold a benchmark item; all columns are kept."""
    for items in benchmark_blocks(benchmark, min_score):
        docs = docs.where(F.size(matches_in(F.col("text"), items)) == 0)
    return docs
