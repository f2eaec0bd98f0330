"""Language identification of code-switched text with a linear-chain conditional random field.

Every word gets a score per language from the letter n-grams of its marked form
(`^word$`, so n-grams at either end are its affixes) and from the lexicon that
lists it. Learned transition weights tie neighbouring words, and
forward-backward gives each word's language probabilities over the whole text.
A text's language is the one with the largest mean probability over its words.

The sequences of a batch are cut into lanes of equal width that run side by
side. The lanes of one text are chained through their transfer matrices, so the
probabilities are those of the uncut text, however long it is.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natlens.llm.words import Words, expand, split_words, steps, sums

UNDETERMINED = "und"
GRAMS = (2, 3, 4, 5)
BUCKETS = 1 << 18
LANE = 64
RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64()),
                    ("runs", pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()),
                                                 ("words", pa.int32())])))])
RESULT_SQL = "struct<lang:string,score:double,runs:array<struct<lang:string,first_word:int,words:int>>>"


class Model(NamedTuple):
    languages: list[str]
    grams: np.ndarray  # (n-gram bucket, language); bucket 0 stays zero
    lexicon: pa.Array  # words listed for one language
    lexicon_of: np.ndarray  # its number for each of them
    listed: np.ndarray  # (listed for, language); the last row is for unlisted words
    transitions: np.ndarray  # (from, to)


def _features(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Buckets of the n-grams that begin at each byte of the marked words, where each word begins, and the words."""
    plain = pc.utf8_trim(pc.utf8_lower(distinct), "#*$%&|<>.,;:!?()\"'")
    marked = pc.binary_join_element_wise("^", plain, "$", "")
    starts = np.concatenate([[0], np.cumsum(pc.binary_length(marked).to_numpy(zero_copy_only=False))])
    data = np.frombuffer(marked.buffers()[2], np.uint8, starts[-1]).astype(np.uint64)
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(data))
    buckets = np.zeros((len(GRAMS), len(data)), np.int32)
    code = data.copy()
    for n in range(2, max(GRAMS) + 1):
        code[:-n + 1] = code[:-n + 1] * np.uint64(1_099_511_628_211) + data[n - 1:]
        if n in GRAMS:
            mixed = (code ^ (code >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n)
            buckets[GRAMS.index(n)] = np.where(left >= n, (mixed >> np.uint64(32)) % np.uint64(BUCKETS - 1) + 1, 0)
    return buckets, starts, plain


def _listed(model: Model, plain: pa.Array) -> np.ndarray:
    found = pc.index_in(plain, value_set=model.lexicon).fill_null(len(model.lexicon)).to_numpy(zero_copy_only=False)
    return np.append(model.lexicon_of, len(model.languages))[found]


def _word_scores(model: Model, buckets: np.ndarray, starts: np.ndarray, listed: np.ndarray) -> np.ndarray:
    by_byte = model.grams[buckets[0]]
    for row in buckets[1:]:
        by_byte = by_byte + model.grams[row]
    return np.add.reduceat(by_byte, starts[:-1]) + model.listed[listed]


def forward_backward(scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray,
                     expected: np.ndarray | None = None) -> np.ndarray:
    """Each word's language probabilities; adds the expected steps between languages to `expected`, if given.

    `scores` has a row per word. Every text starts from all languages alike.
    """
    states = scores.shape[1]
    step = np.exp(transitions).astype(np.float32)
    emit = np.exp(np.maximum(scores - scores.max(1, keepdims=True, initial=-1e30), -60)).astype(np.float32)
    lanes_of = -(-np.diff(starts) // LANE)
    first_lane = np.concatenate([[0], np.cumsum(lanes_of)])
    lanes = first_lane[-1]
    if not lanes:
        return np.zeros((0, states))
    number = expand(np.zeros(len(lanes_of), int), lanes_of)
    begin = np.repeat(starts[:-1], lanes_of) + number * LANE
    length = np.minimum(LANE, np.repeat(starts[1:], lanes_of) - begin)
    place = np.minimum(begin[:, None] + np.arange(LANE), len(scores) - 1)
    filled = np.arange(LANE) < length[:, None]
    emit = emit[place]

    transfer = np.broadcast_to(np.eye(states, dtype=np.float32), (lanes, states, states)).copy()
    if lanes_of.max() > 1:  # otherwise no lane hands over to another
        for t in range(LANE):
            moved = (transfer.reshape(-1, states) @ step).reshape(transfer.shape) * emit[:, t, None, :]
            moved /= moved.reshape(lanes, -1).max(1)[:, None, None]
            if not filled[:, t].all():
                moved[~filled[:, t]] = transfer[~filled[:, t]]
            transfer = moved
    entering, leaving = np.full((2, lanes, states), 1 / states, np.float32)
    for k in range(lanes_of.max() - 1):
        on = first_lane[:-1][lanes_of > k + 1]
        passed = np.einsum("ns,nst->nt", entering[on + k], transfer[on + k])
        entering[on + k + 1] = passed / passed.sum(1, keepdims=True)
        last = first_lane[1:][lanes_of > k + 1] - 1 - k
        passed = np.einsum("nst,nt->ns", transfer[last], leaving[last])
        leaving[last - 1] = passed / passed.sum(1, keepdims=True)

    forward = np.empty((LANE + 1, lanes, states), np.float32)
    forward[0] = entering
    for t in range(LANE):
        moved = (forward[t] @ step) * emit[:, t]
        forward[t + 1] = np.where(filled[:, t, None], moved / moved.sum(1, keepdims=True), forward[t])
    found = np.empty((lanes, LANE, states), np.float32)
    backward = leaving
    for t in range(LANE - 1, -1, -1):
        both = forward[t + 1] * backward
        found[:, t] = both / both.sum(1, keepdims=True)
        ahead = emit[:, t] * backward
        moved = ahead @ step.T
        if expected is not None:
            weight = filled[:, t] / (forward[t] * moved).sum(1)
            expected += (forward[t] * weight[:, None]).T @ ahead * step
        backward = np.where(filled[:, t, None], moved / moved.sum(1, keepdims=True), backward)
    return found[filled]


def fit(texts: list[str], languages: list[str], passes: int = 12, rate: float = 0.5, seed: int = 7) -> Model:
    """Learn from whole texts that each carry one language.

    Runs of words from different texts are spliced into one another, so the
    transitions are learned from text that does switch. The lexicon of a
    language holds words that occur five times or more and in nine of ten
    cases in that language.
    """
    names = sorted(set(languages))
    words = split_words(pa.array(texts, pa.string()))
    truth = np.repeat(np.searchsorted(names, languages), np.diff(words.starts)) if names else np.zeros(0, int)
    draw = np.random.default_rng(seed)
    buckets, starts, plain = _features(words.distinct)
    merged = plain.dictionary_encode()
    seen = np.zeros((len(merged.dictionary), max(1, len(names))))
    np.add.at(seen, (merged.indices.to_numpy()[words.ids], truth), 1)
    common = (seen.sum(1) >= 5) & (seen.max(1) >= 0.9 * seen.sum(1))
    model = Model(names, np.zeros((BUCKETS, len(names)), np.float32), merged.dictionary.filter(pa.array(common)),
                  seen[common].argmax(1), np.zeros((len(names) + 1, len(names))), np.zeros((len(names), len(names))))
    if len(names) < 2 or not len(words.ids):
        return model
    listed = _listed(model, plain)
    gram_sq, listed_sq, step_sq = np.full(BUCKETS, 1e-3), np.full(len(names) + 1, 1e-3), 1e-3
    word_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    cuts = np.flatnonzero(draw.random(len(words.ids)) < 1 / 12)
    runs = np.split(np.arange(len(words.ids)), cuts)
    for _ in range(passes):
        order = np.concatenate([runs[i] for i in draw.permutation(len(runs))])
        for part in np.array_split(order, max(1, len(order) // 100_000)):
            ids, real = words.ids[part], truth[part]
            bounds = np.append(np.arange(0, len(part), LANE), len(part))
            expected = np.zeros_like(model.transitions)
            found = forward_backward(_word_scores(model, buckets, starts, listed)[ids], bounds, model.transitions,
                                     expected)
            found[np.arange(len(part)), real] -= 1
            follows = np.ones(len(part), bool)
            follows[bounds[:-1]] = False
            inner = np.flatnonzero(follows)
            np.subtract.at(expected, (real[inner - 1], real[inner]), 1)
            expected -= np.bincount(real[bounds[:-1]], minlength=len(names)) / len(names)
            by_word = np.stack([np.bincount(ids, found[:, k], len(starts) - 1) for k in range(len(names))], 1)
            slope = np.zeros((BUCKETS, len(names)))
            for row in buckets:
                slope += np.stack([np.bincount(row, by_word[word_of, k], BUCKETS) for k in range(len(names))], 1)
            slope = slope / len(part) + 1e-7 * model.grams
            slope[0] = 0
            gram_sq += (slope**2).sum(1)
            model.grams[:] -= 0.2 * rate * slope / np.sqrt(gram_sq + 1e-9)[:, None]
            slope = np.stack([np.bincount(listed, by_word[:, k], len(names) + 1) for k in range(len(names))], 1)
            slope /= len(part)
            listed_sq += (slope**2).sum(1)
            model.listed[:] -= rate * slope / np.sqrt(listed_sq)[:, None]
            expected /= len(part)
            step_sq += (expected**2).sum()
            model.transitions[:] -= rate * expected / np.sqrt(step_sq)
    return model


def _judge(model: Model, words: Words) -> pa.Array:
    names = pa.array([*model.languages, UNDETERMINED], pa.string())
    texts, count = len(words.starts) - 1, len(model.languages)
    if not count or not len(words.ids):
        found = np.zeros((len(words.ids), count))
    else:
        buckets, starts, plain = _features(words.distinct)
        found = forward_backward(_word_scores(model, buckets, starts, _listed(model, plain))[words.ids],
                                 words.starts, model.transitions)
    spelled = pc.match_substring_regex(words.distinct, r"\p{L}").to_numpy(zero_copy_only=False)[words.ids]
    letters = sums(spelled.astype(float), words.starts)
    best, mean = np.full(texts, count), np.zeros(texts)
    if count:
        total = sums(found * spelled[:, None], words.starts)
        best = np.where(letters > 0, total.argmax(1), count)
        mean = np.where(letters > 0, total.max(1) / np.maximum(letters, 1), 0.0)
    label = found.argmax(1) if count else np.full(len(words.ids), count)
    fresh = np.ones(len(label), bool)
    fresh[1:] = label[1:] != label[:-1]
    fresh[words.starts[:-1][np.diff(words.starts) > 0]] = True
    first = np.flatnonzero(fresh)
    text_of = np.searchsorted(words.starts, first, side="right") - 1
    runs = pa.StructArray.from_arrays(
        [names.take(pa.array(label[first])), pa.array(first - words.starts[text_of], pa.int32()),
         pa.array(np.diff(np.append(first, len(label))), pa.int32())], fields=list(RESULT.field("runs").type.value_type))
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(first, words.starts), pa.int32()), runs)
    return pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(np.clip(mean, 0, 1)), lists],
                                      fields=list(RESULT))


def language_of(text: Column, model: Model) -> Column:
    """Struct of lang, score (0 to 1) and runs: the text's stretches of words in one language.

    A text that is null or has no letter, or a model that learned no language,
    gives lang `und` and score 0. Words without a letter
    belong to the run around them.
    """
    @F.arrow_udf(RESULT_SQL)
    def judge(texts: pa.Array) -> pa.Array:
        parts = [_judge(model, split_words(part)) for part in steps(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], RESULT)

    return judge(text)


def learn_languages(docs: DataFrame, max_texts: int = 1000) -> Model:
    """Fit on the text and lang columns of at most `max_texts` rows of `docs`, drawn in a fixed pseudo-random order.

    Rows with a null lang or text are left out. Only the drawn texts reach the Spark driver.
    """
    known = docs.where("lang is not null and text is not null")
    drawn = known.select("doc_id", "lang").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts).distinct()
    rows = known.select("doc_id", "lang", "text").join(F.broadcast(drawn), ["doc_id", "lang"]).toArrow()
    order = np.lexsort((rows["text"].to_pylist(), rows["lang"].to_pylist())) if len(rows) else []
    rows = rows.take(pa.array(order, pa.int64()))
    return fit(rows["text"].to_pylist(), rows["lang"].to_pylist())
