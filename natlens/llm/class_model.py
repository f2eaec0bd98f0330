"""Class-based bigram language model with classes from exchange clustering.

The most frequent words are clustered first: each in turn moves to the class that
raises the likelihood of the class bigrams most, until the moves stop or a
number of sweeps is done. Then all words of the training texts are moved in
sweeps of their own: each goes to the class under which its neighbours on both
sides are most likely, given the class bigrams of the sweep before. Only words
that training never saw are classed by their ending, as most words with it are. A
text's probability is the product of its class transitions and of each word's
probability within its class, both smoothed.

Counts cover all training texts. Every task holds the classes of the 100,000 most
frequent words. While words move, a rarer word counts by its ending where it is
somebody's neighbour; its own class comes from all its neighbours like any other's,
and the final transitions count every word in its own class. So a sweep shuffles two bytes for each occurrence of a
rare word and one row of sums for each frequent word and task, and no pairs of
words. The counts and classes of rare words are never collected: in scoring, their
occurrences meet them in a join. Texts are read in stretches of some megabytes, in
which each distinct word is looked up once.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natlens.llm.words import Words, split_words, steps, sums
from natlens.session import new_work_dir

#: Words that tasks hold with their counts; words that are clustered first; classes; kinds of word endings.
FREQUENT, CLUSTERED, CLASSES, ENDINGS = 100_000, 500, 40, 32
#: Bytes of text in which each distinct word is looked up once; a longer single text makes a stretch of its own.
STRETCH = 8 << 20
#: Neighbour counts that a task sums up before it passes them on.
HELD = 500_000
ADDED = 0.5
#: Sweeps over all words.
SWEEPS = 2
#: Occurrences in one array step from which a word's neighbours are summed up in the task.
SUMMED = 64


class Model(NamedTuple):
    """Log10 probabilities. The last class is the text's end, which is also where a text starts."""

    frequent: dict[bytes, int]  # row in counts and classes
    counts: np.ndarray
    classes: np.ndarray
    step: np.ndarray  # (class before, class)
    within: np.ndarray  # log10 of each class's smoothed size
    unseen: np.ndarray  # class of unknown words by ending
    lexicon: DataFrame  # word, count, class of all training words
    texts: int
    tokens: int  # with an end per text
    distinct: int


def ending(word: bytes) -> int:
    return crc32(word[-2:]) % ENDINGS


def _words(texts: pa.Array) -> Words:
    """The words of each text with A to Z in lower case; distinct ones as bytes."""
    words = split_words(pc.ascii_lower(texts))
    return words._replace(distinct=words.distinct.cast(pa.binary()))


def _in_a_row(values: np.ndarray, starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """One value per word of all texts, with `end` before, between and after the texts, and the place of each word."""
    at = np.arange(len(values)) + np.repeat(np.arange(1, len(starts)), np.diff(starts))
    row = np.full(len(values) + len(starts), end)
    row[at] = values
    return row, at


def _joined(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The items of `values` as binary values; `sizes` are their numbers of items."""
    offsets = np.append(0, np.cumsum(sizes * values.itemsize)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, count) over the column text; words are bytes, lower-cased A to Z. Counted in the tasks before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch.column(0), STRETCH):
                words = _words(part)
                uses = np.bincount(words.ids, minlength=len(words.distinct))
                yield pa.RecordBatch.from_arrays([words.distinct, pa.array(uses, pa.int64())], ["word", "count"])

    return texts.select("text").mapInArrow(count, "word binary, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


def unit_bigrams(texts: DataFrame, units_of: dict[bytes, int], known: int) -> np.ndarray:
    """Counts of neighbouring units: `known` ones that words have, the endings of other words, and the end around each text."""
    width, units_in = known + ENDINGS + 1, _units(units_of, known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width * width, np.int64)
        for batch in batches:
            for part in steps(batch.column(0), STRETCH):
                words = _words(part)
                units, _ = _in_a_row(units_in(words.distinct)[words.ids], words.starts, width - 1)
                total += np.bincount(units[:-1] * width + units[1:], minlength=width * width)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "count"])

    pairs = texts.select("text").mapInArrow(count, "pair bigint, count bigint").groupBy("pair").agg(F.sum("count")).toArrow()
    total = np.zeros(width * width)
    total[pairs[0].to_numpy()] = pairs[1].to_numpy()
    return total.reshape(width, width)


def _bytes(values: pa.Array) -> np.ndarray:
    """The bytes of all binary values in a row; nulls have none."""
    whole = pc.binary_join(pa.ListArray.from_arrays([0, len(values)], values.fill_null(b"")), b"")
    return np.frombuffer(whole[0].as_buffer(), np.uint8)


def _places(words: pa.Array, known: pa.Array) -> np.ndarray:
    """Where each word stands in `known`, or -1."""
    return pc.index_in(words, value_set=known).fill_null(-1).to_numpy(zero_copy_only=False)


def _endings(words: pa.Array) -> np.ndarray:
    """:func:`ending` of each word."""
    last = pc.binary_slice(words, -2).dictionary_encode()
    return np.array([ending(end) for end in last.dictionary.to_pylist()], np.int64)[last.indices.to_numpy()]


def _units(units_of: dict[bytes, int], known: int) -> Callable[[pa.Array], np.ndarray]:
    """A function that gives the unit of each word, or `known` and its ending's number."""
    names, units = pa.array(list(units_of), pa.binary()), np.array([*units_of.values(), 0], np.int64)

    def units_in(words: pa.Array) -> np.ndarray:
        place = _places(words, names)
        return np.where(place < 0, known + _endings(words), units[place])

    return units_in


def _entropy(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def exchange(bigrams: np.ndarray, words: int, classes: int, sweeps: int = 8) -> np.ndarray:
    """Class of each unit. The first `words` units move between `classes` classes; every other unit keeps its own."""
    units = len(bigrams)
    label = np.append(np.arange(words) % classes, np.arange(classes, classes + units - words))
    size = classes + units - words
    by_class = np.zeros((size, size))
    np.add.at(by_class, (label[:, None], label[None, :]), bigrams)
    into, out_of = np.zeros((units, size)), np.zeros((units, size))  # counts of each unit with each class
    np.add.at(into.T, label, bigrams)
    np.add.at(out_of.T, label, bigrams.T)
    for _ in range(sweeps):
        moved = 0
        for word in range(words):
            old, same = label[word], bigrams[word, word]
            before, after = into[word].copy(), out_of[word].copy()  # classes before the word, classes after it
            before[old] -= same
            after[old] -= same
            by_class[old] -= after
            by_class[:, old] -= before
            by_class[old, old] -= same
            # Likelihood of the class bigrams with the word in each class, relative to it in none.
            spot = np.arange(classes)
            gain = (_entropy(by_class[:classes] + after) - _entropy(by_class[:classes])).sum(1)
            gain += (_entropy(by_class[:, :classes].T + before) - _entropy(by_class[:, :classes].T)).sum(1)
            here = by_class[spot, spot]
            gain += (_entropy(here + after[:classes] + before[:classes] + same) + _entropy(here)
                     - _entropy(here + after[:classes]) - _entropy(here + before[:classes]))
            rows = by_class[:classes].sum(1) + before[:classes]
            columns = by_class[:, :classes].sum(0) + after[:classes]
            gain -= _entropy(rows + after.sum() + same) - _entropy(rows)
            gain -= _entropy(columns + before.sum() + same) - _entropy(columns)
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-9:
                new = old
            by_class[new] += after
            by_class[:, new] += before
            by_class[new, new] += same
            if new != old:
                moved += 1
                label[word] = new
                into[:, old] -= bigrams[word]
                into[:, new] += bigrams[word]
                out_of[:, old] -= bigrams[:, word]
                out_of[:, new] += bigrams[:, word]
        if not moved:
            break
    return label


def _stored(rows: DataFrame) -> DataFrame:
    """`rows` from a file in the session's work folder: smaller than a checkpoint, and small tables are broadcast in joins."""
    path = f"{new_work_dir(rows.sparkSession, 'classes')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def neighbour_states(texts: DataFrame, classes: dict[bytes, int]) -> DataFrame:
    """How often each word has a neighbour of each state, and how often states follow one another.

    A neighbour's state is its class, or its ending if it is not in `classes`, or
    the end that surrounds each text.
    Rows with a word hold either `states`, a byte for each neighbour, or `sums`, a
    64-bit count for each state; states of words after it are higher by their number. A word
    has several rows. Rows without a word hold `pair`, the number of a pair of
    states, and `count`.
    """
    n_states, states_in = CLASSES + ENDINGS + 1, _units(classes, CLASSES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, held = np.zeros(n_states * n_states, np.int64), {}
        for batch in batches:
            for part in steps(batch.column(0), STRETCH):
                words = _words(part)
                row, at = _in_a_row(states_in(words.distinct)[words.ids], words.starts, n_states - 1)
                pairs += np.bincount(row[:-1] * n_states + row[1:], minlength=len(pairs))
                order = np.argsort(words.ids, kind="stable")
                beside = np.column_stack([row[at - 1], row[at + 1] + n_states]).astype(np.uint8)[order]
                uses = np.bincount(words.ids, minlength=len(words.distinct))
                ends = np.cumsum(uses)
                for word in np.flatnonzero(uses >= SUMMED).tolist():
                    found = np.bincount(beside[ends[word] - uses[word]:ends[word]].ravel(), minlength=2 * n_states)
                    name = words.distinct[word].as_py()
                    held[name] = held.get(name, 0) + found
                few = uses < SUMMED
                yield rows(words.distinct.filter(pa.array(few)), states=_joined(beside[np.repeat(few, uses)].ravel(), 2 * uses[few]))
                if len(held) > HELD // n_states:
                    yield summed(held)
                    held.clear()
        yield summed(held)
        seen = np.flatnonzero(pairs)
        yield rows(pa.nulls(len(seen), pa.binary()), pair=pa.array(seen, pa.int64()), count=pa.array(pairs[seen]))

    def summed(held: dict) -> pa.RecordBatch:
        return rows(pa.array(list(held), pa.binary()), sums=pa.array([v.astype(np.int64).tobytes() for v in held.values()], pa.binary()))

    def rows(words: pa.Array, **given: pa.Array) -> pa.RecordBatch:
        kinds = {"states": pa.binary(), "sums": pa.binary(), "pair": pa.int64(), "count": pa.int64()}
        return pa.RecordBatch.from_arrays(
            [words, *(given.get(name, pa.nulls(len(words), kind)) for name, kind in kinds.items())], ["word", *kinds])

    return texts.select("text").mapInArrow(count, "word binary, states binary, sums binary, pair bigint, count bigint")


def _state_pairs(found: DataFrame) -> np.ndarray:
    """Counts of (state, next state) from the rows of :func:`neighbour_states`."""
    counts = found.where("pair is not null").groupBy("pair").agg(F.sum("count")).toArrow()
    n_states = CLASSES + ENDINGS + 1
    total = np.zeros(n_states * n_states)
    total[counts[0].to_numpy()] = counts[1].to_numpy()
    return total.reshape(n_states, n_states)


def best_classes(found: DataFrame, gain: np.ndarray) -> DataFrame:
    """(word, best): the class with the largest sum of `gain` (neighbour's state, class) over the word's neighbours."""
    rows = found.where("word is not null").select("word", "states", "sums").repartition("word").sortWithinPartitions("word")

    def best(words: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([words, pa.array((counts @ gain).argmax(1), pa.int32())], ["word", "best"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not len(batch):
                continue
            new = np.append(True, pc.not_equal(batch.column(0)[1:], batch.column(0)[:-1]).to_numpy(zero_copy_only=False))
            words, word_of = batch.column(0).filter(pa.array(new)), np.cumsum(new) - 1
            at = np.repeat(word_of, pc.binary_length(batch.column(1)).fill_null(0).to_numpy())
            counts = np.bincount(at * len(gain) + _bytes(batch.column(1)), minlength=len(words) * len(gain))
            counts = counts.reshape(-1, len(gain)).astype(float)
            for row in np.flatnonzero(batch.column(2).is_valid().to_numpy(zero_copy_only=False)).tolist():
                counts[word_of[row]] += np.frombuffer(batch.column(2)[row].as_py(), np.int64)
            # Rows of one word follow one another, over the borders of batches too.
            if last and last[0][0].as_py() == words[0].as_py():
                counts[0] += last[1][0]
            elif last:
                yield best(*last)
            yield best(words[:-1], counts[:-1])
            last = words[-1:], counts[-1:]
        if last:
            yield best(*last)

    return rows.mapInArrow(choose, "word binary, best int")


def _transitions(by_class: np.ndarray) -> np.ndarray:
    share = (by_class.sum(0) + ADDED) / (by_class.sum() + ADDED * len(by_class))
    return np.log10((by_class + 10 * share) / (by_class.sum(1, keepdims=True) + 10))


def sweep(texts: DataFrame, lexicon: DataFrame, classes: dict[bytes, int]) -> DataFrame:
    """`lexicon` (word, count) with every word in the class that suits its neighbours best. `classes` are those so far."""
    found = _stored(neighbour_states(texts, classes))
    by_state = _state_pairs(found)
    step = _transitions(by_state)
    # Log-likelihood of one neighbour in each state, before and then after a word, for each class of the word.
    gain = np.concatenate([step[:, :CLASSES] - np.log10(by_state.sum(0)[:CLASSES] + ADDED), step[:CLASSES].T])
    return _stored(lexicon.select("word", "count").join(best_classes(found, gain), "word")
                   .select("word", "count", F.col("best").alias("class")))


def learn_classes(texts: DataFrame) -> Model:
    """Words, their counts and classes from the column text of all rows, without transitions; null texts count as empty."""
    counted = word_counts(texts).checkpoint()
    kind = F.pmod(F.crc32(F.expr("substring(word, greatest(length(word) - 1, 1), 2)")), F.lit(ENDINGS)).cast("int")
    first = counted.orderBy(F.desc("count"), "word").limit(CLUSTERED).toArrow()["word"].to_pylist()
    label = exchange(unit_bigrams(texts, {word: i for i, word in enumerate(first)}, CLUSTERED), CLUSTERED, CLASSES)
    classes, lexicon = {word: int(own) for word, own in zip(first, label)}, counted
    for _ in range(SWEEPS):
        lexicon = sweep(texts, lexicon, classes)
        top = lexicon.orderBy(F.desc("count"), "word").limit(FREQUENT).toArrow()
        classes = dict(zip(top["word"].to_pylist(), top["class"].to_pylist()))
    size = CLASSES + 1
    tokens, distinct = np.zeros(size), np.zeros(size)
    endings = np.zeros((ENDINGS, CLASSES))
    for row in lexicon.groupBy("class", kind.alias("kind")).agg(F.sum("count").alias("tokens"),
                                                                F.count(F.lit(1)).alias("distinct")).collect():
        tokens[row["class"]] += row.tokens
        distinct[row["class"]] += row.distinct
        endings[row.kind, row["class"]] = row.distinct
    # One more word per class stands for those never seen.
    within = np.log10(tokens + ADDED * (distinct + 1))
    texts_seen = texts.count()
    return Model({bytes(word): i for i, word in enumerate(top["word"].to_pylist())}, top["count"].to_numpy().astype(np.int64),
                 top["class"].to_numpy().astype(np.int64), np.zeros((size, size)), within, endings.argmax(1), lexicon, texts_seen,
                 int(tokens.sum()) + texts_seen, int(distinct.sum()) + bool(texts_seen))


#: Rows of :func:`_marked`: of texts, which have a `row`, and of rare words.
MARKED = ("stretch bigint, row bigint, word binary, places binary, doc_id bigint, n_tokens bigint, n_known bigint, base double, "
          "score double, classes binary")


def _marked(model: Model, frequent: pa.Array, rows: pa.Array, doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """One row per text with all that needs no rare word's count, and one per rare word with its places in all the texts.

    The text's own row goes under a word that begins with a space, as no real word does.
    """
    words = _words(texts)
    size = np.diff(words.starts)
    rank = _places(words.distinct, frequent)
    classes = np.append(model.classes, 0)[rank]
    rare = np.flatnonzero(rank < 0)
    rare_words = words.distinct.take(pa.array(rare))
    classes[rare] = model.unseen[_endings(rare_words)]
    text = np.repeat(np.arange(len(size)), size)
    counts = np.bincount(text, np.append(np.log10(model.counts + ADDED), 0.0)[rank][words.ids], len(size))
    base = counts + np.log10(model.texts + ADDED) - np.log10(model.tokens + ADDED * (model.distinct + 1)) * (size + 1)
    known = np.bincount(text[rank[words.ids] >= 0], minlength=len(size)) + (model.texts > 0)
    places = np.flatnonzero(rank[words.ids] < 0)
    places = places[np.argsort(words.ids[places], kind="stable")].astype(np.int32)
    uses = np.bincount(words.ids, minlength=len(rank))[rare]
    of_texts = {"row": rows, "doc_id": doc_ids, "n_tokens": pa.array(size + 1, pa.int64()), "n_known": pa.array(known),
                "base": pa.array(base), "score": pa.array(counts), "classes": _joined(classes.astype(np.uint8)[words.ids], size)}
    columns = {name: pa.concat_arrays([values, pa.nulls(len(rare), values.type)]) for name, values in of_texts.items()}
    columns["stretch"] = pa.repeat(rows[0], len(rows) + len(rare))
    columns["word"] = pa.concat_arrays([pa.array([b" %d" % row for row in rows.to_pylist()], pa.binary()), rare_words])
    columns["places"] = pa.concat_arrays([pa.nulls(len(rows), pa.binary()), _joined(places, uses)])
    order = [column.split()[0] for column in MARKED.split(", ")]
    return pa.RecordBatch.from_arrays([columns[name] for name in order], order)


def _completed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """The texts of one stretch with the counts and classes of their rare words put in."""
    rows = pa.Table.from_batches(batches).combine_chunks()
    texts, words = (rows.filter(mask).combine_chunks() for mask in (rows["row"].is_valid(), rows["row"].is_null()))

    size = texts["n_tokens"].to_numpy() - 1
    classes, places = _bytes(texts["classes"].combine_chunks()).copy(), _bytes(words["places"].combine_chunks()).view(np.int32)
    uses = pc.binary_length(words["places"]).to_numpy() // 4
    text = np.repeat(np.arange(len(size)), size)[places]
    seen = np.repeat(pc.fill_null(words["seen"], 0).to_numpy(), uses)
    own = np.repeat(pc.fill_null(words["class"], -1).to_numpy(), uses)
    classes[places[own >= 0]] = own[own >= 0]
    rare = np.bincount(text, np.log10(seen + ADDED), len(size))
    known = np.bincount(text[seen > 0], minlength=len(size))
    return pa.RecordBatch.from_arrays(
        [texts["doc_id"].combine_chunks(), pa.array(texts["row"].to_numpy() % 2 == 1), texts["n_tokens"].combine_chunks(),
         pa.array(texts["n_known"].to_numpy() + known), pa.array(texts["base"].to_numpy() + rare),
         pa.array(texts["score"].to_numpy() + rare), _joined(classes, size)],
        ["doc_id", "trained", "n_tokens", "n_known", "base_score", "counts", "classes"])


def class_sequences(docs: DataFrame, model: Model) -> DataFrame:
    """One stored row per row of `docs` (doc_id, text, trained) with the class of every word, a byte each.

    doc_id, trained, n_tokens, n_known and base_score are as in
    :func:`text_scores`; `counts` is the log10 of the words' own smoothed counts.
    """
    held, frequent = model._replace(lexicon=None, frequent={}), pa.array(list(model.frequent), pa.binary())

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in steps(batch.column(2), STRETCH):
                own = batch.slice(done, len(part))
                yield _marked(held, frequent, own.column(0), own.column(1), part)
                done += len(part)

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch: list[pa.RecordBatch] = []
        for batch in batches:
            number = batch["stretch"].to_numpy()
            for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(number)) + 1):
                if len(part):
                    if stretch and stretch[0]["stretch"][0].as_py() != number[part[0]]:
                        yield _completed(stretch)
                        stretch = []
                    stretch.append(batch.slice(part[0], len(part)))
        if stretch:
            yield _completed(stretch)

    # A row's number is odd if the model learned from it.
    number = F.monotonically_increasing_id() * 2 + F.col("trained").cast("int")
    marked = docs.select(number.alias("row"), "doc_id", "text").mapInArrow(mark, MARKED)
    found = marked.join(model.lexicon.select("word", F.col("count").alias("seen"), "class"), "word", "left").drop("word")
    return _stored(found.repartition("stretch").sortWithinPartitions("stretch", "row").mapInArrow(
        complete, "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, base_score double, counts double, classes binary"))


def _class_row(classes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' classes, each text followed by the end, and where each text starts; the first place is an end too."""
    end = bytes([CLASSES])
    row = np.frombuffer(end + b"".join(text + end for text in classes.to_pylist()), np.uint8).astype(np.int64)
    return row, np.append(0, np.cumsum(pc.binary_length(classes).to_numpy(zero_copy_only=False) + 1))


def with_transitions(model: Model, sequences: DataFrame) -> Model:
    """`model` with the transitions between the classes in all rows of `sequences`."""
    size = CLASSES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            row, _ = _class_row(batch.column(0))
            total += np.bincount(row[:-1] * size + row[1:], minlength=size * size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total)], ["pair", "count"])

    counts = sequences.select("classes").mapInArrow(count, "pair bigint, count bigint").groupBy("pair").agg(F.sum("count")).toArrow()
    pairs = np.zeros(size * size)
    pairs[counts[0].to_numpy()] = counts[1].to_numpy()
    return model._replace(step=_transitions(pairs.reshape(size, size)))


def learn_model(texts: DataFrame) -> Model:
    """Fit on the column text of all rows; null texts count as empty."""
    rows = texts.select(F.lit(None).cast("bigint").alias("doc_id"), "text", F.lit(True).alias("trained"))
    model = learn_classes(rows)
    return with_transitions(model, class_sequences(rows, model))


def text_scores(docs: DataFrame, training: Column) -> DataFrame:
    """One row per document: doc_id, trained, n_tokens, n_known, train_tokens, base_score, score.

    Learns from the rows where `training` holds and scores all whole texts.
    Every text ends with one end token. n_known counts the tokens seen in
    training. base_score is the text's log10 probability by word frequency
    alone, score the class model's. Null texts count as empty, and rows repeated
    under one doc_id all appear.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), "text", F.coalesce(training, F.lit(False)).alias("trained"))
    model = learn_classes(rows.where("trained"))
    sequences = class_sequences(rows, model)
    model = with_transitions(model, sequences.where("trained"))
    step, within = model.step, np.append(model.within[:CLASSES], 0.0)

    @F.arrow_udf("double")
    def in_order(classes: pa.Array) -> pa.Array:
        """Log10 probability of each text's classes, less what each word's class takes."""
        row, starts = _class_row(classes)
        return pa.array(sums(step[row[:-1], row[1:]] - within[row[1:]], starts))

    return sequences.select("doc_id", "trained", "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
                            "base_score", (F.col("counts") + in_order("classes")).alias("score"))
