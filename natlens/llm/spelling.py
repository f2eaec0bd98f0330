"""Spelling variants: words one inserted, deleted or replaced letter apart, found by pairs of trie nodes.

The nodes of a trie of all words are numbered, and so are those of a trie of the
reversed words. A word cut before and after one letter is then a pair of numbers:
the node of what comes before the letter and the node of what comes after it. Two
words that differ in one letter share such a pair, and a word without a letter has
the same pair where it is cut without leaving anything out. So one grouping by
pairs of numbers gives exactly the neighbours, and a word of any length takes only
as many pairs as it has letters.

Nodes that only one word passes can't be shared and get no number. Words are
sorted over many tasks; each task numbers the nodes of its own words, and those
that reach over a border are numbered on the way along the borders' words, of
which there is one per task.
"""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, count, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from natlens.llm.words import steps

#: Lower-cased runs of Latin letters.
LETTERS = r"[a-zÀ-ÿ]"
#: Distinct words that a task counts before it passes its counts on.
HELD = 500_000
#: Bits of a number that count within one task.
TASK_BITS = 40


def word_counts(docs: DataFrame, min_length: int) -> DataFrame:
    """(word, n) of the column text: runs of letters of at least `min_length`, lower-cased from A to Z."""
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = re.compile(f"{LETTERS}{{{min_length},}}").findall
        held: Counter[str] = Counter()
        for batch in chain(batches, [None]):
            for part in steps(batch.column(0)) if batch else ():
                for text in part.to_pylist():
                    held.update(words_of(text.encode().lower().decode()))
            if not batch or len(held) > HELD:
                yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())],
                                                 ["word", "n"])
                held.clear()

    return docs.select("text").mapInArrow(count_words, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def shared_start(a: str, b: str) -> int:
    """Number of letters that both begin with."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle)
    return low


def border_paths(lasts: list[str]) -> list[list[int]]:
    """Node numbers along the last word of each task, from the root (0) on; all others are below 0."""
    fresh, paths, before = count(-1, -1), [], ("", [0])
    for word in lasts:
        same = shared_start(before[0], word)
        before = word, [*before[1][:same + 1], *islice(fresh, len(word) - same)]
        paths.append(before[1])
    return paths


def with_nodes(words: DataFrame, path: Column, number: str, nodes: str) -> DataFrame:
    """Add `number`, which sorts the rows like `path`, and `nodes`, an array of trie nodes.

    `path` is the distinct text that leads through the trie. Its nodes are listed
    from the root on, as far as another row's path goes along.
    """
    placed = (words.withColumn("path", path).repartitionByRange("path").sortWithinPartitions("path")
              .withColumn("task", F.spark_partition_id()).checkpoint())
    borders = placed.groupBy("task").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("task").collect()
    order = {row.task: i for i, row in enumerate(borders)}
    firsts, lasts = [row["first"] for row in borders], [row["last"] for row in borders]
    paths = border_paths(lasts)
    schema = placed.drop("path", "task").schema.add(number, LongType()).add(nodes, ArrayType(LongType()))

    def number_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (batch for batch in batches if len(batch))
        batch = next(batches, None)
        if batch is None:
            return
        task = order[batch.column("task")[0].as_py()]
        last, border = lasts[task], paths[task]
        before, nodes_before = (lasts[task - 1], paths[task - 1]) if task else ("", [0])
        numbers, fresh = count(task << TASK_BITS), count((task << TASK_BITS) + 1)
        while batch is not None:
            following = next(batches, None)
            own = batch.column("path").to_pylist()
            after = following.column("path")[0].as_py() if following else (firsts[task + 1] if task + 1 < len(firsts) else "")
            found = []
            same = shared_start(before, own[0])
            for word, later in zip(own, [*own[1:], after]):
                same_later = shared_start(word, later)
                bordering = min(shared_start(word, last), same_later)
                # Nodes shared with the word before, then those on the border's path, then new ones.
                here = nodes_before[:same + 1]
                here += border[len(here):bordering + 1]
                here += islice(fresh, max(0, same_later + 1 - len(here)))
                found.append(here)
                nodes_before, same = here, same_later
            before = own[-1]
            kept = [batch.column(i) for i, name in enumerate(batch.schema.names) if name not in ("path", "task")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(islice(numbers, len(own)), pa.int64()),
                                              pa.array(found, pa.list_(pa.int64()))], schema.names)
            batch = following

    return placed.mapInArrow(number_nodes, schema)


def neighbours(words: DataFrame) -> DataFrame:
    """(number, n_near, form_number, form_n) for every word with neighbours; of those, the form has the largest n.

    `words` has distinct words with their n, number, prefixes and suffixes. A tie
    goes to the smaller number.
    """
    size, at = F.length("word"), F.sequence(F.lit(0), F.size("prefixes") - 1)

    def cut(skipped: int) -> Column:
        """Pairs of nodes around every cut that leaves out `skipped` letters, where other words share both nodes."""
        def pair(i: Column) -> Column:
            # Leaving out any letter of a run gives the same word; only the first one of a run counts.
            first = (i == 0) | (F.substring("word", i, F.lit(1)) != F.substring("word", i + 1, F.lit(1)))
            return F.struct(F.get("prefixes", i).alias("prefix"), F.get("suffixes", size - skipped - i).alias("suffix"),
                            F.lit(bool(skipped)).alias("skips"), (first if skipped else F.lit(True)).alias("first"))

        return F.filter(F.transform(at, pair), lambda p: p["suffix"].isNotNull())

    filed = words.select("number", "n", F.explode(F.concat(cut(1), cut(0))).alias("pair")).select("number", "n", "pair.*")
    # A pair holds at most one word per letter of the alphabet, and one without that letter.
    groups = filed.groupBy("prefix", "suffix").agg(F.collect_list(F.struct("n", "number", "skips", "first")).alias("members"))

    def linked(member: Column) -> Column:
        others = F.filter("members", lambda o: (o["number"] != member["number"]) & F.when(
            o["skips"] == member["skips"], member["skips"]).otherwise(o["first"] & member["first"]))
        best = F.array_max(F.transform(others, lambda o: F.struct(o["n"].alias("n"), (-o["number"]).alias("minus"))))
        return F.struct(member["number"].alias("number"), F.size(others).alias("near"), best.alias("best"))

    found = groups.where(F.size("members") > 1).select(F.explode(F.transform("members", linked)).alias("m")).select("m.*")
    return (found.where("near > 0").groupBy("number").agg(F.sum("near").alias("n_near"), F.max("best").alias("best"))
            .select("number", "n_near", (-F.col("best.minus")).alias("form_number"), F.col("best.n").alias("form_n")))


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """One row per word of the column text: word, form, root, n, n_near, form_n.

    Words are runs of Latin letters, lower-cased from A to Z, of at least
    `min_length` letters that occur `min_count` times or more. n_near counts the
    words one inserted, deleted or replaced letter away. The most frequent of them
    is the word's form if it is at least `ratio` times as frequent (ties: the one
    that sorts first); else form and form_n are null. root is where following
    forms ends: the word itself if it has none. Null texts have no words.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that forms never lead in a circle")
    counted = word_counts(docs, min_length).where(F.col("n") >= min_count)
    words = with_nodes(with_nodes(counted, F.col("word"), "number", "prefixes"), F.reverse("word"), "mirrored", "suffixes")
    words = words.drop("mirrored").checkpoint()
    near = neighbours(words).checkpoint()
    forms = (near.join(words.select("number", "n"), "number").where(F.col("form_n") >= ratio * F.col("n"))
             .select("number", "form_number", "form_n")).checkpoint()
    roots = forms.select("number", F.col("form_number").alias("root"))
    # The count at least doubles with every form, so a chain is no longer than the binary digits of the largest count.
    longest = forms.agg(F.coalesce(F.max("form_n"), F.lit(1))).first()[0].bit_length()
    for _ in range(longest.bit_length()):
        further = roots.select(F.col("number").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("number", F.coalesce("further", "root").alias("root")).checkpoint()
    names = words.select("number", "word")
    named = (forms.join(roots, "number")
             .join(names.toDF("form_number", "form"), "form_number").join(names.toDF("root", "root_word"), "root")
             .select("number", "form", "root_word", "form_n"))
    return (words.select("number", "word", "n").join(near.select("number", "n_near"), "number", "left")
            .join(named, "number", "left")
            .select("word", "form", F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"))
