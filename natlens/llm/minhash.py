"""Near-duplicate documents by MinHash, with sequential Bayesian pruning before the exact comparison.

A document is the set of its word shingles, and equal sets are folded into one. A
signature holds the smallest value of each of 126 hash functions over the set; two
documents agree in one place with a probability of their Jaccard similarity. Sets
that agree in a whole band of six places share a bucket, and only they are
candidates.

A candidate pair's signatures are compared batch by batch. After each batch the
posterior distribution of the similarity, from a uniform prior, gives the chance
that the pair still reaches the threshold; below ``MISS`` the pair is dropped.
Pairs that survive are compared exactly. Each set also has a map of 2,048 bits, each
of which tells whether an odd number of shingles falls on it. Two maps differ in no
more bits than the sets differ in shingles, so pairs whose maps differ in too many
are no links. All others are compared on their full shingle sets.

Candidates come in two turns, so that a bucket with thousands of near copies does
not cost all its pairs. First each bucket's members are compared with one of them,
the one that shares its buckets with the most others: in a family of edited copies
that is the original or the least edited copy, and it links nearly all. Then the
buckets whose members still lie in different groups are compared in full, in blocks
of bounded size, leaving out pairs that are linked already.
"""

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest as digest

from natlens.llm.words import split_words, steps
from natlens.operators.components import connected_components
from natlens.operators.joins import broadcast_if_small
from natlens.session import new_work_dir

#: Places of a signature, in bands of so many. Two sets of similarity 0.85 share no band with a chance of 0.00005.
ROWS, BANDS = 6, 21
PLACES = ROWS * BANDS
#: Places compared before the posterior is looked at again, and the chance at which a pair is given up.
BATCH, MISS = 21, 1e-5
#: Bits that tell whether the shingles that fall on them are odd in number.
PARITY_BITS = 2048
WIDTH = PLACES + PARITY_BITS // 8
#: Members of a bucket that are compared with one another at once, and partners that one text is sent out to together.
BLOCK = 256
#: Shingles whose hash functions are worked out at once.
SHINGLES_AT_ONCE = 1 << 15

#: Odd multipliers and offsets of the hash functions.
FACTORS, OFFSETS = (np.random.default_rng(seed).integers(0, 1 << 63, PLACES, np.uint64) * np.uint64(2) + np.uint64(1)
                    for seed in (11, 12))
MIX = tuple(np.uint64(digest(str(i)) | 1) for i in range(2))


def mixed(values: np.ndarray) -> np.ndarray:
    """Numbers spread over all 64 bits; different numbers stay different."""
    values = (values ^ (values >> np.uint64(31))) * MIX[0]
    values = (values ^ (values >> np.uint64(29))) * MIX[1]
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 64-bit numbers of each text's word shingles, sorted within the text, and where each text's begin.

    Words are lower-cased from A to Z. A text with fewer words is one shingle; a
    text without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    known = np.fromiter(map(digest, words.distinct.cast(pa.binary()).to_pylist()), np.uint64, len(words.distinct))
    hashes = known[words.ids]
    sizes = np.diff(words.starts)
    counts = np.where(sizes >= shingle, sizes - shingle + 1, np.minimum(sizes, 1))
    text_of = np.repeat(np.arange(len(sizes)), counts)
    first = np.arange(len(text_of)) - np.repeat(np.cumsum(counts) - counts, counts) + words.starts[text_of]
    length = np.minimum(sizes, shingle)[text_of]
    values = length.astype(np.uint64)
    for at in range(shingle):
        inside = at < length
        word = hashes[np.where(inside, first + at, 0)] if len(hashes) else hashes
        values = np.where(inside, mixed(values + word), values)
    order = np.lexsort((values, text_of))
    values, text_of = values[order], text_of[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text_of[1:] != text_of[:-1])
    return values[new], np.searchsorted(text_of[new], np.arange(len(sizes) + 1))


def signatures(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Smallest value of every hash function over each set (32 bits); all ones for an empty set."""
    found = np.full((len(starts) - 1, PLACES), 0xFFFFFFFF, np.uint32)
    for low in range(0, len(values), SHINGLES_AT_ONCE):
        part = values[low:low + SHINGLES_AT_ONCE]
        first = int(np.searchsorted(starts, low, side="right")) - 1
        last = int(np.searchsorted(starts, low + len(part), side="left"))
        begins = np.maximum(starts[first:last] - low, 0)
        filled = np.diff(np.append(begins, len(part))) > 0
        for place in range(PLACES):
            hashed = ((part * FACTORS[place] + OFFSETS[place]) >> np.uint64(32)).astype(np.uint32)
            least = np.minimum.reduceat(hashed, begins[filled])
            rows = np.arange(first, last)[filled]
            found[rows, place] = np.minimum(found[rows, place], least)
    return found


def parities(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """PARITY_BITS bits for each set, packed into bytes."""
    found = np.zeros((len(starts) - 1, PARITY_BITS // 8), np.uint8)
    for low in range(0, len(found), 1024):
        own = starts[low:low + 1025]
        place = np.repeat(np.arange(len(own) - 1) * PARITY_BITS, np.diff(own)) + (values[own[0]:own[-1]] % PARITY_BITS).astype(int)
        odd = np.bincount(place, minlength=(len(own) - 1) * PARITY_BITS).astype(np.uint8) & 1
        found[low:low + 1024] = np.packbits(odd).reshape(-1, PARITY_BITS // 8)
    return found


@cache
def least_matches(min_similarity: float, miss: float = MISS) -> list[tuple[int, int]]:
    """(places compared, fewest matches) after each batch: with fewer, the posterior chance of the similarity is below `miss`.

    With a uniform prior, m matches in n places leave the chance that a binomial
    count over n + 1 places with the threshold's probability is at most m.
    """
    found = []
    for n in range(BATCH, PLACES + 1, BATCH):
        total, m = 0.0, 0
        while True:
            total += comb(n + 1, m) * min_similarity ** m * (1 - min_similarity) ** (n + 1 - m)
            if total >= miss:
                break
            m += 1
        found.append((n, m))
    return found


def surviving(a: np.ndarray, b: np.ndarray, needed: list[tuple[int, int]]) -> np.ndarray:
    """Numbers of the pairs of signature rows that no batch rules out."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    done = 0
    for places, least in needed:
        matches = matches + (a[alive, done:places] == b[alive, done:places]).sum(1)
        keep = matches >= least
        alive, matches, done = alive[keep], matches[keep], places
    return alive


def possible_links(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, min_percent: int) -> np.ndarray:
    """Numbers of the pairs of sketches that sizes, signatures and parities leave open."""
    fit = np.flatnonzero(np.minimum(size_a, size_b) * 100 >= np.maximum(size_a, size_b) * min_percent)
    fit = fit[surviving(a[fit], b[fit], least_matches(min_percent / 100))]
    differ = np.bitwise_count(a[fit, PLACES:] ^ b[fit, PLACES:]).sum(1, dtype=np.int64)
    return fit[differ * (100 + min_percent) <= (size_a + size_b)[fit] * (100 - min_percent)]


def _bytes(column: pa.Array) -> np.ndarray:
    """Sketches as the rows of an array."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, WIDTH)


def shingled(text: Column, shingle: int) -> Column:
    """Struct n_shingles, content (16 bytes that only equal sets share) and sketch.

    The sketch is the lowest byte of every place of the signature, then the parities.
    """
    kind = pa.struct([("n_shingles", pa.int64()), ("content", pa.binary()), ("sketch", pa.binary())])

    @F.arrow_udf("n_shingles bigint, content binary, sketch binary")
    def mark(texts: pa.Array) -> pa.Array:
        parts = []
        for part in steps(texts):
            values, starts = shingle_sets(part, shingle)
            content = np.zeros((len(part), 2), np.uint64)
            for column, numbers in enumerate((values, mixed(values))):
                total = np.append(np.uint64(0), np.cumsum(numbers, dtype=np.uint64))
                content[:, column] = total[starts[1:]] - total[starts[:-1]]
            sketches = np.concatenate([signatures(values, starts).astype(np.uint8), parities(values, starts)], axis=1)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(starts), pa.int64()), pa.array([row.tobytes() for row in content], pa.binary()),
                 pa.array([row.tobytes() for row in sketches], pa.binary())], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return mark(text)


def buckets(sets: DataFrame) -> DataFrame:
    """(bucket, content) for every bucket that holds two sets or more."""
    keys = [F.xxhash64(F.lit(band), F.substring("sketch", band * ROWS + 1, ROWS)) for band in range(BANDS)]
    filed = sets.select("content", F.explode(F.array(*keys)).alias("bucket"))
    shared = filed.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return filed.join(shared, "bucket")


def centre_pairs(filed: DataFrame) -> DataFrame:
    """(a, b): each bucket's members b with the member a that shares its buckets with the most others."""
    known = filed.groupBy("content").agg(F.sum("members").alias("known"))
    ranked = filed.select("bucket", "content").join(known, "content")
    centres = ranked.groupBy("bucket").agg(F.max(F.struct("known", "content"))["content"].alias("a"))
    return filed.join(centres, "bucket").select("a", F.col("content").alias("b")).where("a <> b").distinct()


def _likely(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs that their sketches leave open."""
    @F.arrow_udf("boolean")
    def likely(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
        found = np.zeros(len(a), bool)
        found[possible_links(_bytes(a), _bytes(b), size_a.to_numpy(), size_b.to_numpy(), min_percent)] = True
        return pa.array(found)

    for side in ("a", "b"):
        own = sets.select(F.col("content").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                          F.col("sketch").alias(f"sketch_{side}"))
        pairs = pairs.join(own, side)
    return pairs.where(likely("sketch_a", "sketch_b", "n_a", "n_b")).select("a", "b")


def _open_pairs(filed: DataFrame, sets: DataFrame, groups: DataFrame, min_percent: int) -> DataFrame:
    """(a, b) of one bucket but different groups that their sketches leave open.

    Only members outside the group of the bucket's largest set number are sent to
    all others, so a large group with a few strangers costs little more than its size.
    """
    members = filed.select("bucket", "content").join(groups, "content")
    spread = members.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("size"))
    opened = spread.groupBy("bucket").agg(F.max(F.struct("size", "group")).alias("main"), F.sum("size").alias("size"),
                                          F.count(F.lit(1)).alias("groups")).where("groups > 1")
    opened = opened.select("bucket", F.col("main.group").alias("main"), F.ceil(F.col("size") / BLOCK).cast("int").alias("parts"),
                           F.ceil((F.col("size") - F.col("main.size")) / BLOCK).cast("int").alias("strange_parts"))
    rows = members.join(opened, "bucket").join(sets.select("content", "n_shingles", "sketch"), "content")
    own = F.struct("content", "group", "n_shingles", "sketch")
    part, strange_part = (F.pmod(F.xxhash64("content"), F.col(name)).cast("int") for name in ("parts", "strange_parts"))
    every, every_strange = (F.explode(F.sequence(F.lit(0), F.col(name) - 1)) for name in ("parts", "strange_parts"))
    strangers = rows.where("group <> main").select("bucket", every.alias("part"), strange_part.alias("strange_part"),
                                                   F.lit(True).alias("strange"), own.alias("own"))
    all_rows = rows.select("bucket", part.alias("part"), every_strange.alias("strange_part"), F.lit(False), own)
    blocks = strangers.unionAll(all_rows).groupBy("bucket", "part", "strange_part").agg(
        F.collect_list(F.when(F.col("strange"), F.col("own"))).alias("strangers"),
        F.collect_list(F.when(~F.col("strange"), F.col("own"))).alias("others"))

    @F.arrow_udf("array<struct<a:binary,b:binary>>")
    def compare(strangers: pa.Array, others: pa.Array) -> pa.Array:
        found = []
        for i in range(len(strangers)):
            left, right = strangers[i].values, others[i].values
            names = [side.field("content").to_pylist() for side in (left, right)]
            labels = pa.concat_arrays([left.field("group"), right.field("group")]).dictionary_encode().indices.to_numpy()
            sizes = [side.field("n_shingles").to_numpy() for side in (left, right)]
            sketches = [_bytes(side.field("sketch")) for side in (left, right)]
            links = []
            for row, name in enumerate(names[0]):
                other = np.flatnonzero(labels[len(left):] != labels[row])
                own = np.broadcast_to(sketches[0][row], (len(other), WIDTH)), np.broadcast_to(sizes[0][row], len(other))
                near = other[possible_links(own[0], sketches[1][other], own[1], sizes[1][other], min_percent)]
                links += [{"a": min(name, names[1][j]), "b": max(name, names[1][j])} for j in near.tolist()]
            found.append(links)
        return pa.array(found, pa.list_(pa.struct([("a", pa.binary()), ("b", pa.binary())])))

    full = blocks.where((F.size("strangers") > 0) & (F.size("others") > 0))
    return full.select(F.explode(compare("strangers", "others")).alias("pair")).select("pair.*").distinct()


def confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity; `texts` has one text per content.

    A text with many partners travels once to each block of them, and a task
    holds the set of that text and one batch of partners at a time.
    """
    blocks = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = pairs.join(blocks, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("blocks")).cast("int").alias("block"))
    partners = dealt.join(texts.withColumnRenamed("content", "b"), "b").select("a", "block", "b", "text")
    centres = (dealt.select("a", "block").distinct().join(texts.withColumnRenamed("content", "a"), "a")
               .select("a", "block", F.lit(None).cast("binary").alias("b"), "text"))
    rows = centres.unionAll(partners).repartition("a", "block").sortWithinPartitions("a", "block", F.asc_nulls_first("b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = np.zeros(0, np.uint64)
        for batch in batches:
            firsts, seconds = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            done, found = 0, []
            for part in steps(batch.column(3)):
                values, starts = shingle_sets(part, shingle)
                for i in range(len(part)):
                    own = values[starts[i]:starts[i + 1]]
                    if seconds[done + i] is None:
                        centre = own.copy()
                        continue
                    place = np.minimum(np.searchsorted(centre, own), len(centre) - 1)
                    both = int((centre[place] == own).sum())
                    if 100 * both >= min_percent * (len(centre) + len(own) - both):
                        found.append(done + i)
                done += len(part)
            yield pa.RecordBatch.from_arrays([pa.array([side[i] for i in found], pa.binary()) for side in (firsts, seconds)],
                                             ["a", "b"])

    return rows.mapInArrow(check, "a binary, b binary")


def near_duplicates(docs: DataFrame, shingle: int = 5, min_percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles (size of its set) and component_id.

    Documents are linked if their sets of word shingles share at least
    `min_percent` percent of their union, and component_id is the smallest doc_id
    that links reach. Texts that are null or have no word have an empty set and
    stay alone. Rows repeated under one doc_id all appear. A row with a null
    doc_id takes part in its group; component_id is null only if no row of the
    group has an id.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be between 1 and 100")
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "minhash")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    marked = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text",
                                shingled(F.col("text"), shingle).alias("s")).select("row", "doc_id", "text", "s.*"), "marked")
    sets = stored(marked.where("n_shingles > 0").groupBy("content", "sketch", "n_shingles")
                  .agg(F.min("doc_id").alias("least_id"), F.min("row").alias("row")), "sets")

    def links(pairs: DataFrame, name: str) -> DataFrame:
        """The confirmed ones of `pairs`, which are stored first."""
        needed = pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct()
        rows = stored(sets.select("content", "row").join(needed, "content"), f"{name}-rows")
        # The texts of these rows are few among all, and stay where they are unless the rows are too many to send out.
        texts = marked.select("row", "text").join(broadcast_if_small(rows), "row").select("content", "text")
        return stored(confirmed(pairs, texts, shingle, min_percent), name)

    filed = stored(buckets(sets), "buckets")
    tried = stored(_likely(centre_pairs(filed), sets, min_percent), "centre-pairs")
    first = connected_components(links(tried, "centre-links"))
    groups = stored(sets.select("content").join(first.withColumnRenamed("node", "content"), "content", "left")
                    .select("content", F.coalesce("component", "content").alias("group")), "groups")
    both_ways = tried.unionAll(tried.select(F.col("b"), F.col("a")))
    left = stored(_open_pairs(filed, sets, groups, min_percent).join(both_ways, ["a", "b"], "left_anti"), "open-pairs")
    more = links(left, "open-links")
    for side in ("a", "b"):
        more = more.join(groups.withColumnRenamed("content", side), side).drop(side).withColumnRenamed("group", side)
    joined = connected_components(more).withColumnRenamed("node", "group")
    named = (sets.select("content", "least_id").join(groups, "content").join(joined, "group", "left")
             .select("content", "least_id", F.coalesce("component", "group").alias("group")))
    least = named.groupBy("group").agg(F.min("least_id").alias("component_id"))
    named = named.join(least, "group").select("content", "component_id")
    filled = F.when(F.col("n_shingles") > 0, F.col("content"))
    return (marked.select("doc_id", "n_shingles", filled.alias("content")).join(named, "content", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))
