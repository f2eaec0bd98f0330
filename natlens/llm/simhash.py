"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in four bits or fewer differ in at most two
bits of their upper or their lower half. So each fingerprint is filed, for
either half, under every value within one bit of that half: whenever two halves
are within two bits, some value lies within one bit of both. Fingerprints filed
together are the only candidates, and their complete distance is checked.

Copies are folded into one fingerprint first. Candidates are compared in
bounded blocks inside the tasks, and each block returns a tree of links over its
connected fingerprints, not all pairs, so a large group of near copies costs
links in proportion to its size.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest as digest

from natlens.llm.words import expand, steps
from natlens.operators.components import connected_components
from natlens.session import new_work_dir

SEED = 42
#: The most differing bits that one filing within one bit of each half can find.
MAX_BITS = 4
#: Fingerprints that are compared with one another at once; larger files are split into blocks.
BLOCK = 512

#: The eight bits of every byte as eight one-byte counters.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)).view(np.uint64)


def fingerprints(texts: list[str], shingle: int) -> np.ndarray:
    """SimHash of each text over its shingles of `shingle` lower-cased (A-Z) words, repeats included.

    A text of fewer words is one shingle; a text without words gives zero. A bit
    is set if it is set in more than half of the shingles' XXH64 values.
    """
    values, counts = [], []
    for text in texts:
        words = text.encode().lower().split()
        joined = b" ".join(words)
        ends = list(accumulate(map(len, words), lambda end, size: end + size + 1))
        last = ends[min(shingle, len(words)) - 1:]
        values += [digest(joined[a:b], SEED) for a, b in zip([0, *[end + 1 for end in ends]], last)]
        counts.append(len(last))
    # Each byte of a hash becomes eight one-byte counters in one number; up to 255 hashes add up without a carry.
    counters = SPREAD[np.array(values, dtype=">u8").view(np.uint8)].reshape(-1, 8)
    counts = np.array(counts, int)
    parts = -(-counts // 255)
    begins = np.repeat(np.cumsum(counts) - counts, parts) + 255 * expand(np.zeros(len(counts), int), parts)
    set_bits = np.zeros((len(counts), 64), int)
    if len(begins):
        partial = np.add.reduceat(counters, begins, axis=0).view(np.uint8)
        set_bits[counts > 0] = np.add.reduceat(partial, (np.cumsum(parts) - parts)[counts > 0], axis=0, dtype=np.int64)
    return np.packbits(2 * set_bits > counts[:, None], axis=1).view(">i8").astype(np.int64).ravel()


def fingerprint_of(text: Column, shingle: int = 4) -> Column:
    """The fingerprint as a signed 64-bit number; null texts count as empty."""
    @F.arrow_udf("bigint")
    def mark(texts: pa.Array) -> pa.Array:
        parts = [fingerprints(part.to_pylist(), shingle) for part in steps(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64))

    return mark(text)


def tree_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join exactly the values connected by steps of at most `max_bits` differing bits."""
    bits = values.view(np.uint64)  # of a negative number, bitwise_count counts the bits of the absolute value
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_bits
    links, open_ = [], np.ones(len(values), bool)
    for start in range(len(values)):
        if not open_[start]:
            continue
        open_[start] = False
        edge = [start]
        while edge:
            here = edge.pop()
            found = np.flatnonzero(near[here] & open_)
            open_[found] = False
            links += [(int(values[here]), int(values[i])) for i in found]
            edge += found.tolist()
    return links


def near_links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column fingerprint) that connect all within `max_bits` bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    within_one = F.array(*[F.lit(mask).cast("bigint") for mask in [0, *(1 << bit for bit in range(32))]])
    mark = F.col("fingerprint")
    # Fingerprints are few bytes but become 66 rows each. So they are dealt out to all tasks first, and the join below
    # is kept from broadcasting them, for which their size before filing would speak.
    marks = marks.repartition(int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    filed = marks.select("fingerprint", F.posexplode(F.array(mark.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(mark, 32))))
    filed = filed.select("fingerprint", F.explode(F.transform(within_one, lambda m: F.col("col").bitwiseXOR(m) * 2
                                                              + F.col("pos"))).alias("file"))
    sizes = filed.groupBy("file").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = filed.hint("merge").join(sizes, "file")
    # A file of several blocks compares each block with itself and with every other one. Blocks are dealt out first,
    # so that neither their copies nor their comparisons stay with the task that counted the file.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    shared = shared.select("fingerprint", "file", blocks.alias("blocks"),
                           F.pmod(F.xxhash64("fingerprint"), blocks).cast("int").alias("own"))
    shared = (shared.repartition("file", "own")
              .select("fingerprint", "file", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")))
    together = (shared.groupBy("file", F.least("own", "other"), F.greatest("own", "other"))
                .agg(F.collect_list("fingerprint").alias("members")))

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def compare(files: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.array([[{"a": a, "b": b} for a, b in tree_links(np.array(m, np.int64), max_bits)]
                         for m in files.to_pylist()], kind)

    return together.select(F.explode(compare("members")).alias("link")).select("link.a", "link.b").distinct()


def _groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, group) for the distinct fingerprints of `marked`; linked ones share a group."""
    marks = marked.select("fingerprint").distinct()
    linked = connected_components(near_links(marks, max_bits)).withColumnRenamed("node", "fingerprint")
    return (marks.join(linked, "fingerprint", "left")
            .select("fingerprint", F.coalesce("component", "fingerprint").alias("group")))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (bigint) and component_id.

    Documents whose fingerprints differ in at most `max_bits` bits are linked;
    component_id is the smallest doc_id that links reach. Texts that are null or
    have no word share the fingerprint zero and are linked like any others. Rows
    repeated under one doc_id all appear. A row with a null doc_id takes part in
    its group; component_id is null only if no row of the group has an id.
    """
    marked = docs.select("doc_id", fingerprint_of(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    groups = _groups(marked, max_bits)
    least = (marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")).join(groups, "fingerprint")
             .groupBy("group").agg(F.min("least_id").alias("component_id")))
    named = groups.join(least, "group").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """`docs` with one row of every group of near duplicates: that with the smallest doc_id; all columns are kept.

    Of rows with the same doc_id, one stays. A row without a doc_id stays only if
    its group has none with one.
    """
    path = f"{new_work_dir(docs.sparkSession, 'simhash')}/rows"
    docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc"), F.monotonically_increasing_id().alias("row"),
                fingerprint_of(F.col("text"), shingle).alias("fingerprint")).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    rank = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")
    # First the best row of each fingerprint, then that of each group, so that a large group is small when it meets.
    best = stored.groupBy("fingerprint").agg(F.min(rank).alias("best")).join(_groups(stored, max_bits), "fingerprint")
    kept = best.groupBy("group").agg(F.min("best")["row"].alias("row")).select("row")
    return stored.join(kept, "row", "left_semi").select("doc.*")
