"""What the text operators share: table reads, folds, labelled samples and whole texts cut into words by array."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text that one array step holds; a longer single text makes a step of its own.
STEP_BYTES = 3 << 20


class Words(NamedTuple):
    """Words of several texts: text i has words starts[i] to starts[i + 1]; ids index the distinct words."""

    ids: np.ndarray
    distinct: pa.Array
    starts: np.ndarray


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """True where crc32 of the id's decimal text leaves remainder `fold`; a null id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(folds)) == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_value: int) -> pa.Table:
    """Up to `per_value` whole texts for each of the label values 0 and 1: columns text and label.

    The ids are drawn from the labels in a fixed pseudo-random order, so only
    the chosen texts, a number bounded by the parameter, leave the executors.
    Rows with a null id, text or label are never drawn.
    """
    known = labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label")).where("doc_id is not null")
    drawn = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_value)
             for value in (0, 1)]
    texts = docs.select("doc_id", "text").where("text is not null")
    return texts.join(F.broadcast(drawn[0].unionAll(drawn[1])), "doc_id").select("text", "label").toArrow()


def steps(texts: pa.Array, step_bytes: int = STEP_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of `texts`, nulls as empty texts, each of at most `step_bytes` or one text."""
    texts = pc.fill_null(texts, "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + step_bytes, side="right")))
        yield texts.slice(first, last - first)
        first = last


def split_words(texts: pa.Array) -> Words:
    """Words are runs of characters other than space and the control characters 9 to 13."""
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    bounds = lists.offsets.to_numpy()
    filled = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    kept = np.concatenate([[0], np.cumsum(filled)])
    coded = flat.filter(pa.array(filled)).dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False), coded.dictionary, kept[bounds - bounds[0]])


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of `values` (rows) within each text; 0 for a text without words."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, dtype=np.float64, out=total[1:])
    return total[starts[1:]] - total[starts[:-1]]


def expand(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions first, first + 1, ... of each run, one run after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts - (ends - counts), counts)
