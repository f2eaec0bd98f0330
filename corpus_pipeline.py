"""Corpus pipeline: from raw documents to token ids for training.

Each stage takes the documents that the one before it kept, and its result is
written to the session's shared work folder before the next one reads it, so a
lost executor costs one stage's tasks and no more:

1. toxic documents go;
2. one document of each group of near duplicates stays;
3. documents that hold a benchmark item go;
4. secrets in the texts are replaced by a mark;
5. the texts are encoded as piece ids.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natlens.llm import credentials, decontamination, pieces, simhash, toxicity
from natlens.llm.jobs import LABELLED_TEXTS, PIECE_MODEL
from natlens.llm.words import in_fold, labelled_sample, read
from natlens.session import new_work_dir

MAX_TOXICITY = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose chance of being toxic is below 0.7; those with a null text stay."""
    labels = read(spark, tables_dir, "labels").where(~in_fold("doc_id", 3, 1))
    known = read(spark, tables_dir, "documents")
    model = toxicity.learn_toxicity(labelled_sample(known, labels, "toxic", LABELLED_TEXTS))
    return docs.where(toxicity.toxicity_of(F.col("text"), model) < MAX_TOXICITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark item, whole or edited."""
    return decontamination.without_contamination(docs, read(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and n_chars counted anew."""
    clean = docs.withColumn("text", credentials.redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else clean


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their piece ids (token_ids) in place of the text; a null text has none."""
    codec = pieces.load_codec(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    kept = [name for name in docs.columns if name not in ("text", "token_ids", "n_tokens")]
    coded = docs.select(*kept, pieces.encoded(F.col("text"), codec).alias("token_ids"))
    return coded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read(spark, tables_dir, "documents")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
