"""Named jobs: each applies one corpus operator to a whole table of a folder and returns a DataFrame.

The folder holds `documents` (doc_id, text, lang), `labels` (doc_id, quality,
toxic), `pages` (page_id, url) and `benchmark` (item_id, text). Where a model is
learned, a fixed fold of the documents, chosen by a hash of their id, is held out
and marked in the result.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natlens.llm import (class_model, credentials, decontamination, infilling, language, minhash, pieces, quality,
                         repetition, simhash, toxicity, url_templates)
from natlens.llm.words import in_fold, labelled_sample, read

#: Labelled texts per label value that a classifier is fitted on at most.
LABELLED_TEXTS = 2500
#: Rules for urls: host (with its subdomains), beginning of the path, verdict.
URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block"))
PIECE_MODEL = "piece_bpe_32k.model"


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out quarter."""
    docs = read(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = language.learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                        F.size("found.runs").alias("n_runs"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is of good quality, learned from labels outside the held-out third."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held_out = in_fold("doc_id", 3, 1)
    model = quality.learn_quality(labelled_sample(docs, labels.where(~held_out), "quality", LABELLED_TEXTS))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document: four-word shingles, four differing bits."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle=4, max_bits=4)
    hexadecimal = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", hexadecimal.alias("fingerprint"), "component_id")


def document_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document by word frequency and by the class model, without the held-out fifth."""
    held_out = in_fold("doc_id", 5, 1)
    found = class_model.text_scores(read(spark, tables_dir, "documents"), ~held_out)
    return found.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited, with the share that aligns."""
    return decontamination.contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def piece_round_trip(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them.

    `model_file` defaults to the 32,000-piece model in the folder TOKENIZER_DIR.
    """
    codec = pieces.load_codec(model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    coded = read(spark, tables_dir, "documents").select("doc_id", pieces.round_trip(F.col("text"), codec).alias("r"))
    coded = coded.select("doc_id", "r.*")
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is toxic, learned from labels outside the held-out third."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held_out = in_fold("doc_id", 3, 1)
    model = toxicity.learn_toxicity(labelled_sample(docs, labels.where(~held_out), "toxic", LABELLED_TEXTS))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl each page's url, by written rules and by the purity of its path template."""
    return url_templates.judge_urls(read(spark, tables_dir, "pages"), URL_RULES)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the fixed formats, a digest of their spans, and all spans as text."""
    docs = read(spark, tables_dir, "documents")
    found = docs.select("doc_id", credentials.secrets_of(F.col("text")).alias("secrets"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    formats = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(formats), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
                        count("guess"))


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and repetition of every document, and whether it passes: 50 words, and not too much of them repeated."""
    counts = F.col("counts")
    docs = read(spark, tables_dir, "documents").select("doc_id", repetition.repetition_of(F.col("text")).alias("counts"))
    failed = (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
    judged = docs.withColumn("base_failed", failed)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"counts.{name}" for name in names], "base_failed",
                         (~F.col("base_failed") & repetition.passes_repetition(counts)).alias("kept"),
                         "counts.repeated_words", "counts.longest_repeat")


def document_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle sample and of the text restored from it; the id draws the cuts."""
    draws = F.sha2(F.concat(F.lit("7:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    made = read(spark, tables_dir, "documents").select("doc_id", infilling.infilling_of(F.col("text"), draws).alias("s"))
    made = made.select("doc_id", "s.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_shared_shingles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document by similarity of its three-word shingles, 85 percent or more, and whether it stays."""
    found = minhash.near_duplicates(read(spark, tables_dir, "documents"), shingle=3, min_percent=85)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
