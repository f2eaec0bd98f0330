"""The corpus pipeline on invented rows; insults, keys and benchmark items are made up for the test."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, label int, component_id string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    draw = random.Random(9)

    def prose(count=120):
        return " ".join("".join(draw.choice("aeionrst") for _ in range(draw.randrange(2, 9))) for _ in range(count))

    item, shared = prose(30), prose(200)
    texts = {1: prose(), 2: "you stupid idiot, pathetic scum " + prose(30), 3: shared, 4: shared + " end", 5: shared,
             6: f"{prose()} {item} {prose()}", 7: f"{prose()} token = 0123456789abcdef0123456789 {prose()}", 8: None, 9: "", 10: prose()}
    rows = [(i, text, "en", "s", 1, 5, "x") for i, text in texts.items()] + [(None, prose(), None, None, None, None, None)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_decision_takes_effect(spark, tables):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert set(rows) == {1, 3, 7, 8, 10, None}  # 2 toxic, 4 and 5 copies of 3, 6 a benchmark item, 9 as empty as 8
    assert rows[8].token_ids == [] and rows[1].n_tokens == len(rows[1].token_ids) > 100


def test_stages_keep_columns_and_take_no_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).columns == docs.columns, name
        assert stage(spark, docs.limit(0), tables).count() == 0, name
    clean = {r.doc_id: r for r in corpus_pipeline.redact_secrets(spark, docs, tables).collect()}
    assert "[secret]" in clean[7].text and "0123456789" not in clean[7].text and clean[7].n_chars == len(clean[7].text)
