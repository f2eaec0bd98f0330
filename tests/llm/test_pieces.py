import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from natlens.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def codec():
    return pieces.load_codec(MODEL)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.mark.parametrize("letters", ["aabetheniorsl  ▁\n.é😀0<>中文ßx", "thein ra", "aA \t\x00ﬁ½"])
def test_ids_and_texts_equal_the_library(codec, library, letters):
    draw = random.Random(letters)
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(70))) for _ in range(1500)]
    texts += ["", " ", "  a", " " * 50 + "b", "a" * 3000, "<s> </s> <0x41> <unk>", "▁a ▁▁ b", "the other thing " * 500]
    ids = pieces.encode(codec, pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert pieces.decode(codec, ids).to_pylist() == [library.decode(x) for x in library.encode(texts)]


def test_any_ids_decode_like_the_library(codec, library):
    draw = random.Random(6)
    lists = [[draw.randrange(3, 300) for _ in range(draw.randrange(12))] for _ in range(500)] + [[], [0], [1, 400, 2], [400, 0]]
    assert pieces.decode(codec, pa.array(lists, pa.list_(pa.int32()))).to_pylist() == [library.decode(x) for x in lists]


def test_odd_rows(codec, library, odd_docs, no_docs):
    coded = odd_docs.select("text", pieces.encoded(F.col("text"), codec).alias("out"))
    for r in coded.select("text", "out", pieces.decoded(F.col("out"), codec).alias("back")).collect():
        assert r.out == library.encode(r.text or "") and r.back == (r.text or "")
    assert no_docs.select(pieces.encoded(F.col("text"), codec)).collect() == []
    assert odd_docs.select(pieces.decoded(F.lit(None).cast("array<int>"), codec)).first()[0] == ""
