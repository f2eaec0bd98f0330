import random
import re

from pyspark.sql import functions as F

from natlens.llm import infilling


def plain_sample(text, digits, rate, spm_rate):
    draws = [int(digits[k:k + 8], 16) for k in (0, 8, 16, 24)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    a, b = sorted(draw % (len(lines) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if draws[3] % 100 < spm_rate:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def some_texts():
    draw = random.Random(3)
    shared = "".join(draw.choice("abc é\n€😀 <>PS") for _ in range(9000))
    texts = ["", "\n", "\n\n", "one", "one\ntwo", "a <M> b\nc", "<\nP>\n<", "é\n" * 4000, "x" * 50_000]
    for _ in range(60):
        a, b = sorted(draw.sample(range(len(shared)), 2))
        own = "".join(draw.choice("xyzü \n") for _ in range(draw.randrange(300)))
        texts.append((own + shared[a:b] + own).replace("<P>", "").replace("<S>", ""))
    return texts


def test_samples_equal_a_line_by_line_cut_and_can_be_undone(spark):
    draw = random.Random(4)
    rows = [(i, text, f"{draw.getrandbits(256):064x}") for i, text in enumerate(some_texts())]
    docs = spark.createDataFrame(rows, "id int, text string, digits string").repartition(2)
    for rate, spm_rate in ((100, 50), (40, 0)):
        made = docs.select("*", infilling.infilling_of(F.col("text"), F.col("digits"), rate, spm_rate).alias("s"))
        found = made.select("*", infilling.restored(F.col("s.output"), F.col("s.form")).alias("back")).collect()
        assert len(found) == len(rows)
        for row in found:
            assert tuple(row.s) == plain_sample(row.text, row.digits, rate, spm_rate)
            assert row.back == row.text


def test_shared_passages_fall_into_the_same_chunks():
    draw, cache, seen = random.Random(5), infilling.ChunkCache(), []
    data = "".join(draw.choice("abcdef \n") for _ in range(60_000)).encode()
    for text in (data, b"another beginning\n" + data[5000:]):
        ends = infilling.chunk_ends(infilling.np.frombuffer(text, infilling.np.uint8))
        infilling.rearranged(text, ends, [1, 2, 3, 4], cache, 100, 50)
        seen.append(len(cache.new))
    assert seen[0] > 30 and seen[1] - seen[0] <= 2
    small = infilling.ChunkCache(max_bytes=100)
    assert all(small.get(text.encode() + b".").lines == text.count("\n") for text in some_texts() * 2)


def test_odd_rows(odd_docs, no_docs):
    sample = infilling.infilling_of(F.col("text"), F.sha2(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), 256))
    rows = odd_docs.select("doc_id", "text", sample.alias("s")).collect()
    assert len(rows) == 12
    assert all(r.s.form == "plain" and r.s.output == "" and r.s.n == 0 for r in rows if not r.text)
    assert all(r.s.form != "plain" and r.s.prefix_chars is not None for r in rows if r.text)
    assert no_docs.select(sample).collect() == []
