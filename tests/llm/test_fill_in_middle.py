"""Fill-in-the-middle texts on small made-up rows."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from wheelhouse.llm import fill_in_middle as fim


def plainly(doc_id, text):
    """Lines, form and output by slicing a list of lines."""
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", text or ""
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_output_equals_a_plain_cut_and_gives_the_text_back(spark):
    rng = random.Random(3)
    texts = [None, "", "\n", "\n\n\n", "one line", "a\n", "$1 \\ $2\n{3}\n<", "x<P>y\nz", "é\U0001F6B2\r\nb c\n", "w\n" * 60_000, "long " * 50_000]
    texts += ["".join(rng.choice("ab\n <") for _ in range(rng.randrange(40))) for _ in range(200)]
    rows = [*enumerate(texts), (None, "a\nb\nc"), (3, "\n\n\n")]
    docs = spark.createDataFrame([(*r, 9, "p", "q") for r in rows], "doc_id long, text string, n int, form string, output string")
    got = fim.fill_in_middle(docs).withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r["n"], r["form"], r["output"]) == plainly(r["doc"]["doc_id"], r["doc"]["text"])
        assert r["back"] == (r["doc"]["text"] or "")
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_rates_and_an_empty_table(spark):
    docs = spark.createDataFrame([(i, "a\nb\n") for i in range(2000)], "doc_id long, text string")
    forms = dict(fim.fill_in_middle(docs, rate=40, suffix_first=25).groupBy("form").count().collect())
    assert 1100 < forms["plain"] < 1300 and 130 < forms["spm"] < 270
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_stored_documents_get_their_digest(spark, sf0001):
    rows = fim.document_middles(spark, sf0001)
    assert rows.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert all(r["restored_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest() for r in rows.collect())
