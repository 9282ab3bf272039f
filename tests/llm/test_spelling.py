"""Spelling variants against a comparison of all pairs, on made-up words."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wheelhouse.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plainly(counts, ratio):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}
    rows = {}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows[w] = (form.get(w), root, n, len(near[w]), counts.get(form.get(w)))
    return rows


def made_up(seed, n):
    """Words of few letters, so that many lie close together, with frequencies far apart."""
    rng = random.Random(seed)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randrange(1, 8))) for _ in range(n)}
    return {w: 10 ** rng.randrange(0, 6) * rng.randrange(1, 3) for w in sorted(words)}


@pytest.mark.parametrize("region, leaf", [(50_000, 64), (20, 4)])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, region, leaf):
    monkeypatch.setattr(spelling, "REGION_WORDS", region)
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf)
    counts = made_up(5, 900)
    rows = [(w, n, "x", 1) for w, n in counts.items()] + [("", 4, "x", 1), (None, 4, "x", 1)]
    table = spark.createDataFrame(rows, "word string, n long, root string, region int")
    got = {r["word"]: tuple(r)[1:] for r in spelling.variants(table).collect()}
    assert got == plainly(counts, spelling.RATIO)


def test_a_long_chain_ends_at_its_last_form(spark):
    chain = ["aaaaaaa", "aaaaaab", "aaaaabb", "aaaabbb", "aaabbbb", "aabbbbb"]
    table = spark.createDataFrame([(w, 10**i) for i, w in enumerate(chain)], "word string, n long")
    assert {r["root"] for r in spelling.variants(table).collect()} == {chain[-1]}


def test_very_long_words_are_compared_as_well(spark):
    long = "ab" * 100_000
    table = spark.createDataFrame([(long, 50), (long[:-1], 2), ("ab" * 5, 7)], "word string, n long")
    assert {r["n"]: (r["form_n"], r["n_near"]) for r in spelling.variants(table).collect()} == {50: (None, 1), 2: (50, 1), 7: (None, 0)}


def test_repeats_add_up_and_an_empty_table_gives_no_rows(spark):
    table = spark.createDataFrame([("colours", 1), ("colours", 2), ("colors", 30)], "word string, n long")
    assert {r["word"]: (r["n"], r["form"]) for r in spelling.variants(table).collect()} == {"colours": (3, "colors"), "colors": (30, None)}
    assert spelling.variants(table.limit(0)).count() == 0


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([("Straßen_ÄPFELBAUM café1234 neighbour's",), (None,), ("",)], "text string")
    got = docs.select(F.explode(spelling.runs_of_letters(F.col("text")))).collect()
    assert [w for (w,) in got] == ["straßen", "Äpfelbaum", "neighbour"]


def test_a_search_prunes_most_leaves():
    rng = np.random.default_rng(1)
    codes = rng.integers(97, 123, (4000, 10)).astype(np.uint32)
    counts = spelling.letter_counts(codes)
    tree = spelling.Tree(counts, np.arange(4000), 16)
    rows = np.arange(100)
    visits = sum(len(near) for _, near in tree.reached(counts, rows, *spelling.budgets(rows, 1, 1)))
    assert visits < 100 * len(list(tree.leaves())) / 4
