"""Quality rules as a short-circuit cascade.

Every rule is a column expression over the text.  A sample tells what each
rule costs and how many documents it rejects; the cascade then asks the rules
in order of rejections per second, and a document that one rule rejects is not
shown to the rest.  The order changes the running time only, never a verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelhouse.llm.words import let, words
from wheelhouse.sources.tables import read_table

SAMPLE_ROWS = 500
WINDOW = 3


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a three-word window occurring twice or more.

    Windows are compared by hash.  Most texts repeat none, which a hash set
    shows at once; only for the others are windows sorted to find the equal
    ones and the words they cover, each counted once.
    """
    follow = range(1, WINDOW)
    hashes = F.transform(tokens, lambda w, i: F.xxhash64(w, *[F.get(tokens, i + k) for k in follow]))
    grams = F.slice(hashes, 1, F.greatest(F.size(tokens) - (WINDOW - 1), F.lit(0)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            placed,
            lambda s: F.transform(
                s,
                lambda x, i: F.when(
                    (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]), x["i"]
                ),
            ),
        )
        ordered = F.sort_array(F.filter(twice, lambda i: i.isNotNull()))
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            ordered,
            start,
            lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"],
        )

    none = F.lit(0).cast("long")
    return F.when(F.size(tokens) <= WINDOW, none).otherwise(
        let(grams, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(covered(h)))
    )


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    n = let(lines_with_words(text), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return F.coalesce(n, F.lit(0)).cast("long")


#: What the report states of every document, from its text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, tokens: F.size(tokens).cast("long"),
    "word_chars": lambda text, tokens: F.length(F.array_join(tokens, "")).cast("long"),
    "n_symbols": lambda text, tokens: F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long"),
    "n_dup_lines": lambda text, tokens: repeated_lines(text),
    "n_repeat_words": lambda text, tokens: repeated_words(tokens),
}


@dataclass(frozen=True)
class Rule:
    """``rejects(measure, text)`` is true for a bad text; ``measure(name)`` gives one of MEASURES."""

    name: str
    rejects: Callable[[Callable[[str], Column], Column], Column]
    base: bool = False


RULES = (
    Rule("few_words", lambda m, text: m("n_words") < 50, base=True),
    Rule("repeats_itself", lambda m, text: 100 * m("n_repeat_words") > 50 * m("n_words"), base=True),
    Rule("symbols", lambda m, text: 10 * m("n_symbols") > m("n_words")),
    Rule("word_length", lambda m, text: ~m("word_chars").between(2 * m("n_words"), 12 * m("n_words"))),
    Rule("repeated_lines", lambda m, text: 2 * m("n_dup_lines") > F.size(F.split(text, "\n"))),
    Rule("exclaims", lambda m, text: 10 * F.regexp_count(text, F.lit("!")) > 3 * m("n_words")),
    Rule("no_letters", lambda m, text: 2 * F.regexp_count(text, F.lit(r"\p{L}")) < m("word_chars")),
)


def accepted(rules: tuple[Rule, ...], text: Column) -> Column:
    """``passes`` straight from the text: a measure is computed only when its rule is reached."""
    return let(words(text), lambda tokens: passes(rules, lambda name: MEASURES[name](text, tokens), text))


def rank_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """``rules`` by rejections per second on up to ``rows`` documents.

    Each rule runs alone over the cached sample; the time of a run without a
    rule is taken off.  An empty table leaves the order as given.
    """
    text = F.col("text")
    sample = docs.select("text").where(text.isNotNull()).limit(rows).cache()
    try:
        if not sample.count():
            return rules

        def run(condition: Column) -> tuple[int, float]:
            began = time.perf_counter()
            n = sample.agg(F.count_if(condition)).first()[0]
            return n, time.perf_counter() - began

        run(F.length(text) < 0)
        idle = run(F.length(text) < 0)[1]
        worth = {}
        for rule in rules:
            rejected, seconds = run(~accepted((rule,), text))
            worth[rule.name] = rejected / max(seconds - idle, 1e-3)
        return tuple(sorted(rules, key=lambda r: -worth[r.name]))
    finally:
        sample.unpersist()


def passes(rules: tuple[Rule, ...], measure: Callable[[str], Column], text: Column) -> Column:
    """True if no rule rejects the text; rules after the first rejection are not evaluated."""
    first, *rest = rules
    verdict = F.when(first.rejects(measure, text), False)
    for rule in rest:
        verdict = verdict.when(rule.rejects(measure, text), False)
    return verdict.otherwise(True)


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id, the five measures, ``base_failed`` and ``kept`` of every document.

    Null text has no words and fails.  Repeated rows are judged each.  Other
    columns of ``docs`` are ignored, whatever their names.
    """
    base = [r for r in rules if r.base]
    ordered = rank_rules(docs, rules)
    text, tokens = F.coalesce(F.col("text"), F.lit("")), F.col("tokens")
    measured = (
        docs.select("doc_id", text.alias("text"))
        .withColumn("tokens", words(F.col("text")))
        .select("doc_id", "text", *[m(F.col("text"), tokens).alias(name) for name, m in MEASURES.items()])
    )
    failed = F.lit(False)
    for rule in base:
        failed = failed | rule.rejects(F.col, F.col("text"))
    return measured.select(
        "doc_id", *MEASURES, failed.alias("base_failed"), passes(ordered, F.col, F.col("text")).alias("kept")
    )


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that every rule accepts, with all their columns."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.where(accepted(rank_rules(docs, rules), text))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every stored document."""
    return judge(read_table(spark, folder, "documents"))
