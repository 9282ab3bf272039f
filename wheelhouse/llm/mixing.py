"""Mixing sources to target weights by systematic sampling.

A source's documents stand in a row, each with the same expected number of
copies; running totals of these, shifted by one random offset, emit a document
once for every whole number they cross.  Ordering the row by length keeps the
words taken close to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wheelhouse.llm import ranks
from wheelhouse.llm.words import word_count
from wheelhouse.sources.storage import stored
from wheelhouse.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
#: Copies are added up in units of this fraction, as whole numbers.
UNIT = 1 << 24


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Words to take from each row (source_key, source_size), one per source.

    Sources get ``weights`` in turn in key order and share the total size in
    proportion, but no more than ``most`` times their own size; what they leave
    goes to the others by weight.  That is one common level of words per unit
    of weight: with sources sorted by the level at which they fill up, it is
    the largest of (total - full ones) / (weights left).
    """
    order = Window.orderBy("source_key")
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))
    weighted = weighted.withColumn("room", most * F.col("source_size"))
    fills = Window.orderBy(F.col("room") / F.col("weight"), "source_key")
    full = F.coalesce(F.sum("room").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levels = weighted.withColumn("level", (total - full) / left)
    level = F.max("level").over(Window.partitionBy())
    return levels.select(
        "source_key", "source_size", F.least(F.col("room").cast("double"), level * F.col("weight")).alias("target")
    )


def copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 7) -> DataFrame:
    """One row per document: ``doc`` (its columns), size, source_size, target, copies.

    Null sources form a source of their own, last in order.  Null and blank
    texts have size 0.  Repeated rows are sampled each.  Columns of any other
    name stay inside ``doc`` untouched.  An empty table gives no rows.
    """
    known = F.col("source").isNotNull()
    rows = docs.select(
        F.struct("*").alias("doc"),
        word_count(F.col("text")).alias("size"),
        F.when(known, F.concat(F.lit("0"), F.col("source"))).otherwise("1").alias("source_key"),
        F.xxhash64("doc_id", "text").alias("mark"),
    )
    rows = ranks.bucketed(rows, "mark", ranks.buckets_for(docs.count()))
    counts = rows.groupBy("source_key", "size", ranks.BUCKET).agg(F.count("*").alias("rows"))
    counts = stored(docs.sparkSession, counts, "mix-counts")
    totals = counts.groupBy("source_key").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    starts = ranks.bucket_starts(counts, "source_key", ["size"]).drop("rows")
    starts = starts.join(source_targets(totals, weights, most), "source_key")
    placed = ranks.positions(rows, starts, ["source_key", "size", ranks.BUCKET], "mark")
    step = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * UNIT)).otherwise(0)
    offset = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(UNIT))
    reached = lambda n: F.floor((n * step + offset) / UNIT)
    return placed.select(
        "doc", "size", "source_size", "target", (reached(F.col("position") + 1) - reached(F.col("position"))).alias("copies")
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 7) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as it was drawn."""
    drawn = copies(docs, weights, most, seed).where(F.col("copies") > 0)
    return drawn.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Size, source target and words taken for every stored document."""
    return copies(read_table(spark, folder, "documents")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )
