"""The training corpus from raw documents: good texts, one of each group of near
copies, no benchmark passages, sources mixed to their weights, dealt to shards.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder) and
returns a DataFrame; ``run`` stores it as Parquet and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wheelhouse.llm import decontamination, mixing, near_copies, quality_rules, sharding
from wheelhouse.sources.storage import stored
from wheelhouse.sources.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.one_of_each(docs)


def unleaked_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark table."""
    return decontamination.without_leaks(docs, read_table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources draws them."""
    return mixing.mix(docs)


def shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the shard and the slot they are written to, in place of any such columns they had."""
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    return sharding.assign(docs.select(*kept)).select("doc.*", "shard", "slot")


STAGES = [
    ("quality_rules", good_texts),
    ("near_copies", distinct_texts),
    ("decontamination", unleaked_texts),
    ("source_mix", mixed_sources),
    ("sharding", shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), name)
    return docs
