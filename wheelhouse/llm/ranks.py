"""Positions of rows in large groups, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET, START, POSITION = "rank_bucket", "rank_start", "position"
#: Average rows that one task ranks together, if all rows are of one group.
BUCKET_ROWS = 100_000


def buckets_for(total: int) -> int:
    """Buckets into which a group is cut, for a table of ``total`` rows."""
    return max(64, total // BUCKET_ROWS)


def bucketed(rows: DataFrame, by: str, buckets: int) -> DataFrame:
    """``rows`` with a bucket number from the hash of column ``by``."""
    return rows.withColumn(BUCKET, F.pmod(F.xxhash64(by), F.lit(buckets)).cast("int"))


def bucket_starts(counts: DataFrame, group: str, within: list[str]) -> DataFrame:
    """First position of every bucket, from one row (group, *within, bucket, rows) each.

    Rows of a group stand in order of ``within``, then of bucket.  Totals run
    over the values of ``within`` first and over the buckets of each after, so
    no task sees all buckets of a group.
    """

    def before(of: list[str], order: list[str]) -> Column:
        earlier = Window.partitionBy(*of).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("rows").over(earlier), F.lit(0))

    starts = counts.withColumn(START, before([group, *within], [BUCKET]))
    if not within:
        return starts
    values = counts.groupBy(group, *within).agg(F.sum("rows").alias("rows"))
    values = values.select(group, *within, before([group], within).alias("value_start"))
    return starts.join(values, [group, *within]).withColumn(START, F.col(START) + F.col("value_start")).drop("value_start")


def positions(rows: DataFrame, starts: DataFrame, keys: list[str], by: str) -> DataFrame:
    """0-based ``position`` of every row in its group: the start of its bucket plus its rank there.

    The join and the ranking share one shuffle on ``keys``, which end with the
    bucket.  No key column may be null.
    """
    inside = Window.partitionBy(*keys).orderBy(by)
    placed = rows.join(starts, keys)
    return placed.withColumn(POSITION, F.col(START) + F.row_number().over(inside) - 1).drop(START)
