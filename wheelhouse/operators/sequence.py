"""Ordered, per-key operations that stay balanced when one key is hot.

A window partitioned by a key alone sends all rows of that key to one task;
if a single bike or station holds a large share of the trips, that task has
to sort all of it.  These helpers split every key into chunks (a coarse
column that rises with the order, such as the day of the timestamp), work
inside each (key, chunk) partition, and stitch the chunk boundaries through a
per-chunk summary holding one row per chunk.

For previous rows, the summary holds the last row of every chunk, taken from
the same sorted partitions, so the input is scanned and shuffled once: the
join back runs on the partitioning the window already produced.

Order keys are ascending with NULLs first.  A caller that wants NULLs last
passes ``c.isNull()`` before ``c``.  All columns are added as final
tie-breakers, so only fully identical rows tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _match(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def _with_sort_keys(df: DataFrame, order: Sequence[Column]) -> tuple[DataFrame, list[str]]:
    """``df`` with the order keys and the whole row as columns, and their
    names in sort order.  Sorting on separate keys lets Spark compare a
    cheap prefix of the first key; the row only breaks exact ties."""
    keys = [f"_k{i}" for i in range(len(order))]
    out = df.select("*", *[o.alias(k) for o, k in zip(order, keys)], F.struct(*[F.col(c) for c in df.columns]).alias("_row"))
    return out, keys + ["_row"]


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    chunk: str,
    order: Sequence[Column],
    carry: Sequence[str],
    prefix: str = "prev_",
    distinct_rows: bool = False,
) -> DataFrame:
    """Add ``prefix + c`` for each carried column: its value on the row just
    before this one within ``key``, in the order (``chunk``, ``order``), and
    ``has_prev`` (false on a key's first row, whose carried values are NULL).

    ``distinct_rows=True`` first drops exact repeats, inside the same
    partitioning, so no separate shuffle is needed for them.
    """
    keyed, names = _with_sort_keys(df, order)
    part = F.struct(*[F.col(c).alias(f"_p{i}") for i, c in enumerate([*key, chunk])])
    # Sorting on the hash first lets Spark compare a cheap prefix; the struct tells apart keys of equal hash.
    keyed = keyed.select(F.xxhash64(*key, chunk).alias("_hash"), part.alias("_part"), *names)
    w = Window.partitionBy("_hash", "_part").orderBy(*names)
    ranked = keyed.select("_hash", "_part", "_row", F.lag("_row").over(w).alias("_prev"), F.lead("_row").over(w).isNull().alias("_last"))

    by_chunk = Window.partitionBy(*[f"_part._p{i}" for i in range(len(key))]).orderBy(f"_part._p{len(key)}")
    before = ranked.filter("_last").select("_hash", "_part", F.lag("_row").over(by_chunk).alias("_before"))
    if distinct_rows:
        ranked = ranked.filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("_row")))
    joined = ranked.join(before, ["_hash", "_part"], "left").withColumn("_prev", F.coalesce("_prev", "_before"))
    carried = [F.col("_prev")[c].alias(prefix + c) for c in carry]
    return joined.select("_row.*", *carried, F.col("_prev").isNotNull().alias("has_prev"))


def running_total(
    df: DataFrame,
    key: Sequence[str],
    chunk: str,
    order: Sequence[Column],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the running sum of ``value`` within ``key`` in the order
    (``chunk``, ``order``), the current row included."""
    key = list(key)
    keyed, names = _with_sort_keys(df, order)
    w = Window.partitionBy(*key, chunk).orderBy(*names).rowsBetween(Window.unboundedPreceding, 0)
    local = keyed.withColumn("_local", F.sum(value).over(w))
    totals = df.groupBy(*key, chunk).agg(F.sum(value).alias("_chunk"))
    earlier = Window.partitionBy(*key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*key, chunk, F.coalesce(F.sum("_chunk").over(earlier), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, _match(local, offsets, [*key, chunk]), "left")
    return joined.select(*[local[c] for c in df.columns], (offsets["_offset"] + local["_local"]).alias(out))
