"""Benchmark decontamination by spaced-seed hashing.

A mask such as 11101011 hashes the words under its ones and ignores those
under its zeros, so a substituted word need not hide a copied passage.  Where
a document and a benchmark item share a seed, the two are laid side by side
there and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelhouse.llm.word_ids import WordIds, sequences, steps
from wheelhouse.sources.tables import read_table

#: Together these meet every 13 words of which any two are substituted.
MASKS = ("11101011", "110100111")
#: Together these meet every shorter item, down to PHRASE words, of which AGREEMENT holds.
SHORT_MASKS = ("111011", "1101011", "1110011")
#: This meets items of fewer words than PHRASE, which count only word for word.
PHRASE_MASKS = ("11111",)
PHRASE = 8
#: A leak is a stretch of this many words (or a whole shorter item) ...
STRETCH = 13
#: ... of which this share agrees.
AGREEMENT = 0.8
#: Items with fewer words are turns of phrase that any text may hold, and are not searched for.
SHORTEST = 5
#: Benchmark words searched for in one pass over the documents.
BLOCK_WORDS = 500_000
FILTER_BITS = 22


def masks(length: int) -> tuple[str, ...]:
    """The masks by which an item of so many words is found."""
    return MASKS if length >= STRETCH else SHORT_MASKS if length >= PHRASE else PHRASE_MASKS


class Seeds:
    """Seed hashes of a block of benchmark items, and the items' words."""

    def __init__(self, items: list[tuple[int | None, np.ndarray]]):
        self.items = items
        self.tables = []
        used = [masks(len(words)) for _, words in items]
        for mask in sorted({mask for own in used for mask in own}):
            offsets = tuple(i for i, c in enumerate(mask) if c == "1")
            found = [sequences(words if mask in own else words[:0], offsets) for own, (_, words) in zip(used, items)]
            hashes = np.concatenate([np.empty(0, np.uint64), *found])
            owner = np.repeat(np.arange(len(items)), [len(f) for f in found])
            place = np.concatenate([np.empty(0, np.int64), *(np.arange(len(f)) for f in found)])
            order = np.argsort(hashes, kind="stable")
            maybe = np.zeros(1 << FILTER_BITS, bool)
            maybe[hashes >> np.uint64(64 - FILTER_BITS)] = True
            self.tables.append((offsets, maybe, hashes[order], owner[order], place[order]))

    def overlaps(self, words: np.ndarray) -> set[tuple[int, int]]:
        """(item, offset of the document against it) wherever a seed is shared."""
        found = set()
        for offsets, maybe, hashes, owner, place in self.tables:
            own = sequences(words, offsets)
            at = np.flatnonzero(maybe[own >> np.uint64(64 - FILTER_BITS)])
            first = np.searchsorted(hashes, own[at], "left")
            last = np.searchsorted(hashes, own[at], "right")
            for p, a, b in zip(at[last > first].tolist(), first[last > first], last[last > first]):
                found.update(zip(owner[a:b].tolist(), (p - place[a:b]).tolist()))
        return found

    def leaks(self, words: np.ndarray) -> set[int | None]:
        """Ids of the items of which ``words`` hold a stretch."""
        found = set()
        for k, shift in self.overlaps(words):
            name, item = self.items[k]
            if name not in found and agrees(item, words, shift):
                found.add(name)
        return found


def agrees(item: np.ndarray, words: np.ndarray, shift: int) -> bool:
    """Whether a stretch of ``item`` agrees with ``words``, laid ``shift`` words further on."""
    low, high = max(0, -shift), min(len(item), len(words) - shift)
    same = np.zeros(len(item) + 1, np.int64)
    same[low + 1 : high + 1] = item[low:high] == words[low + shift : high + shift]
    total = np.cumsum(same)
    size = min(STRETCH, len(item))
    return int((total[size:] - total[:-size]).max()) >= (AGREEMENT if size >= PHRASE else 1) * size


def blocks(benchmark: DataFrame) -> Iterator[Seeds]:
    """The benchmark's items, as many at a time as BLOCK_WORDS allows."""
    ids, items, held = WordIds(), [], 0
    rows = benchmark.select(F.col("item_id").cast("long"), F.lower("text").cast("binary")).distinct()
    for name, text in rows.toLocalIterator():
        words = ids.of(text)
        if len(words) < SHORTEST:
            continue
        items.append((name, words))
        held += len(words)
        if held >= BLOCK_WORDS:
            yield Seeds(items)
            items, held = [], 0
    if items:
        yield Seeds(items)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc`` (a document's columns) and ``leaked``, the ids of benchmark items it holds.

    Case is ignored.  Items without an id are searched for as well, and stand as
    one null at the end of ``leaked``.  Null and empty texts hold none, an empty benchmark is
    found nowhere, and items of fewer than SHORTEST words are not searched
    for.  A benchmark of any size is searched for in blocks, one pass each.
    """
    spark = docs.sparkSession
    found = docs.select(F.struct("*").alias("doc"), F.array().cast("array<bigint>").alias("leaked"))
    for seeds in blocks(benchmark):
        shared = spark.sparkContext.broadcast(seeds)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids = WordIds()
            for part in steps(batches):
                hits = [shared.value.leaks(ids.of(t)) for t in part["plain"].to_pylist()]
                leaked = [sorted({*old, *new}, key=lambda name: (name is None, name or 0)) for old, new in zip(part["leaked"].to_pylist(), hits)]
                yield pa.RecordBatch.from_arrays([part["doc"], pa.array(leaked, pa.list_(pa.int64()))], ["doc", "leaked"])

        found = found.withColumn("plain", F.lower("doc.text").cast("binary")).mapInArrow(search, found.schema)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    return find_leaks(docs, benchmark).where(F.size("leaked") == 0).select("doc.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For every stored document, whether it holds benchmark passages and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc.doc_id", (F.size("leaked") > 0).alias("contaminated"), F.col("leaked").alias("item_ids"))
