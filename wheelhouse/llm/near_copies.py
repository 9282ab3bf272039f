"""Documents that share most of their five-word sequences.

Equal texts are one text from the start.  Every text gets a MinHash signature,
cut into several labels, and similar texts share long prefixes of some label.
All prefixes have one length, the longest at which two texts at the similarity
threshold meet with the wanted probability.  Texts that meet form families, and inside a family every pair is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelhouse.llm.components import components
from wheelhouse.llm.word_ids import WordIds, shingles, steps
from wheelhouse.sources.storage import stored
from wheelhouse.sources.tables import read_table

WORDS = 5
#: Two texts are near copies from this Jaccard similarity on: 4 / 5.
THRESHOLD = (4, 5)
RECALL = 0.999
TREES = 24
#: Hash values in a label, one byte each, the first in the highest byte.
DEPTH = 8
#: A family of more texts or words than this is compared in blocks.
BLOCK_TEXTS = 1_000
BLOCK_WORDS = 1_000_000
#: A text is frequent if more than one document in so many has it; there can be no more such texts.
FREQUENT = 1_000


def prefix_length(similarity: float, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """Longest prefix at which texts of ``similarity`` meet in some tree with probability ``recall``."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


class Signer:
    """MinHash labels of sets of 64-bit hashes."""

    def __init__(self, seed: int = 11):
        self.factors = np.random.default_rng(seed).integers(0, 1 << 31, TREES * DEPTH, np.uint32) * np.uint32(2) + np.uint32(1)
        self.space = np.empty((512, TREES * DEPTH), np.uint32)

    def labels(self, hashes: np.ndarray) -> np.ndarray:
        short = (hashes >> np.uint64(32)).astype(np.uint32)[:, None]
        least = np.full(TREES * DEPTH, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(short), len(self.space)):
            part = short[start : start + len(self.space)]
            products = np.multiply(part, self.factors, out=self.space[: len(part)])
            np.minimum(least, products.min(axis=0), out=least)
        values = ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
        return values.view(">u8").astype(np.uint64).view(np.int64)


def text_key(text: Column) -> Column:
    """128 bits that stand for the text."""
    return F.unhex(F.md5(text.cast("binary")))


def sign(docs: DataFrame) -> DataFrame:
    """doc_id, a key of the text, n_words and the labels of every document that has words."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, signer = WordIds(), Signer()
        for part in steps(batches):
            words = [ids.of(t) for t in part["text"].to_pylist()]
            labels = [signer.labels(shingles(w, WORDS)) if len(w) else None for w in words]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["key"], pa.array(map(len, words), pa.int64()), pa.array(labels, pa.list_(pa.int64()))],
                ["doc_id", "key", "n_words", "labels"],
            )

    text = F.col("text").cast("binary")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(text).alias("key"), text.alias("text"))
    return rows.mapInArrow(signed, "doc_id long, key binary, n_words long, labels array<long>")


def meet(texts: DataFrame, prefix: int) -> DataFrame:
    """Links (node, other) from every text to the smallest one under the same prefix of a tree."""
    places = texts.select("node", F.posexplode("labels").alias("tree", "label")).select(
        "node", "tree", F.shiftrightunsigned("label", 8 * (DEPTH - prefix)).alias("prefix")
    )
    shared = places.groupBy("tree", "prefix").agg(F.min("node").alias("other"), F.max("node").alias("last"))
    shared = shared.where("other != last").drop("last")
    return places.join(shared, ["tree", "prefix"]).where("node != other").select("node", "other").distinct()


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets, by matrix products over the elements that several hold."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    held = count > 1
    order = np.argsort(column[held[column]], kind="stable")
    number = (np.cumsum(held) - 1)[column[held[column]][order]]
    owner = owner[held[column]][order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(held.sum()), 4096):
        low, high = np.searchsorted(number, (start, start + 4096))
        member = np.zeros((len(sets), 4096), np.float32)
        member[owner[low:high], number[low:high] - start] = 1
        both += member @ member.T
    return both


def compare(nodes: np.ndarray, block: np.ndarray, sets: list[np.ndarray], between: bool) -> tuple[np.ndarray, np.ndarray]:
    """Number of near copies of every node, and the smallest node it is linked to directly or through others.

    With ``between``, two different blocks meet, even if one is empty, and only
    pairs between them count: pairs inside a block are compared where the block
    meets itself.
    """
    both, size = shared_shingles(sets), np.array([len(s) for s in sets])
    near = THRESHOLD[1] * both >= THRESHOLD[0] * (size[:, None] + size[None, :] - both)
    np.fill_diagonal(near, False)
    if between:
        near &= block[:, None] != block[None, :]
    root, before = nodes.copy(), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(near, root[None, :], np.iinfo(np.int64).max).min(axis=1))
    return near.sum(axis=1), root


def verify(docs: DataFrame, members: DataFrame) -> DataFrame:
    """(node, root, links) from exact comparison inside each family of ``members`` (node, key, family, n_words).

    Small families share a task's group; a large one is cut into blocks, and
    every two blocks are compared in a group of their own, so no group grows
    with a family.
    """
    spark = docs.sparkSession
    sizes = members.groupBy("family").agg(F.count("*").alias("texts"), F.sum("n_words").alias("words"))
    parts = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("words") / BLOCK_WORDS)).cast("int")
    sizes = stored(spark, sizes.withColumn("parts", parts), "family-sizes")
    small = sizes.where("parts = 1").agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    bundles = small // (BLOCK_WORDS // 4) + 1
    block = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    placed = members.join(sizes, "family").withColumn("block", block)
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "node", "key", "family", "block",
        F.when(F.col("parts") == 1, F.pmod(F.xxhash64("family"), F.lit(bundles))).otherwise(F.col("family")).alias("lot"),
        F.when(F.col("parts") == 1, -1).otherwise(F.least("block", "with")).alias("low"),
        F.when(F.col("parts") == 1, -1).otherwise(F.greatest("block", "with")).alias("high"),
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("binary").alias("text"))
    texts = texts.withColumn("key", text_key(F.col("text")))

    def judged(group: pa.Table) -> pa.Table:
        ids, between = WordIds(), group["low"][0] != group["high"][0]
        family, node, block = (group[c].to_numpy() for c in ("family", "node", "block"))
        order = np.lexsort((node, family))
        order = order[np.r_[True, (np.diff(node[order]) != 0) | (np.diff(family[order]) != 0)]]
        sets = {i: shingles(ids.of(group["text"][i].as_py()), WORDS) for i in order.tolist()}
        found = []
        for one in np.split(order, np.flatnonzero(np.diff(family[order])) + 1):
            links, root = compare(node[one], block[one], [sets[i] for i in one.tolist()], between)
            found.append((node[one], root, links))
        return pa.table(dict(zip(("node", "root", "links"), (pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)))))

    together = placed.join(texts, ["node", "key"]).select("lot", "low", "high", "family", "node", "block", "text")
    return together.groupBy("lot", "low", "high").applyInArrow(judged, "node long, root long, links long")


def with_text(rows: DataFrame, texts: DataFrame, total: int) -> DataFrame:
    """``rows`` (key, n_words, ...) with the columns of their text in ``texts`` (key, n_copies, ...).

    Rows of frequent texts meet them by broadcast, and rows without words meet
    none, so no text brings all its documents into one task.
    """
    frequent = F.broadcast(texts.where(F.col("n_copies") * FREQUENT > total))
    worded = rows.where("n_words > 0")
    others = worded.join(frequent.select("key"), "key", "left_anti").join(texts, "key", "left")
    met = worded.join(frequent, "key").unionByName(others)
    return met.unionByName(rows.where("n_words = 0"), allowMissingColumns=True)


def near_copies(docs: DataFrame, recall: float = RECALL) -> DataFrame:
    """One row per document: doc_id, key, node, class_id, n_copies and n_links.

    ``node`` is the smallest doc_id with the same text, ``n_copies`` how many
    documents have it, ``n_links`` how many other texts are near copies of it,
    and ``class_id`` the smallest node reached over such links.  Texts of fewer
    than five words are one sequence.  Null texts and texts without words are
    copies of nothing: each is its own class.  Different texts under one
    doc_id count as versions of one document.  Other columns are ignored.
    """
    spark = docs.sparkSession
    signed = stored(spark, sign(docs), "signatures")
    worded = signed.where("n_words > 0 AND doc_id IS NOT NULL")
    texts = worded.groupBy("key").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n_copies"), F.first("n_words").alias("n_words"), F.first("labels").alias("labels")
    )
    texts = stored(spark, texts, "distinct-texts")
    families = components(meet(texts, prefix_length(THRESHOLD[0] / THRESHOLD[1], recall)))
    families = families.union(families.select("root", "root").distinct()).toDF("node", "family")
    members = stored(spark, texts.select("node", "key", "n_words").join(families, "node"), "family-members")
    judged = stored(spark, verify(docs, members), "near-copies")
    classes = components(judged.where("node != root").select("node", F.col("root").alias("other")))
    links = judged.groupBy("node").agg(F.sum("links").alias("n_links"))
    known = texts.select("key", "node", "n_copies").join(links, "node", "left").join(classes, "node", "left")
    known = stored(spark, known, "text-classes")
    return with_text(signed.select("doc_id", "key", "n_words"), known, signed.count()).select(
        "doc_id", "key", F.coalesce("node", "doc_id").alias("node"), F.coalesce("root", "node", "doc_id").alias("class_id"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each class one row stays, with the smallest doc_id.

    Each row has a number of its own here, so repeated rows, rows without a
    doc_id and texts that share one are compared like all others.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    rows = stored(docs.sparkSession, rows, "numbered-rows")
    classes = near_copies(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "class_id")
    doc_id = F.col("doc.doc_id").cast("long")
    order = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "row")
    first = rows.select("row", order.alias("order")).join(classes, "row").groupBy("class_id").agg(F.min("order").alias("order"))
    return rows.join(first.select("order.row"), "row", "left_semi").select("doc.*")


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class, copies and near-copy links of every stored document."""
    return near_copies(read_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links", "n_copies")
