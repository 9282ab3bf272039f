"""Spelling variants: words one edit apart, found with k-d trees over letter counts.

One inserted, deleted or replaced letter changes a word's letter counts by two
at most.  Words are points in the space of letter counts, cut by k-d trees
whose boxes a search mostly prunes, and only words whose counts are close have
their letter order compared.  The upper part of the trees deals the words to
tasks; each task grows the rest over its own words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wheelhouse.sources.storage import stored

#: Letters, without and with accents.
LETTERS = r"A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words shorter than this have too many neighbours that are words of their own.
SHORTEST = 7
#: Words seen less often are not compared.
RAREST = 2
#: A variant's form is this many times as frequent.
RATIO = 10
#: Letters share this many counts, by code point; sharing only weakens the pruning.
COUNTS = 32
#: Words that one task holds in its part of a tree, on average.
REGION_WORDS = 50_000
#: The upper parts of the trees are grown from about this many words.  They steer only where words meet.
SAMPLE_WORDS = 100_000
#: Longer words are rare and get no tree: those of one length share a region.
LONGEST = 64
#: Words in a leaf, compared with all that reach it in one matrix product.
LEAF_WORDS = 64
DEALT = ["word", "n", "length", "region", "own"]


def runs_of_letters(text: Column, shortest: int = SHORTEST) -> Column:
    """The words of ``text`` with at least ``shortest`` letters, A to Z in lower case."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[{LETTERS}]{{{shortest},}}"), 0)
    lower = lambda w: F.when(w.rlike("[A-Z]"), F.translate(w, CAPITALS, CAPITALS.lower())).otherwise(w)
    return F.transform(found, lower)


def letter_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of every word in a row, filled up with zeros, and the lengths."""
    size = np.array([len(w) for w in words], np.int64)
    codes = np.array(words, dtype=f"U{size.max(initial=1)}").view(np.uint32).reshape(len(words), size.max(initial=1))
    return codes, size


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each of COUNTS letters occurs in every word."""
    counts = np.zeros((len(codes), COUNTS), np.uint8)
    row = np.arange(len(codes))
    for column in codes.T:
        there = column > 0
        np.add.at(counts, (row[there], column[there] % COUNTS), 1)
    return counts


def budgets(rows: np.ndarray, gains: int, losses: int) -> tuple[np.ndarray, np.ndarray]:
    """How many letters a neighbour of each of ``rows`` may have more, and how many fewer."""
    return np.full(len(rows), gains, np.int8), np.full(len(rows), losses, np.int8)


class Tree:
    """A k-d tree over letter counts: inner nodes ask whether a word has at least so many of a letter."""

    def __init__(self, counts: np.ndarray, rows: np.ndarray, size: int):
        self.rows, self.letter = rows, None
        if len(rows) <= size:
            return
        part = counts[rows]
        shares = np.array([(part >= least).mean(axis=0) for least in (1, 2, 3)])
        least, letter = np.unravel_index(np.abs(shares - 0.5).argmin(), shares.shape)
        has = part[:, letter] > least
        if has.all() or not has.any():
            return
        self.letter, self.least = int(letter), int(least) + 1
        self.fewer, self.more = Tree(counts, rows[~has], size), Tree(counts, rows[has], size)
        self.rows = None

    def leaves(self) -> Iterator[Tree]:
        if self.letter is None:
            yield self
        else:
            yield from self.fewer.leaves()
            yield from self.more.leaves()

    def reached(self, counts: np.ndarray, rows: np.ndarray, gains: np.ndarray, losses: np.ndarray) -> Iterator[tuple[Tree, np.ndarray]]:
        """Leaves with the words of ``rows`` that may have a neighbour there.

        A neighbour differs by ``gains`` letters more and ``losses`` letters
        fewer; crossing a border uses one of them up.
        """
        if not len(rows):
            return
        if self.letter is None:
            yield self, rows
            return
        held = counts[rows, self.letter]
        more = held >= self.least
        # A word just above the border has neighbours below it by losing the letter, one just below it by gaining it.
        below, above = ~more | ((held == self.least) & (losses > 0)), more | ((held == self.least - 1) & (gains > 0))
        yield from self.fewer.reached(counts, rows[below], gains[below], (losses - more)[below])
        yield from self.more.reached(counts, rows[above], (gains - ~more)[above], losses[above])


def differ_once(codes: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether word ``b``, as long as ``a`` or one letter longer, is one edit away."""
    one, two, length = codes[a], codes[b], size[a]
    width = one.shape[1]
    place = np.arange(width)
    head = np.where((one != two) & (place < length[:, None]), place, length[:, None]).min(axis=1)
    longer = size[b] - length
    ahead = np.concatenate([two[:, 1:], np.zeros((len(two), 1), two.dtype)], axis=1)
    tail = np.where(longer[:, None] == 1, one == ahead, one == two)
    rest = (place >= (head + (longer == 0))[:, None]) & (place < length[:, None])
    return ((longer == 1) | (head < length)) & (tail | ~rest).all(axis=1)


def close_pairs(counts: np.ndarray, codes: np.ndarray, size: np.ndarray, tree: Tree, rows: np.ndarray, gains: int, losses: int):
    """Pairs (a, b) one edit apart, ``a`` from ``rows`` and ``b`` from the tree."""
    wide = counts.astype(np.float32)
    norm = (wide * wide).sum(axis=1)
    for leaf, near in tree.reached(counts, rows, *budgets(rows, gains, losses)):
        # One edit moves the counts by one letter up, one down or both: a squared distance of two at most.
        apart = norm[near][:, None] + norm[leaf.rows] - 2 * (wide[near] @ wide[leaf.rows].T)
        i, j = np.nonzero(apart <= gains + losses)
        a, b = near[i], leaf.rows[j]
        kept = differ_once(codes, size, a, b)
        yield a[kept], b[kept]


def neighbours(group: pa.Table) -> pa.Table:
    """The words of one region with what their neighbours there are: how many, and the most frequent.

    Rows are the region's own words, all of one length, and the words as long
    or one letter shorter that may have neighbours among them.
    """
    own = group["own"].to_numpy(zero_copy_only=False)
    words, n = np.array(group["word"].to_pylist(), dtype=object), group["n"].to_numpy()
    codes, size = letter_codes(words)
    counts = letter_counts(codes)
    rank = np.empty(len(words), np.int64)
    rank[np.lexsort((words.astype(str), -n))] = np.arange(len(words))
    best, near = np.full(len(words), len(words)), np.zeros(len(words), np.int64)
    tree, length = Tree(counts, np.flatnonzero(own), LEAF_WORDS), group["length"][0].as_py()
    for a, b in close_pairs(counts, codes, size, tree, np.flatnonzero(size == length), 1, 1):
        np.add.at(near, a, 1)
        np.minimum.at(best, a, rank[b])
    for a, b in close_pairs(counts, codes, size, tree, np.flatnonzero(size < length), 1, 0):
        np.add.at(near, np.r_[a, b], 1)
        np.minimum.at(best, np.r_[a, b], rank[np.r_[b, a]])
    at = np.append(np.argsort(rank), -1)[best]
    kept = own | (near > 0)
    found = near[kept] > 0
    return pa.table(
        {
            "word": pa.array(words[kept], pa.string()),
            "n": pa.array(n[kept], pa.int64()),
            "n_near": pa.array(near[kept], pa.int64()),
            "form": pa.array(words[at[kept]], pa.string(), mask=~found),
            "form_n": pa.array(n[at[kept]], pa.int64(), mask=~found),
        }
    )


def upper_trees(words: DataFrame, total: int) -> dict[int, Tree]:
    """For every length in a sample of the words, a tree whose leaves are regions of about REGION_WORDS words."""
    share = total // SAMPLE_WORDS + 1
    sampled = words.where((F.pmod(F.xxhash64("word"), F.lit(share)) == 0) & (F.char_length("word") <= LONGEST))
    codes, size = letter_codes([w for (w,) in sampled.select("word").collect()])
    counts, trees, number = letter_counts(codes), {}, 0
    for length in np.unique(size).tolist():
        trees[length] = Tree(counts, np.flatnonzero(size == length), max(1, REGION_WORDS // share))
        for leaf in trees[length].leaves():
            leaf.rows, leaf.number = None, number
            number += 1
    return trees


def dealt(words: DataFrame, trees: dict[int, Tree]) -> DataFrame:
    """``words`` (word, n) with the regions they go to: their ``own``, and each that may hold a neighbour.

    Words of a length without a tree share one region.
    """
    shared = words.sparkSession.sparkContext.broadcast(trees)

    def regions(length: int, counts: np.ndarray, rows: np.ndarray, gains: int, losses: int) -> Iterator[tuple[int, np.ndarray]]:
        if length not in shared.value:
            yield -1, rows
            return
        for leaf, near in shared.value[length].reached(counts, rows, *budgets(rows, gains, losses)):
            yield leaf.number, near

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.utf8_length(batch["word"]).to_numpy()
            for length in np.unique(size).tolist():
                alike = batch.filter(pa.array(size == length))
                counts = letter_counts(letter_codes(alike["word"].to_pylist())[0])
                rows = np.arange(len(counts))
                home = np.full(len(rows), -1)
                for leaf, at in regions(length, counts, rows, 0, 0):
                    home[at] = leaf
                for there, gains, losses in ((length, 1, 1), (length + 1, 1, 0)):
                    for leaf, at in regions(there, counts, rows, gains, losses):
                        part, same = alike.take(pa.array(at)), lambda value: pa.array(np.full(len(at), value, np.int32))
                        own = pa.array((home[at] == leaf) & (there == length))
                        yield pa.RecordBatch.from_arrays([part["word"], part["n"], same(there), same(leaf), own], DEALT)

    return words.select("word", "n").mapInArrow(deal, "word string, n long, length int, region int, own boolean")


def follow(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form) with ``root``, the last form reached from each word.

    Forms grow RATIO-fold in frequency, so chains are short; each step doubles
    the distance looked ahead.
    """
    spark = forms.sparkSession
    paths = stored(spark, forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = paths.join(ahead, "root", "left")
        if not further.where("next IS NOT NULL").limit(1).count():
            return paths
        paths = stored(spark, further.select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """One row per word of ``words`` (word, n): its ``form``, ``root``, n_near and form_n.

    Two words are near if one letter is inserted, deleted or replaced between
    them.  ``n_near`` counts a word's near words.  Its form is the most
    frequent of them (of equal ones the first in code-point order), if that is
    at least ``ratio`` (2 or more) times as frequent as the word itself; the
    root is the last form reached from form to form, the word itself if it has
    none.  Repeated words are added up; rows without a word or a number are
    left out.  An empty table gives no rows.  Other columns are ignored.
    """
    spark = words.sparkSession
    known = words.where("word != '' AND n IS NOT NULL").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    known = stored(spark, known, "spelling-words")
    placed = dealt(known, upper_trees(known, known.count()))
    judged = placed.groupBy("length", "region").applyInArrow(neighbours, "word string, n long, n_near long, form string, form_n long")
    first = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("rank"), "form")))
    best = judged.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), first.alias("best"))
    found = F.col("best.rank") <= -ratio * F.col("n")
    judged = best.select("word", "n", "n_near", F.when(found, F.col("best.form")).alias("form"), F.when(found, -F.col("best.rank")).alias("form_n"))
    judged = stored(spark, judged, "spelling-forms")
    roots = follow(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
