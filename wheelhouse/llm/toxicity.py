"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other.  Each model sees which words a
text has and the probabilities of the earlier categories; in training, those
come from models that did not see the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelhouse.llm.word_ids import WordIds, steps
from wheelhouse.sources.tables import read_table

#: Labelled documents the chain is fitted on.
SAMPLE = 4_000
FOLDS = 4
#: A word must occur in so many sampled documents to count.
LEAST_DOCUMENTS = 5
#: ... and its share must differ between a category and the rest by so many standard errors.
LEAST_Z = 5.0
PENALTY = 1e-3
STEPS = 300
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def vocabulary(ids: WordIds, text: bytes | None) -> np.ndarray:
    """Sorted hashes of the distinct lower-case words of ``text``, punctuation aside."""
    found = set(WORD.findall((text or b"").lower()))
    return np.sort(np.fromiter(map(ids.__getitem__, found), np.uint64, len(found)))


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Features:
    """Documents by known words (``row`` has ``word``) and by earlier probabilities."""

    row: np.ndarray
    word: np.ndarray
    earlier: np.ndarray

    def some(self, keep: np.ndarray) -> Features:
        number = np.cumsum(keep) - 1
        held = keep[self.row]
        return Features(number[self.row[held]], self.word[held], self.earlier[keep])

    def with_earlier(self, p: np.ndarray) -> Features:
        return Features(self.row, self.word, np.column_stack([self.earlier, p]))


def linear(f: Features, weights: np.ndarray, words: int) -> np.ndarray:
    """Weighted sum of each document's features; the last weight is the constant."""
    n = len(f.earlier)
    return np.bincount(f.row, weights[f.word], n) + f.earlier @ weights[words:-1] + weights[-1]


def telling(f: Features, label: np.ndarray, words: int) -> np.ndarray:
    """Which words tell a category from the rest, beyond chance."""
    inside, n = label.sum(), len(label)
    have, both = np.bincount(f.word, minlength=words), np.bincount(f.word, label[f.row], words)
    share = have / n
    error = np.sqrt(share * (1 - share) * (1 / max(1, inside) + 1 / max(1, n - inside))) + 1e-12
    return np.abs(both / max(1, inside) - (have - both) / max(1, n - inside)) >= LEAST_Z * error


def regress(f: Features, label: np.ndarray, words: int) -> np.ndarray:
    """Weights of a penalised logistic regression, by gradient steps with momentum and per-weight scale."""
    used = telling(f, label, words)[f.word]
    f = Features(f.row[used], f.word[used], f.earlier)
    weights = np.zeros(words + f.earlier.shape[1] + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        miss = (squash(linear(f, weights, words)) - label) / len(label)
        slope = np.concatenate([np.bincount(f.word, miss[f.row], words), miss @ f.earlier, [miss.sum()]])
        slope[:-1] += PENALTY * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


@dataclass
class Chain:
    categories: list[str]
    words: np.ndarray
    weights: list[np.ndarray]
    thresholds: list[float]

    def features(self, texts: list[np.ndarray]) -> Features:
        row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        every = np.concatenate([np.empty(0, np.uint64), *texts])
        place = np.minimum(np.searchsorted(self.words, every), max(0, len(self.words) - 1))
        known = self.words[place] == every if len(self.words) else np.zeros(len(every), bool)
        return Features(row[known], place[known], np.empty((len(texts), 0)))

    def probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """One column per category, in chain order."""
        f = self.features(texts)
        for weights in self.weights:
            f = f.with_earlier(squash(linear(f, weights, len(self.words))))
        return f.earlier


def best_threshold(p: np.ndarray, label: np.ndarray) -> float:
    """The probability from which calling a text positive gives the best F1 score."""
    order = np.argsort(-p, kind="stable")
    right = np.cumsum(label[order])
    score = 2 * right / (np.arange(1, len(p) + 1) + max(1, label.sum()))
    best = int(score.argmax())
    return float((p[order][best] + p[order][min(best + 1, len(p) - 1)]) / 2)


def fit(texts: list[np.ndarray], labels: np.ndarray, categories: list[str]) -> Chain:
    """Chain over the columns of ``labels`` (0 or 1), from the words of each text."""
    seen, count = np.unique(np.concatenate([np.empty(0, np.uint64), *texts]), return_counts=True)
    chain = Chain(categories, seen[count >= LEAST_DOCUMENTS], [], [])
    f, words, fold = chain.features(texts), int((count >= LEAST_DOCUMENTS).sum()), np.arange(len(texts)) % FOLDS
    for label in labels.T:
        unseen = np.zeros(len(texts))
        for k in range(FOLDS):
            away = fold == k
            if away.any() and not away.all():
                unseen[away] = squash(linear(f.some(away), regress(f.some(~away), label[~away], words), words))
        chain.weights.append(regress(f, label, words))
        chain.thresholds.append(best_threshold(unseen, label))
        f = f.with_earlier(unseen)
    return chain


def learn(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = SAMPLE) -> Chain | None:
    """Chain from about ``sample`` labelled documents, drawn by the hash of their id; None without any."""
    known = labels.where(F.forall(F.array(*categories), lambda c: c.isNotNull())).select("doc_id", *categories)
    total = known.count()
    if not total:
        return None
    share = int(min(1.0, sample / total) * (1 << 30))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(drawn), "doc_id")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds()
        for part in steps(batches):
            found = [vocabulary(ids, t).tobytes() for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["labels"], pa.array(found, pa.binary())], ["doc_id", "labels", "words"])

    rows = texts.select("text", F.col("doc_id").cast("long").alias("doc_id"), F.array(*[F.col(c).cast("double") for c in categories]).alias("labels"))
    found = sorted(tuple(r) for r in rows.mapInArrow(words, "doc_id long, labels array<double>, words binary").collect())
    if not found:
        return None
    return fit([np.frombuffer(bytes(r[2]), np.uint64) for r in found], np.array([r[1] for r in found]), categories)


def classify(docs: DataFrame, chain: Chain | None) -> DataFrame:
    """doc_id, ``probabilities`` and ``verdicts`` (one per category, in chain order) of every document.

    Null and empty texts have no words and are judged by what is usual.
    Without a chain both arrays are empty.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain, ids = shared.value, WordIds()
        for part in steps(batches):
            texts = [vocabulary(ids, t) for t in part["text"].to_pylist()]
            p = chain.probabilities(texts) if chain else np.empty((len(texts), 0))
            verdict = p > np.array(chain.thresholds) if chain else p.astype(bool)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(list(p), pa.list_(pa.float64())), pa.array(list(verdict), pa.list_(pa.bool_()))],
                ["doc_id", "probabilities", "verdicts"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(judge, "doc_id long, probabilities array<double>, verdicts array<boolean>")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every stored document, whether it is toxic and how likely; quality comes first in the chain."""
    docs = read_table(spark, folder, "documents")
    chain = learn(docs, read_table(spark, folder, "labels"), ["quality", "toxic"])
    found = classify(docs, chain)
    return found.select(
        "doc_id", F.coalesce(F.get("verdicts", F.lit(1)), F.lit(False)).alias("toxic"),
        F.coalesce(F.get("probabilities", F.lit(1)), F.lit(0.0)).alias("p_toxic"),
    )
