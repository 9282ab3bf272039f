"""Language identification with string kernels.

Two texts are alike by the character sequences of one to three letters that
both contain, however often (a blended-spectrum presence kernel, normalised).
A ridge regression per language on Nystroem features of that kernel tells its
texts from all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelhouse.llm.word_ids import steps
from wheelhouse.sources.tables import read_table

SIZES = (1, 2, 3)
BITS = 15
#: Labelled texts the model is fitted on, and how many of them are landmarks.
SAMPLE = 1_200
LANDMARKS = 240
RIDGE = 0.1
UNKNOWN = "und"
#: Documents scored in one matrix product.
BATCH = 64


def presence(text: str) -> np.ndarray:
    """Which hashed character sequences occur in ``text``, case aside."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    found, mixed = np.zeros(1 << BITS, bool), np.zeros(len(codes), np.uint32)
    for size in range(1, max(SIZES) + 1):
        mixed = (mixed[: len(codes) - size + 1] + codes[size - 1 :]) * np.uint32(0x9E3779B1)
        if size in SIZES:
            found[mixed >> np.uint32(32 - BITS)] = True
        if not len(mixed):
            break
        mixed = mixed[:-1]
    return found


@dataclass
class Model:
    languages: list[str]
    #: Per hashed sequence and language; landmarks, their kernel and the regressions in one.
    weights: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """One score per text and language, from a batch of presence rows."""
        size = np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
        return rows @ self.weights / size


def fit(rows: np.ndarray, labels: list[str]) -> Model:
    """Model from presence rows (0 or 1) and their languages."""
    languages = sorted(set(labels))
    target = np.where(np.array(labels)[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    unit = rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
    landmarks = unit[np.linspace(0, len(unit) - 1, min(LANDMARKS, len(unit))).astype(int)]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    used = values > 1e-6 * values.max()
    whiten = vectors[:, used] / np.sqrt(values[used])
    features = (unit @ landmarks.T) @ whiten
    ridge = RIDGE * np.eye(features.shape[1])
    solved = np.linalg.solve(features.T @ features + ridge, features.T @ target)
    return Model(languages, (landmarks.T @ (whiten @ solved)).astype(np.float32))


def learn(docs: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Model from about ``sample`` rows of ``docs`` (doc_id, text, lang), as many of each language.

    Rows are drawn by the hash of their id; only presence bits reach the
    driver, so long texts cost no more than short ones.  None without labelled text.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    counts = dict(known.groupBy("lang").count().collect())
    if not counts:
        return None
    each = max(1, sample // len(counts))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, each / n))])
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches):
            packed = [np.packbits(presence(t)).tobytes() for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["lang"], pa.array(packed, pa.binary())], ["doc_id", "lang", "bits"])

    rows = sorted(tuple(r) for r in drawn.withColumn("doc_id", F.xxhash64("doc_id")).mapInArrow(bits, "doc_id long, lang string, bits binary").collect())
    if not rows:
        return None
    packed = np.frombuffer(b"".join(bytes(r[2]) for r in rows), np.uint8).reshape(len(rows), -1)
    return fit(np.unpackbits(packed, axis=1).astype(np.float32), [r[1] for r in rows])


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every document, from its text alone.

    Null texts, texts without a letter, and all texts if there is no model are
    UNKNOWN with score 0.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rows = shared.value, np.zeros((BATCH, 1 << BITS), np.float32)
        for part in steps(batches):
            texts = part["text"].to_pylist()
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            lettered = [i for i, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
            for start in range(0, len(lettered), BATCH):
                some = lettered[start : start + BATCH]
                for row, i in enumerate(some):
                    rows[row] = presence(texts[i])
                found = model.scores(rows[: len(some)])
                for i, best, top in zip(some, found.argmax(axis=1).tolist(), found.max(axis=1).tolist()):
                    names[i], scores[i] = model.languages[best], min(1.0, max(0.0, (top + 1) / 2))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """A quarter of all documents, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every stored document; the model never sees the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs, learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
