"""Token counts of a byte-level BPE vocabulary.

Most pieces that the pre-tokenizer cuts are vocabulary entries.  Which entries
encode alone as one token is proven once, before any text is read; in a text
those pieces count one each, and only the others are merged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wheelhouse.llm.word_ids import steps
from wheelhouse.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 512
#: The pre-tokenizer's split pattern.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Scripts whose letters and digits every Unicode version of the last years
#: classes alike.  Texts with other characters go to the tokenizer whole.
UNSETTLED = regex.compile(r"[^\x00-՗ -⁯ぁ-ゖァ-ヺ一-龥가-힣]")
#: Merged pieces remembered per Python worker before the memory is emptied.
MEMORY = 400_000


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's content; ``path`` defaults to VOCABULARY in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def whole_tokens(model: str) -> list[str]:
    """Vocabulary strings that encode alone as exactly one token."""
    tokenizer = Tokenizer.from_str(model)
    ids = range(tokenizer.get_vocab_size(with_added_tokens=False))
    texts = tokenizer.decode_batch([[i] for i in ids])
    found = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [text for i, text, e in zip(ids, texts, found) if text and e.ids == [i]]


class TokenCounter(dict):
    """Number of tokens of each piece."""

    def __init__(self, model: str, singles: list[str]):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(model)
        self.singles = dict.fromkeys(singles, 1)
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.update(self.singles)

    def __missing__(self, piece: str) -> int:
        if len(self) >= len(self.singles) + MEMORY:
            self.clear()
            self.update(self.singles)
        n = self[piece] = self.encoded(piece)
        return n

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if UNSETTLED.search(text) or any(m in text for m in self.marks):
            return self.encoded(text)
        return sum(map(self.__getitem__, PIECES.findall(text)))


def count_tokens(docs: DataFrame, model: str, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and ``over_limit`` of every document.

    Null and empty texts have no tokens.  Special-token strings inside a text
    count as the tokenizer treats them by default: as one token.  Other
    columns are ignored.  ``model`` is a tokenizer file's content.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, whole_tokens(model)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*shared.value)
        for part in steps(batches):
            n = pa.array([counter.count(t) for t in part["text"].to_pylist()], pa.int64())
            size = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], size, n, pc.greater(n, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every stored document."""
    return count_tokens(read_table(spark, folder, "documents"), read_vocabulary())
