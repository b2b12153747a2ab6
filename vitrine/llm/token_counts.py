"""Token counts at every prefix of a text, by dynamic programming over its words.

tokens(prefix up to word i) = tokens(prefix up to word i-1) + tokens(word i), which
is exact because no token crosses white space. With the table stored, total length,
truncation points and budget questions need no further encoding; a prefix that ends
inside a word adds that word's part alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import texts_of
from vitrine.llm.tokens import WordEncoder


TEXTS_AT_ONCE = 100


class PrefixCounts:
    """`ends[i]`: characters up to the end of chunk i; `counts[i]`: tokens up to there."""

    def __init__(self, ends: np.ndarray, counts: np.ndarray):
        self.ends, self.counts = ends, counts

    @classmethod
    def of(cls, texts: list[str | None], encoder: WordEncoder) -> list[PrefixCounts]:
        """The table of each text."""
        chunks = [encoder.chunks(t) for t in texts]
        sizes = lambda parts: np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        return [cls(np.cumsum(sizes(c) + 1) - 1, np.cumsum(sizes(ids) // 4)) for c, ids in zip(chunks, encoder.encode_texts(chunks))]

    def total(self) -> int:
        return int(self.counts[-1]) if len(self.counts) else 0

    def longest_prefix(self, budget: int) -> int:
        """Characters of the longest prefix of whole words with at most `budget` tokens."""
        i = int(np.searchsorted(self.counts, budget, side="right"))
        return int(self.ends[i - 1]) if i else 0

    def at(self, n_chars: int, text: str, encoder: WordEncoder) -> int:
        """Tokens of text[:n_chars]; only a last, cut word is encoded."""
        i = int(np.searchsorted(self.ends, n_chars, side="right"))
        before, start = (int(self.counts[i - 1]), int(self.ends[i - 1]) + 1) if i else (0, 0)
        rest = text[start:n_chars]
        return before + (len(encoder.encode([rest])[0]) // 4 if rest else 0)


def prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per document: doc_id, ends array<int>, counts array<int>. A null or empty text has empty arrays."""
    shared = docs.sparkSession.sparkContext.broadcast(WordEncoder(tokenizer_path))

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for b in batches:
            for part in (b.slice(i, TEXTS_AT_ONCE) for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
                rows = PrefixCounts.of(part["text"].to_pylist(), encoder)
                as_lists = [pa.array([getattr(r, k).astype(np.int32) for r in rows], pa.list_(pa.int32())) for k in ("ends", "counts")]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *as_lists], ["doc_id", "ends", "counts"])

    return texts_of(docs).mapInArrow(
        tables, "doc_id long, ends array<int>, counts array<int>")


def token_budget(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Answer the budget question for every document from its prefix table.

    Returns doc_id, n_bytes (UTF-8), n_tokens, over_limit and fit_chars, the length of
    the longest prefix of whole words within `limit` tokens. Null texts count as empty;
    repeated rows give repeated results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordEncoder(tokenizer_path))

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for b in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
            found = PrefixCounts.of(b["text"].to_pylist(), encoder)
            total, fit = [t.total() for t in found], [t.longest_prefix(limit) for t in found]
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["n_bytes"], pa.array(total, pa.int64()), pa.array([n > limit for n in total], pa.bool_()), pa.array(fit, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars"])

    rows = texts_of(docs).withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return rows.mapInArrow(answers, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long")
