"""Pack documents into as few fixed-length training sequences as possible.

Hierarchical residual packing: each task tokenizes its share and packs it best-fit,
longest piece first. Nearly full sequences are final. The underfull ones become items
of the next round, merged over fewer and fewer tasks until merging no longer helps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import texts_of
from vitrine.llm.tokens import WordEncoder
from vitrine.session import Stash

END_OF_TEXT = 1
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECE}, sequence_id long, offset long, fill long"
ITEMS_PER_TASK = 50_000
TEXTS_AT_ONCE = 100


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and offset of each item. Ties go to the earlier item and bin."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: dict[int, list[int]] = {}  # free room -> bins with exactly that room
    rooms, n_bins = 0, 0  # bit r of rooms: some bin has r free
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, n_bins
            n_bins += 1
        bins[i], offsets[i] = b, capacity - room
        if left := room - need:
            by_room.setdefault(left, []).append(b)
            rooms |= 1 << left
    return bins, offsets


def _number(level: int, bins: np.ndarray) -> np.ndarray:
    """Sequence ids that no other task or round gives out."""
    return (level << 56) + (TaskContext.get().partitionId() << 32) + bins


def _batches(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in PLACED.split(", ")]
    for lo in range(0, len(columns[0]), 50_000):
        part = [pa.array(c[lo:lo + 50_000], pa.int32() if n == "piece" else pa.int64()) for n, c in zip(names, columns)]
        yield pa.RecordBatch.from_arrays(part, names)


def _pieces(batches: Iterator[pa.RecordBatch], encoder: WordEncoder, capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    end = np.array([END_OF_TEXT], "<u4").tobytes()
    for part in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
        texts = [encoder.chunks(t) for t in part["text"].to_pylist()]
        for doc_id, found in zip(part["doc_id"].to_pylist(), encoder.encode_texts(texts)):
            ids = b"".join([*found, end])
            for k, lo in enumerate(range(0, len(ids), 4 * capacity)):
                piece = ids[lo:lo + 4 * capacity]
                yield doc_id, k, lo // 4, len(piece) // 4, zlib.crc32(piece)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, nearly_full: float = 0.995) -> DataFrame:
    """Place every document's token ids, each closed by id 1, in sequences of at most `capacity` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset and
    fill (tokens in the sequence). Only documents longer than `capacity` are cut. A null
    or empty text is a piece of one token; repeated rows are packed as often as they
    occur; no rows give no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    stash, full = Stash(spark), int(nearly_full * capacity)
    encoder = spark.sparkContext.broadcast(WordEncoder(tokenizer_path))

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.array(list(_pieces(batches, encoder.value, capacity)), np.int64).reshape(-1, 5)
        bins, offsets = best_fit(found[:, 3], capacity)
        fill = np.bincount(bins, found[:, 3]).astype(np.int64)[bins] if len(bins) else bins
        yield from _batches([*found.T, _number(0, bins), offsets, fill])

    def merge(level: int):
        def merge_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = [np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in b.columns]) for b in batches if b.num_rows]
            if not rows:
                return
            rows = np.concatenate(rows)
            _, first, item = np.unique(rows[:, 5], return_index=True, return_inverse=True)
            lengths = rows[first, 7]
            bins, offsets = best_fit(lengths, capacity)
            fill = np.bincount(bins, lengths).astype(np.int64)[bins]
            yield from _batches([*rows[:, :5].T, _number(level, bins)[item], rows[:, 6] + offsets[item], fill[item]])
        return merge_bins

    placed = stash.put("packed-0", texts_of(docs).mapInArrow(pack_texts, PLACED))
    done, level, tasks, before = [], 0, None, float("inf")
    while True:
        underfull = placed.filter(F.col("fill") < full)
        n = underfull.filter("offset = 0").count()  # one piece of each sequence lies at offset 0
        if n < 2 or tasks == 1 or n > 0.98 * before:  # nothing left that merging could fill
            return _union([*done, placed])
        done.append(placed.filter(F.col("fill") >= full))
        level, tasks, before = level + 1, -(-n // ITEMS_PER_TASK), n
        placed = stash.put(f"packed-{level}", underfull.repartition(tasks, "sequence_id").mapInArrow(merge(level), PLACED))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
