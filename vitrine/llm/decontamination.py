"""Find benchmark items inside documents, however long the document.

A short item is a tiny part of a long document, so whole-document MinHash would miss it.
Items are partitioned by size, and for each size class every document is searched in
windows of matching length, where the item is a large part. A window and an item that
agree in any of their MinHashes are a candidate. The smallest items are looked up by
their shingles instead, which misses none. The exact share of the item's shingles
in the whole document then decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shingles import SIZE, shingles, word_hashes
from vitrine.llm.texts import texts_of

HASHES = 40  # an item with 80 % of its shingles in a window is missed with a chance below 0.1 %
FEW = 8  # shingles of an item that is looked up directly
TEXTS_AT_ONCE = 500
FACTORS = np.random.default_rng(11).integers(1, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class ItemIndex:
    """MinHashes of benchmark items by size class, and their sorted shingles; of small items, shingles to look up."""

    def __init__(self, ids: list[int], texts: list[bytes | None], least_share: float, least_words: int):
        found, begins = shingles(texts, split_punctuation=True)
        words = np.diff(word_hashes(texts, split_punctuation=True)[1])
        self.ids = ids  # items go by their place in it, as an id may name several texts
        self.items = {k: np.unique(found[begins[k]:begins[k + 1]]) for k in range(len(ids)) if words[k] >= least_words}
        self.classes: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        by_width: dict[int, list[int]] = {}
        direct: list[tuple[int, int]] = []
        for i, own in self.items.items():
            if len(own) <= FEW:  # a match lacks at most `spare` shingles, so it has one of any `spare` + 1
                spare = sum(n >= least_share * len(own) for n in range(1, len(own)))
                direct += [(h, i) for h in own[:spare + 1].tolist()]
            else:
                by_width.setdefault(1 << int(len(own) - 1).bit_length(), []).append(i)
        direct.sort()
        self.keys, self.owners = np.array([h for h, _ in direct], np.uint64), np.array([i for _, i in direct], np.int64)
        for width, members in by_width.items():
            self.classes[width] = []
            for factor in FACTORS:
                least = np.array([(self.items[i] * factor).min() for i in members], np.uint64)
                order = np.argsort(least, kind="stable")
                self.classes[width].append((least[order], np.array(members, np.int64)[order]))

    def candidates(self, found: np.ndarray, begins: np.ndarray) -> set[tuple[int, int]]:
        """Pairs (text, item) that share a MinHash in some window or a looked-up shingle; texts are slices of `found`."""
        pairs: set[tuple[int, int]] = set()
        if not len(found):
            return pairs
        places = np.flatnonzero(np.isin(found, self.keys))
        first, last = (np.searchsorted(self.keys, found[places], side=side).tolist() for side in ("left", "right"))
        for doc, lo, hi in set(zip((np.searchsorted(begins, places, side="right") - 1).tolist(), first, last)):
            pairs.update((doc, i) for i in self.owners[lo:hi].tolist())
        for k, factor in enumerate(FACTORS):
            hashed = found * factor
            for width, tables in self.classes.items():
                starts = np.arange(0, len(found), width)
                block = np.minimum.reduceat(hashed, starts)
                window = np.minimum(block, np.concatenate([block[1:], block[-1:]]))  # twice the width, so items never straddle
                values, members = tables[k]
                lo = np.searchsorted(values, window)
                hit = np.flatnonzero(values[np.minimum(lo, len(values) - 1)] == window)
                for w, at in zip(hit.tolist(), lo[hit].tolist()):
                    first = np.searchsorted(begins, starts[w], side="right") - 1
                    last = np.searchsorted(begins, min(starts[w] + 2 * width, len(found)), side="left")
                    while at < len(values) and values[at] == window[w]:
                        pairs.update((doc, int(members[at])) for doc in range(int(first), int(last)))
                        at += 1
        return pairs


def find_items(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.8, items_at_once: int = 20_000, least_words: int = SIZE) -> DataFrame:
    """Documents that contain benchmark items: doc_id, item_id, n_shared, n_item (shingles), containment.

    Words are compared without case and ASCII punctuation. Every item of `least_words` words or
    more is searched in every document; shorter ones stand in ordinary texts too and are left out
    (`items_left_out` lists them), as are null and empty texts. If an item_id names several texts, or
    a doc_id, each is searched, and a pair appears once, with its highest share. Items go out
    in blocks of about `items_at_once`, so what a task receives stays bounded.
    """
    texts = texts_of(docs).withColumn("text", F.lower("text").cast("binary"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").cast("binary").alias("text")).dropna()
    blocks = max(1, -(-items.count() // items_at_once))
    found = None
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).collect()
        part = _search(texts, ItemIndex([r["item_id"] for r in rows], [bytes(r["text"]) for r in rows], least_share, least_words), least_share)
        found = part if found is None else found.union(part)
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("containment", "n_shared", "n_item")).alias("m"))
    return best.select("doc_id", "item_id", "m.n_shared", "m.n_item", "m.containment")


def items_left_out(benchmark: DataFrame, least_words: int = SIZE) -> DataFrame:
    """Items that `find_items` does not search, as they have fewer than `least_words` words: item_id, text."""
    words = F.size(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"[^\s!-/:-@\[-`{-~]+"), F.lit(0)))
    return benchmark.filter(words < least_words).select("item_id", "text")


def _search(texts: DataFrame, index: ItemIndex, least_share: float) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for part in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
            found, begins = shingles(part["text"].to_pylist(), split_punctuation=True)
            ids, rows, own = part["doc_id"].to_pylist(), [], (-1, None)
            for doc, item in sorted(index.candidates(found, begins)):
                if own[0] != doc:
                    own = (doc, np.unique(found[begins[doc]:begins[doc + 1]]))
                wanted = index.items[item]
                n = int(np.isin(wanted, own[1], assume_unique=True).sum())
                if n >= least_share * len(wanted):
                    rows.append((ids[doc], index.ids[item], n, len(wanted), n / len(wanted)))
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.float64())],
                                             ["doc_id", "item_id", "n_shared", "n_item", "containment"])

    return texts.mapInArrow(search, "doc_id long, item_id long, n_shared long, n_item long, containment double")
