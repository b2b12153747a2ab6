"""Find all documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The join is exact. Copies collapse into one class first. Two similar sets share one of
their first shingles under any common order (prefix filter); ordering frequent shingles
last keeps shared boilerplate out of those prefixes. Classes meet in tiles of one prefix
shingle and one size band. Hashed bitmaps bound the overlap from above by bit counts: first
short ones of fixed size, then ones that match the sets' sizes. Only pairs that pass are
settled by intersecting their sorted shingle arrays.

No tile is expanded into all its pairs: every member is first compared with a few others
of its tiles, and after that only members of different components meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.shingles import mix, shingles
from vitrine.llm.texts import texts_of
from vitrine.session import Stash

BUCKET_BITS, BLOCKS = 18, 16  # shingle frequencies are kept for 2^18 hash buckets, whatever the corpus
FILTER_BITS = 1 << 24  # bits of the filter that picks the documents to compare
BITMAP_WORDS = 8  # 512-bit signatures
TEXTS_AT_ONCE = 100
BITS = [f"b{i}" for i in range(BITMAP_WORDS)]


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Each document's id and its sorted distinct shingles."""
    for part in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
        found, begins = shingles(part["text"].to_pylist())
        for i, doc_id in enumerate(part["doc_id"].to_pylist()):
            yield doc_id, np.unique(found[begins[i]:begins[i + 1]])


def _class(own: np.ndarray) -> tuple[int, int]:
    """Two 64-bit sums that identify a set of shingles."""
    return int(own.sum(dtype=np.uint64).view(np.int64)), int(mix(own + np.uint64(1)).sum(dtype=np.uint64).view(np.int64))


def _bitmap(own: np.ndarray, size: int) -> np.ndarray:
    """Bytes of a bitmap of `size` bits (a power of two) that marks the low bits of every shingle."""
    bits = np.zeros(size, np.uint8)
    bits[(own & np.uint64(size - 1)).astype(np.int64)] = 1
    return np.packbits(bits)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, class and bitmaps of every document; then how often each bucket of shingles occurs in this share."""
    rows, seen, buckets = [], set(), np.zeros(1 << BUCKET_BITS, np.int64)

    def out(rows: list, blocks: list) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [[]] * 6
        short = np.array(columns[5], np.int64).reshape(-1, BITMAP_WORDS).T.tolist()
        pad, none = [None] * len(blocks), [None] * len(rows)
        return pa.RecordBatch.from_arrays([
            *(pa.array([*c, *pad], pa.int64()) for c in columns[:4]), pa.array([*columns[4], *pad], pa.binary()), *(pa.array([*c, *pad], pa.int64()) for c in short),
            pa.array([*none, *range(len(blocks))], pa.int32()), pa.array([*none, *blocks], pa.binary())],
            ["doc_id", "n_shingles", "low", "high", "bitmap", *BITS, "block", "counts"])

    for doc_id, own in _sets(batches):
        low, high = _class(own)
        fitted = _bitmap(own, max(64 * BITMAP_WORDS, 2 << len(own).bit_length()))
        rows.append((doc_id, len(own), low, high, fitted.tobytes(), _bitmap(own, 64 * BITMAP_WORDS).view(np.int64)))
        if low not in seen:  # copies say nothing new about frequency
            seen.add(low)
            np.add.at(buckets, (own >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), 1)
        if len(rows) == 5_000:
            yield out(rows, [])
            rows = []
        if len(seen) > 1_000_000:
            seen.clear()
    yield out(rows, [x.tobytes() for x in np.split(buckets, BLOCKS)])


def _frequency_ranks(described: DataFrame) -> np.ndarray:
    """0 for buckets of ordinary load, more for those that hold frequent shingles. Fixed size."""
    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(c.as_py(), np.int64) for b in parts for c in b.column(1))
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["block", "counts"])

    blocks = described.filter("block is not null").select("block", "counts").groupBy("block").applyInArrow(add, "block int, counts binary")
    load = np.zeros((BLOCKS, (1 << BUCKET_BITS) // BLOCKS))
    for r in blocks.collect():
        load[r["block"]] = np.frombuffer(r["counts"], np.int64)
    excess = load.ravel() - load.mean() - 8 * np.sqrt(load.mean()) - 8
    return np.where(excess > 0, 1 + np.log2(np.maximum(excess, 1)).astype(int) // 2, 0).clip(0, 31).astype(np.uint64)


def _prefixes(ranks: np.ndarray):
    """The first shingles of every class under the common order, enough that similar sets share one."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, keys, owners, held = set(), [], [], 0

        def out() -> pa.RecordBatch:
            lengths = [len(k) for k in keys]
            cls, n = (np.repeat(np.array([o[i] for o in owners], np.int64), lengths) for i in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *keys])), pa.array(cls), pa.array(n.astype(np.int32))], ["key", "cls", "n"])

        for _, own in _sets(batches):
            low = _class(own)[0]
            if not len(own) or low in seen:
                continue
            seen.add(low)
            order = np.sort((ranks[(own >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)] << np.uint64(58)) | (mix(own) >> np.uint64(6)))
            keys.append(order[:len(own) - -(-8 * len(own) // 10) + 1].view(np.int64))
            owners.append((low, len(own)))
            held += len(keys[-1])
            if held > 100_000:
                yield out()
                keys, owners, held = [], [], 0
            if len(seen) > 1_000_000:
                seen.clear()
        yield out()
    return emit


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of shared tiles with a leader to compare with; rows come sorted by key and size.

    The leader of a size band is the member with the smallest hash; a band's leader is
    compared with that of the band below. A very large tile passes in several parts.
    """
    def link(rows: np.ndarray) -> pa.RecordBatch:
        rows = rows[np.concatenate([[True], (np.diff(rows[:, :2], axis=0) != 0).any(1)])] if len(rows) else rows
        if len(rows):
            _, tile, size = np.unique(rows[:, 0], return_inverse=True, return_counts=True)
            rows = rows[size[tile] > 1]
        if not len(rows):
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 4, ["key", "cls", "n", "leader"])
        band = np.floor(np.log(rows[:, 2]) / np.log(1.25)).astype(np.int64)
        new = np.concatenate([[True], (np.diff(rows[:, 0]) != 0) | (np.diff(band) != 0)])
        group, starts = np.cumsum(new) - 1, np.flatnonzero(new)
        priority = mix(rows[:, 1].view(np.uint64))
        order = np.lexsort((priority, group))
        leader = order[starts]  # groups are contiguous, so each one's best stands at its start
        led = rows[leader[group], 1]
        below = np.concatenate([[False], (rows[starts[1:], 0] == rows[starts[:-1], 0]) & (band[starts[1:]] == band[starts[:-1]] + 1)])
        led[leader[below]] = rows[leader[np.flatnonzero(below) - 1], 1]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (*rows.T, led)], ["key", "cls", "n", "leader"])

    kept = np.empty((0, 3), np.int64)
    for b in batches:
        kept = np.concatenate([kept, np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in b.columns])])
        if len(kept) < 100_000:
            continue
        cut = int(np.searchsorted(kept[:, 0], kept[-1, 0])) or (len(kept) if len(kept) > 2_000_000 else 0)
        if cut:
            yield link(np.ascontiguousarray(kept[:cut]))
            kept = kept[cut:]
    yield link(np.ascontiguousarray(kept))


def _may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose overlap may suffice. Every marked bit that the other set lacks is a shingle it lacks."""
    for b in batches:
        keep = []
        for n, m, x, y in zip(b["n_a"].to_pylist(), b["n_b"].to_pylist(), b["bitmap_a"], b["bitmap_b"]):
            x, y = (np.frombuffer(v.as_buffer(), np.uint8) for v in (x, y))
            while len(x) > len(y):
                x = x[:len(x) // 2] | x[len(x) // 2:]
            while len(y) > len(x):
                y = y[:len(y) // 2] | y[len(y) // 2:]
            shared = min(n - int(np.bitwise_count(x & ~y).sum()), m - int(np.bitwise_count(y & ~x).sum()))
            keep.append(9 * shared >= 4 * (n + m))
        yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _arrays(wanted: np.ndarray):
    """Shingle arrays of the documents that the filter lets through."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def marked() -> Iterator[pa.RecordBatch]:
            for b in batches:
                place = b["place"].to_numpy()
                yield b.filter(pa.array((wanted[place >> 3] >> (place & 7)) & 1 == 1))

        ids, owned = [], []
        for doc_id, own in _sets(marked()):
            ids.append(doc_id)
            owned.append(own.tobytes())
            if len(ids) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(owned, pa.binary())], ["node", "own"])
                ids, owned = [], []
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(owned, pa.binary())], ["node", "own"])
    return emit


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs with 100 * intersection >= 80 * union, by intersecting sorted arrays."""
    for b in batches:
        keep = []
        for x, y in zip(b["own_a"], b["own_b"]):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            small, large = (x, y) if len(x) <= len(y) else (y, x)
            at = np.searchsorted(large, small)
            shared = int((large[np.minimum(at, len(large) - 1)] == small).sum())
            keep.append(9 * shared >= 4 * (len(x) + len(y)))
        yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _marks(nodes: DataFrame) -> np.ndarray:
    """Bit filter over document ids, of fixed size."""
    place = _place(F.col("node"))
    rows = nodes.groupBy(F.bitmap_bucket_number(place).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    out = np.zeros(FILTER_BITS // 8 + 4096, np.uint8)
    for r in rows:
        out[(r["k"] - 1) * 4096:r["k"] * 4096] = np.frombuffer(r["bits"], np.uint8)
    return out


def _place(doc_id):
    # bucket k of the bitmap functions covers the values 32768 * (k - 1) + 1 ... 32768 * k
    return F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BITS)) + 1


def _with_both(pairs: DataFrame, side: DataFrame) -> DataFrame:
    """Add the columns of `side` (by node) to both members of each pair, as x_a and x_b."""
    for k in ("a", "b"):
        pairs = pairs.join(side.withColumnsRenamed({c: k if c == "node" else f"{c}_{k}" for c in side.columns}), k)
    return pairs


def _bound(a: str, b: str) -> Column:
    """Whether sizes and short bitmaps allow a link between the documents of columns named by the two patterns."""
    missing = lambda x, y: sum((F.bit_count(F.col(x.format(c)).bitwiseAND(F.bitwise_not(y.format(c)))) for c in BITS), F.lit(0))
    n, m = F.col(a.format("n")), F.col(b.format("n"))
    return (10 * n >= 8 * m) & (10 * m >= 8 * n) & (9 * (n - missing(a, b)) >= 4 * (n + m)) & (9 * (m - missing(b, a)) >= 4 * (n + m))


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Texts split at ASCII white space; A-Z count as a-z. Fewer than five words are one
    shingle; a null or blank text has none and links with nothing. Repeated rows are
    copies of each other. Other columns are ignored.
    """
    stash = Stash(docs.sparkSession)
    texts = texts_of(docs).withColumn("text", F.col("text").cast("binary"))
    described = stash.put("sets", texts.mapInArrow(_describe, f"doc_id long, n_shingles long, low long, high long, bitmap binary, {', '.join(f'{b} long' for b in BITS)}, block int, counts binary"))
    sets = described.filter("block is null").select("doc_id", "n_shingles", "low", "high")
    classes = stash.put("classes", sets.filter("n_shingles > 0").groupBy("low", "high", "n_shingles").agg(F.min("doc_id").alias("node")))

    keys = texts.mapInArrow(_prefixes(_frequency_ranks(described)), "key long, cls long, n int")
    tiles = keys.repartition("key").sortWithinPartitions("key", "n", "cls").mapInArrow(_tiles, "key long, cls long, n long, leader long")
    tiles = stash.put("tiles", tiles)
    node = classes.select(F.col("low").alias("cls"), "node", F.col("n_shingles").alias("n"))
    members = stash.put("members", tiles.join(node, ["cls", "n"]).select("key", "node", "n", "leader")
                        .join(node.select(F.col("cls").alias("leader"), F.col("node").alias("led_by")), "leader").select("key", "node", "n", "led_by"))
    stash.drop("tiles")

    short = described.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), *BITS)
    fitted = described.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "bitmap")

    def verified(name: str, pairs: DataFrame) -> DataFrame:
        pairs = stash.put(f"{name}-pairs", _with_both(pairs, fitted).select("a", "b", "n_a", "n_b", "bitmap_a", "bitmap_b").mapInArrow(_may_link, "a long, b long"))
        wanted = _marks(pairs.select(F.col("a").alias("node")).union(pairs.select("b")))
        arrays = stash.put(f"{name}-arrays", texts.select("doc_id", "text", (_place(F.col("doc_id")) - 1).alias("place")).mapInArrow(_arrays(wanted), "node long, own binary"))
        found = stash.put(name, _with_both(pairs, arrays).select("a", "b", "own_a", "own_b").mapInArrow(_similar, "a long, b long"))
        stash.drop(f"{name}-pairs", f"{name}-arrays")
        return found

    # Each member against the leader it shares most tiles with.
    votes = members.filter("node != led_by").groupBy(F.col("node").alias("a"), F.col("led_by").alias("b")).agg(F.count("*").alias("k"))
    best = votes.groupBy("a").agg(F.max(F.struct("k", "b")).alias("best")).select("a", "best.b")
    led = _with_both(best, short).filter(_bound("{}_a", "{}_b")).select("a", "b")
    links = verified("led", led)

    # Then members of one tile that are still apart: first with a random one of their tile, which
    # connects most of a large group, and at last all pairs that sizes and bit counts allow.
    for step in ("pivots", "apart"):
        placed = members.join(connected_components(links), "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
        open_tiles = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y").select("key")
        rest = stash.put(step, placed.join(open_tiles, "key").join(short, "node"))
        if step == "pivots":
            row = F.struct(*rest.columns)
            others = rest.groupBy("key").agg(F.min_by(row, F.xxhash64("key", "node")).alias("r")).select("r.*")
            apart = F.col("a.component") != F.col("b.component")
        else:
            others, apart = rest, F.col("a.component") < F.col("b.component")
        pairs = (rest.alias("a").join(others.alias("b"), (F.col("a.key") == F.col("b.key")) & apart & _bound("a.{}", "b.{}"))
                 .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())
        links = links.union(verified(f"{step}-links", pairs))
        stash.drop(step)
    found = connected_components(links)

    placed = classes.join(found, "node", "left").select("low", "high", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    return (sets.join(placed, ["low", "high", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
