"""Cluster vectors of 64 components around centroids, in exact integer arithmetic on bit planes.

Each component becomes an integer. Bit b of all 64 components of a vector is packed into one
unsigned 64-bit number, its plane b. Two vectors' dot product is then the sum over all pairs of
planes of the number of bits they share, weighted by both planes' worth; a component's sum over a
cluster is the number of its bits in each plane, weighted alike. Nothing is rounded, so results
do not depend on how Spark deals the vectors out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import Stash

COMPONENTS = 64
SCALE = 1024
PLANES = 28  # two's complement; the highest plane counts negative
LIMIT = 1 << (PLANES - 1)  # squared distances of such integers fit in 64 bits
ROWS_AT_ONCE = 2_000


def planes_of(whole: np.ndarray) -> np.ndarray:
    """Planes (PLANES x rows) of integer vectors (rows x 64)."""
    bits = whole[None] >> np.arange(PLANES)[:, None, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def _used(planes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The planes that matter and their worth: high planes that all repeat the sign are left out."""
    n = len(planes)
    while n > 1 and np.array_equal(planes[n - 1], planes[n - 2]):
        n -= 1
    worth = 1 << np.arange(n, dtype=np.int64)
    worth[-1] *= -1
    return planes[:n], worth


def dot_products(planes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Dot product of each vector with one other vector, given as its planes (one number each)."""
    planes, worth = _used(planes)
    other, other_worth = _used(other[:, None])
    total = np.zeros(planes.shape[1], np.int64)
    for plane, w in zip(other[:, 0], other_worth):
        if plane:
            total += w * (worth @ np.bitwise_count(planes & plane).astype(np.int64))
    return total


def component_sums(planes: np.ndarray) -> np.ndarray:
    """Sum of each component over all vectors."""
    planes, worth = _used(planes)
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8).reshape(*planes.shape, 8), axis=2, bitorder="little")
    return worth @ bits.sum(axis=1, dtype=np.int64)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
        b = b.filter(pc.equal(pc.list_value_length(b["embedding"]), COMPONENTS))
        x = b["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, COMPONENTS)  # nulls become NaN
        with np.errstate(invalid="ignore", over="ignore"):
            whole = np.floor(SCALE * x)
            good = ((whole >= -LIMIT) & (whole < LIMIT)).all(1)
        planes = planes_of(whole[good].astype(np.int64))
        raw = np.ascontiguousarray(planes.T).tobytes()
        size = 8 * PLANES
        yield pa.RecordBatch.from_arrays(
            [b["vec_id"].filter(pa.array(good)), pa.array([raw[i:i + size] for i in range(0, len(raw), size)], pa.binary())], ["vec_id", "planes"])


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for b in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
        yield b, np.ascontiguousarray(np.frombuffer(b"".join(b["planes"].to_pylist()), "<u8").reshape(-1, PLANES).T)


def _nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest centroid; ties go to the smaller number."""
    own = planes_of(centroids)
    # |v - c|^2 = |v|^2 - 2 v.c + |c|^2; the first term is the same for all centroids.
    rest = np.stack([(c * c).sum() - 2 * dot_products(planes, own[:, k]) for k, c in enumerate(centroids)], 1)
    cluster = rest.argmin(1)
    used, worth = _used(planes)
    squares = sum((w * (worth @ np.bitwise_count(used & p).astype(np.int64)) for p, w in zip(used, worth)), np.zeros(planes.shape[1], np.int64))
    return cluster, squares + rest[np.arange(len(rest)), cluster]


def _moved(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's new place: floor(sum / count) of its vectors, or where it was if it has none."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[int, np.ndarray]] = {}
        for _, planes in _batches(batches):
            cluster = _nearest(planes, centroids)[0]
            for k in np.unique(cluster).tolist():
                own = planes[:, cluster == k]
                n, total = found.get(k, (0, 0))
                found[k] = n + own.shape[1], total + component_sums(own)
        rows = [(k, i, n, int(s)) for k, (n, total) in found.items() for i, s in enumerate(total)]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, [pa.int32(), pa.int32(), pa.int64(), pa.int64()])], ["k", "i", "n", "s"])

    total = packed.mapInArrow(sums, "k int, i int, n long, s long").groupBy("k", "i").agg(F.sum("n").alias("n"), F.sum(F.col("s").cast("decimal(38,0)")).alias("s"))
    out = centroids.copy()
    for r in total.collect():  # 64 rows for each centroid
        out[r["k"], r["i"]] = int(r["s"]) // r["n"]
    return out


def cluster_vectors(embeddings: DataFrame, centroids: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Assign every vector to the nearest of some centroids, which move `rounds` times to the middle of their vectors.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia (distances summed over the
    cluster and over all) and centroid_sha256 (of the final centroid's components, joined by commas).
    A component x counts as floor(1024 x). The first centroids are the vectors whose vec_id has the
    smallest hash. Vectors that do not have exactly 64 components, or with a null or non-finite one, are
    left out, as are those with a component beyond 131,072 in size, whose distances no 64-bit number
    could hold; an inertia that none could hold is null. Repeated rows count as often as they occur; with fewer vectors than centroids there are
    fewer clusters; other columns are ignored.
    """
    stash = Stash(embeddings.sparkSession)
    packed = stash.put("planes", embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).filter(
        F.col("embedding").isNotNull()).mapInArrow(_pack, "vec_id long, planes binary"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = packed.orderBy(order.asc_nulls_last(), "planes").limit(centroids).collect()
    _, start = next(_batches([pa.RecordBatch.from_pylist([{"planes": bytes(r["planes"])} for r in first])]), (None, np.zeros((PLANES, 0), "<u8")))
    places = np.stack([component_sums(start[:, k:k + 1]) for k in range(len(first))]) if first else np.zeros((0, COMPONENTS), np.int64)
    for _ in range(rounds if first else 0):
        places = _moved(packed, places)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, planes in _batches(batches):
            cluster, distance = _nearest(planes, places)
            yield pa.RecordBatch.from_arrays([b["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    placed = stash.put("placed", packed.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    inertia = {r["cluster"]: int(r["s"]) for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in places]
    as_long = lambda s: s if s < 1 << 63 else None
    rows = [(k, as_long(s), as_long(sum(inertia.values())), digests[k]) for k, s in inertia.items()]
    about = embeddings.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
