"""Near-duplicate vectors by a forest of random-projection trees.

Every tree splits the vectors again and again at the median of a random projection; those
close to the median go to both sides, so near-duplicates seldom part, and several trees
make up for the rest. The upper levels are fitted on a sample, and every vector goes to its
nodes in one pass; a task splits its node to the leaves. Vectors are compared within leaves,
links join into components, and links are then counted exactly within each component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.session import Stash

TREES = 4
NODE_ROWS = 10_000  # vectors of a node that one task splits further, about
SAMPLE_ROWS = 50_000  # vectors that the upper levels are fitted on, at most about
LEAF_ROWS = 256
SPILL = 0.03  # vectors this close to the median go to both sides
LEVELS = 40
BLOCK_ROWS = 2_000  # vectors that are compared with each other at once


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and the vector scaled to length one, or null if it is null, empty, zero or not finite."""
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for v in b["embedding"].to_pylist():
                x = np.array([np.nan if c is None else c for c in v or [0.0]], np.float64)
                size = np.abs(x).max(initial=0.0)
                ok = np.isfinite(size) and size > 0
                out.append((x / size / np.linalg.norm(x / size)).tobytes() if ok else None)
            yield pa.RecordBatch.from_arrays([b["vec_id"], pa.array(out, pa.binary())], ["vec_id", "unit"])

    return embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).mapInArrow(
        scale, "vec_id long, unit binary")


def _matrix(column: pa.ChunkedArray | pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def _direction(tree: int, level: int, size: int) -> np.ndarray:
    x = np.random.default_rng([tree, level]).standard_normal(size)
    return x / np.linalg.norm(x)


def _split(at: np.ndarray) -> tuple[float, float]:
    """Median and margin. A tight group gets a narrower margin, so that every split makes progress."""
    low, middle, high = np.quantile(at, [0.25, 0.5, 0.75])
    return middle, min(SPILL, 0.25 * (high - low))


def _leaves(rows: np.ndarray, x: np.ndarray, tree: int, level: int) -> Iterator[np.ndarray]:
    if len(rows) <= LEAF_ROWS or level >= LEVELS:
        yield rows
        return
    at = x[rows] @ _direction(tree, level, x.shape[1])
    middle, margin = _split(at)
    for side in (rows[at <= middle + margin], rows[at >= middle - margin]):
        if len(side) < len(rows):
            yield from _leaves(side, x, tree, level + 1)
        else:  # equal projections: another direction may tell them apart
            yield from _leaves(rows, x, tree, level + 1)
            return


def _spanning_links(x: np.ndarray, ids: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """Links that connect what is similar in one leaf: one fewer than the members of each group, not all its pairs."""
    alone = np.zeros(len(x), bool)
    for lo in range(0, len(x), BLOCK_ROWS):
        alone[lo:lo + BLOCK_ROWS] = (x[lo:lo + BLOCK_ROWS] @ x.T >= least).sum(1) < 2
    unseen = ~alone
    for start in np.flatnonzero(unseen).tolist():
        reached = [start] if unseen[start] else []
        unseen[start] = False
        while reached:
            i = reached.pop()
            near = np.flatnonzero(unseen & (x @ x[i] >= least)).tolist()
            unseen[near] = False
            reached += near
            yield from ((ids[i], ids[j]) for j in near)


def _link_nodes(least: float):
    def link(key: tuple, node: pd.DataFrame) -> pd.DataFrame:
        tree, level = int(key[0]), int(node["level"].iloc[0])
        x, ids = _matrix(node["unit"]), node["vec_id"].to_numpy()
        found = {pair for leaf in _leaves(np.arange(len(x)), x, tree, level) for pair in _spanning_links(x[leaf], ids[leaf], least)}
        return pd.DataFrame(sorted(found), columns=["a", "b"], dtype="int64")
    return link


def _splits(sample: np.ndarray, tree: int, level: int, nodes: int, node: str = "") -> Iterator[tuple[str, float, float]]:
    """Median and margin of every node above the leaves, for a tree of about `nodes` leaves."""
    if nodes <= 1 or len(sample) < 8:
        return
    at = sample @ _direction(tree, level, sample.shape[1])
    middle, margin = _split(at)
    yield node, middle, margin
    yield from _splits(sample[at <= middle], tree, level + 1, nodes // 2, node + "0")
    yield from _splits(sample[at > middle], tree, level + 1, nodes // 2, node + "1")


def _grow(vectors: DataFrame) -> DataFrame:
    """All (tree, node) memberships: vec_id, unit, tree, node, level.

    The upper levels of each tree are fitted on at most about SAMPLE_ROWS vectors; then every vector walks down all
    trees at once, to both sides where it lies close to a median. A node that the sample
    misjudged is only larger; its task splits it further in any case.
    """
    n = vectors.count()
    leaves = 1 << max(0, int(np.ceil(np.log2(max(1, n / NODE_ROWS)))))
    trees: list[dict[str, tuple[float, float]]] = [{} for _ in range(TREES)]
    if leaves > 1:
        chosen = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE_ROWS / n))
        sample = _matrix([bytes(r[0]) for r in vectors.filter(chosen).select("unit").collect()])
        trees = [{node: (middle, margin) for node, middle, margin in _splits(sample, t, 0, leaves)} for t in range(TREES)]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (b.slice(i, BLOCK_ROWS) for b in batches for i in range(0, b.num_rows, BLOCK_ROWS)):
            x, found = _matrix(b["unit"].to_pylist()), []
            for t, splits in enumerate(trees):
                open_nodes = [("", np.arange(len(x)))]
                while open_nodes:
                    node, rows = open_nodes.pop()
                    if node not in splits or not len(rows):
                        found += [(i, t, node) for i in rows.tolist()]
                        continue
                    middle, margin = splits[node]
                    at = x[rows] @ _direction(t, len(node), x.shape[1])
                    open_nodes += [(node + "0", rows[at <= middle + margin]), (node + "1", rows[at > middle - margin])]
            at, tree, node = zip(*found)
            rows = pa.array(at)
            yield pa.RecordBatch.from_arrays([b["vec_id"].take(rows), b["unit"].take(rows), pa.array(tree, pa.int32()), pa.array(node, pa.string()), pa.array(list(map(len, node)), pa.int32())],
                                             ["vec_id", "unit", "tree", "node", "level"])

    return vectors.select("vec_id", "unit").mapInArrow(walk, "vec_id long, unit binary, tree int, node string, level int")


def _count_links(members: DataFrame, least: float) -> DataFrame:
    """Exact number of links of every class, weighted by copies. Large components meet block by block."""
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    placed = members.join(sizes, "component").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    # A vector meets block j of its component in tile (own block, j), as the one whose links are counted or as a neighbour.
    asked = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    tiles = (asked.select("component", F.col("block").alias("i"), F.col("other").alias("j"), F.lit(True).alias("asks"), "vec_id", "unit", "copies")
             .union(asked.select("component", "other", "block", F.lit(False), "vec_id", "unit", "copies")))

    def count(tile: pd.DataFrame) -> pd.DataFrame:
        rows, others = tile[tile["asks"]], tile[~tile["asks"]]
        if rows.empty or others.empty:
            return pd.DataFrame({"vec_id": [], "n": []}, dtype="int64")
        near = _matrix(rows["unit"]) @ _matrix(others["unit"]).T >= least
        return pd.DataFrame({"vec_id": rows["vec_id"].to_numpy(), "n": near @ others["copies"].to_numpy()})

    return tiles.groupBy("component", "i", "j").applyInPandas(count, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))


def near_duplicates(embeddings: DataFrame, least: float = 0.95) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (smallest linked vec_id) and kept (vec_id = component_id).

    Vectors link if their cosine, in double precision, is at least `least`. Null, empty or
    zero vectors and those with null or non-finite components link with nothing, as do
    vectors of different lengths with each other. Equal vectors count as separate links.
    """
    stash = Stash(embeddings.sparkSession)
    rows = stash.put("units", unit_vectors(embeddings))
    classes = stash.put("classes", rows.filter("unit is not null").groupBy("unit").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    parts = []
    for size in sorted(r[0] for r in classes.select(F.length("unit")).distinct().collect()):
        vectors = classes.filter(F.length("unit") == size).select(F.col("node").alias("vec_id"), "unit")
        parts.append(_grow(vectors).select("vec_id", "unit", "tree", F.concat(F.lit(f"{size}:"), "node").alias("node"), "level"))
    if not parts:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    nodes = parts[0]
    for p in parts[1:]:
        nodes = nodes.union(p)
    links = stash.put("links", nodes.groupBy("tree", "node").applyInPandas(_link_nodes(least), "a long, b long"))
    found = connected_components(links)
    component = F.coalesce("component", "node").alias("component")
    linked = found.select("node").union(found.select("component")).distinct()
    members = classes.join(linked, "node").join(found, "node", "left").select(F.col("node").alias("vec_id"), "unit", "copies", component)
    counts = _count_links(members, least).withColumnRenamed("vec_id", "node")
    placed = classes.join(found, "node", "left").join(counts, "node", "left").select(
        "unit", component, F.coalesce(F.col("n"), "copies").alias("near"))
    out = rows.join(placed, "unit", "left").select(
        "vec_id", F.coalesce(F.col("near") - 1, F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))
