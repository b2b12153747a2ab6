"""Ordering helpers for top-k reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows under `order` with a 1-based rank.

    orderBy+limit plans as TakeOrderedAndProject (a per-partition top-k, then a
    merge of k rows per partition); the rank window then runs over k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_all(df: DataFrame, order: list[Column], values: list[str], rank_col: str = "rank") -> DataFrame:
    """Every row with its 1-based rank under `order`, without one task that sorts them all.

    `values` names the columns of all but the last item of `order`, which breaks their ties. Only their
    distinct combinations are counted through in one task; rows of one combination are ranked together.
    """
    counts = df.groupBy(*values).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*order[:-1]).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*(F.col(c).alias(f"_{c}") for c in values), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in values])
    within = F.row_number().over(Window.partitionBy(*values).orderBy(order[-1]))
    return df.join(starts, same).withColumn(rank_col, (F.col("_start") + within).cast("int")).drop("_start", *(f"_{c}" for c in values))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows per group with a 1-based rank; row_number <= k plans as WindowGroupLimit."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)


def values_at_ranks(counts: DataFrame, ranks: DataFrame, group: str) -> DataFrame:
    """The value at each asked rank of each group, ascending from 1: (group, name, value).

    `counts` has (group, value, n) with distinct values, `ranks` has (group, name, rank). A first pass counts
    how much lies in each of about two hundred ranges of values; only the ranges that hold an asked rank are
    then sorted, so no task sees all values of a group.
    """
    edges = counts.groupBy(group).agg(F.percentile_approx("value", [i / 200 for i in range(1, 200)], 10_000).alias("edges"))
    placed = counts.join(edges, group).withColumn("part", F.size(F.filter("edges", lambda e: e < F.col("value")))).drop("edges")
    sums = placed.groupBy(group, "part").agg(F.sum("n").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hits = sums.withColumn("before", before).join(ranks, group).filter((F.col("rank") > F.col("before")) & (F.col("rank") <= F.col("before") + F.col("n"))).drop("n")
    inside = placed.join(hits.select(group, "part").distinct(), [group, "part"], "left_semi")
    upto = F.sum("n").over(Window.partitionBy(group, "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    reached = inside.withColumn("upto", upto).join(hits, [group, "part"]).filter(F.col("before") + F.col("upto") >= F.col("rank"))
    return reached.groupBy(group, "name").agg(F.min("value").alias("value"))
