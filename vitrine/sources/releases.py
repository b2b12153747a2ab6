"""Tables that are replaced together: readers find either the old set or the new one, whole.

A release is written to a folder of its own. Only then does one row with its number join the list of
releases, as one small file that appears in a single step. Readers take the newest number listed.
Nothing is deleted or overwritten, so a stop at any point leaves the release before it in place.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.fingerprint import table_fingerprint
from vitrine.sources.sinks import path_exists, write_parquet

LISTED = "number long, folder string, fingerprint string, released_at timestamp"


def released(spark: SparkSession, target: str) -> DataFrame:
    """All releases of `target`: number, folder, fingerprint, released_at."""
    path = f"{target}/releases"
    return spark.read.schema(LISTED).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LISTED)


def newest(spark: SparkSession, target: str):
    """The row of the newest release, or None."""
    return released(spark, target).orderBy(F.col("number").desc(), F.col("released_at").desc(), "folder").first()


def read_release(spark: SparkSession, target: str, names: list[str]) -> dict[str, DataFrame] | None:
    """The tables of the newest release, all from the same one; None if there is none yet."""
    last = newest(spark, target)
    return {n: spark.read.parquet(f"{last['folder']}/{n}") for n in names} if last else None


def measure(tables: dict[str, DataFrame]) -> dict[str, tuple[int, str]]:
    """Rows and fingerprint of each table, computed in one job."""
    rows = reduce(DataFrame.unionByName, [table_fingerprint(df, n) for n, df in tables.items()]).collect()
    return {r["table_name"]: (r["rows"], r["fingerprint"]) for r in rows}


def release(spark: SparkSession, target: str, tables: dict[str, DataFrame], found: dict[str, tuple[int, str]] | None = None,
            partition_by: dict[str, list[str]] | None = None) -> str:
    """Write `tables`, in their order, and make them the newest release; returns its folder.

    If the newest release already holds the same rows, it stays and nothing is written. `found` is
    their `measure`, if it is known already.
    """
    found = found or measure(tables)
    mark = ";".join(f"{n}={rows}:{mark}" for n, (rows, mark) in sorted(found.items()))
    last = newest(spark, target)
    if last and last["fingerprint"] == mark:
        return last["folder"]
    folder = f"{target}/tables-{uuid.uuid4().hex[:12]}"
    for name, df in tables.items():
        write_parquet(df, f"{folder}/{name}", (partition_by or {}).get(name))
    row = spark.createDataFrame([((last["number"] if last else 0) + 1, folder, mark)], "number long, folder string, fingerprint string")
    row.withColumn("released_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{target}/releases")
    return folder
