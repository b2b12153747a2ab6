"""Fingerprints of tables that do not depend on the order of their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(columns: list[str]) -> Column:
    """64-bit hash of a row. Which values are NULL counts too: the hash alone would skip them."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.xxhash64(nulls, *columns)


def fingerprint(columns: list[str]) -> Column:
    """Aggregate: the sum of all rows' hashes as text; equal for equal rows in any order, copies included."""
    return F.coalesce(F.sum(row_hash(columns).cast("decimal(38,0)")), F.lit(0)).cast("string")


def table_fingerprint(df: DataFrame, name: str) -> DataFrame:
    """One row: table_name, rows, fingerprint."""
    return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), fingerprint(df.columns).alias("fingerprint"))
