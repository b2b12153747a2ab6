"""Tables stored so that a few rows can be found by key without reading the rest.

Rows are sorted by key over all files, so the ranges in the file statistics hardly overlap, and a
Bloom filter on the key lets a reader skip a range that does not hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_NAMED = 1_000  # keys that a scan is told by name; more of them are joined


def write_lookup(df: DataFrame, key: str, path: str, group_bytes: int = 16 << 20) -> None:
    """Replace the lookup table under `path`; row groups hold about `group_bytes`."""
    n = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = df.repartitionByRange(n, key).sortWithinPartitions(key)
    ordered.write.mode("overwrite").option(f"parquet.bloom.filter.enabled#{key}", True).option("parquet.block.size", group_bytes).parquet(path)


def find(spark: SparkSession, path: str, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose `key` is among the one column of `wanted`. Unknown and null keys give no row."""
    names = wanted.select(F.col(wanted.columns[0]).alias(key)).dropna().distinct()
    few = [r[0] for r in names.limit(MOST_NAMED + 1).collect()]
    table = spark.read.parquet(path)
    return table.filter(F.col(key).isin(few)) if len(few) <= MOST_NAMED else table.join(names, key, "left_semi")
