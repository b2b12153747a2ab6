"""Writers for processed tables and reports, plus per-file input lineage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


ROWS_PER_CSV_FILE = 50_000  # a field may hold line breaks, so a reader takes a CSV file as a whole


@dataclass(frozen=True)
class Written:
    """What a writer has written, counted on the way."""

    path: str
    rows: int
    columns: int


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> Written:
    """Overwrite a Parquet table. A partitioned one gets few files for each partition, and more for a large one."""
    counted, seen = _counted(df)
    if partition_by:
        counted = counted.hint("rebalance", *partition_by)
    w = counted.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return Written(path, seen.get["rows"], len(df.columns))


def write_csv(df: DataFrame, path: str) -> Written:
    """CSV with a header; array columns become JSON text, NULL an empty field; outer white space stays.

    A large table gets more files, not larger ones: one task reads each of them.
    """
    cols = [
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else F.col(f.name)
        for f in df.schema.fields
    ]
    counted, seen = _counted(df.select(*cols))
    counted.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_CSV_FILE).option("header", True).option("escape", '"').option(
        "nullValue", ""
    ).option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return Written(path, seen.get["rows"], len(cols))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table that `write_csv` wrote, as it was: arrays are arrays again, an empty field is NULL."""
    nested = lambda t: isinstance(t, (T.ArrayType, T.MapType, T.StructType))
    flat = T.StructType([T.StructField(f.name, T.StringType() if nested(f.dataType) else f.dataType) for f in schema.fields])
    raw = spark.read.schema(flat).option("header", True).option("escape", '"').option("multiLine", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).csv(path)
    return raw.select(*(F.from_json(f.name, f.dataType).alias(f.name) if nested(f.dataType) else F.col(f.name) for f in schema.fields))


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line, replacing what was there."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
