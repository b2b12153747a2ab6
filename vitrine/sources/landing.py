"""Reading the crawler's landing lines.

A landing table holds one row per line of a JSON Lines file, possibly with the
same line delivered more than once.  A *record* is one distinct
(src_file, line_no); file order is (src_file, line_no) ascending and
`src_index` is the dense 0-based rank of a record in that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.variant import json_type_of_text

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

FILE_ORDER = ["src_file", "line_no"]


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """The landing table with its declared schema (never inferred)."""
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


def distinct_records(lines: DataFrame) -> DataFrame:
    """One row per (src_file, line_no); repeated deliveries of a line are identical.

    dropDuplicates aggregates map-side first, so even a line delivered very many
    times is collapsed before the shuffle.
    """
    return lines.dropDuplicates(FILE_ORDER)


def is_one_value(body: Column) -> Column:
    """Whether nothing but white space follows the first JSON value of a text.

    Spark's parsers stop after the first complete value. Put inside an array, a value can only be
    followed unnoticed by a text that begins with "]"; put inside an object, by one that begins with
    "}". A text that passes both ways has nothing after its value.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull()
    return F.coalesce(in_array & in_object, F.lit(False))


def parse_bodies(records: DataFrame) -> DataFrame:
    """Adds `v` (the body as VARIANT, NULL when blank or not exactly one JSON value) and `json_type`."""
    body = F.col("body")
    return records.withColumn("v", F.when(is_one_value(body), F.try_parse_json(body))).withColumn(
        "json_type", json_type_of_text(body, F.col("v")))


def parse_checked(records: DataFrame) -> DataFrame:
    """Adds `v` to records that have their `json_type` from `parse_bodies`, without testing the texts again."""
    return records.withColumn("v", F.when(F.col("json_type") != "invalid", F.try_parse_json("body")))


def range_sorted(records: DataFrame, order: list, n_parts: int, distinct: bool = False) -> DataFrame:
    """Range-partition and sort by `order`, tagging each row with its partition and position.

    If `distinct`, one row stays for each value of `order` (column names): equal ones meet in
    one partition, so this takes no further shuffle.

    Range partitioning splits even one huge file across many tasks, unlike a
    window partitioned by file.  `_part`/`_pos` must be materialised before
    `attach_dense_index` so both reads see the same assignment.
    """
    ranged = records.repartitionByRange(n_parts, *order)
    ranged = (ranged.dropDuplicates(order) if distinct else ranged).sortWithinPartitions(*order)
    part = F.spark_partition_id().cast("long")
    return ranged.withColumn("_part", part).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(part, 33)
    )


def partition_offsets(tagged: DataFrame) -> DataFrame:
    """(_part, _offset) with one row per range partition, computed once and held as a local relation.

    The table is bounded by the partition count, not by the data, so holding it
    on the driver and broadcasting it is safe; later uses run no extra job.
    """
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    rows = [(r["_part"], r["_offset"]) for r in offsets.collect()]
    return tagged.sparkSession.createDataFrame(rows, "_part long, _offset long")


def attach_dense_index(tagged: DataFrame, name: str = "src_index", offsets: DataFrame | None = None) -> DataFrame:
    """Global dense 0-based index from materialised `_part`/`_pos` tags.

    Per-partition counts form a table with one row per partition (bounded by the
    partition count, not the data), so its prefix sums run in one small task and
    are broadcast back.
    """
    if offsets is not None:
        return (
            tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_pos"))
            .drop("_part", "_pos", "_offset")
        )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_pos"))
        .drop("_part", "_pos", "_offset")
    )


def attach_group_ordinal(tagged: DataFrame, group: list[str], name: str = "ordinal") -> DataFrame:
    """1-based position within each group of a range-sorted, materialised frame (see `range_sorted`).

    Rows of one group are contiguous within a partition; offsets come from a
    table of (partition, group) counts, bounded by partitions x groups.
    """
    counts = tagged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    return (
        tagged.join(offsets, ["_part", *group])
        .withColumn(name, F.col("_offset") + F.col("_pos") - F.col("_first") + 1)
        .drop("_part", "_pos", "_offset", "_first")
    )
