"""Incremental product merges, one landing day at a time.

Cleaning a listing needs nothing beyond its own record, so each landing day's
records are cleaned on arrival into `listings/day=D`, with that day's brand and
seller counts in `vocabulary/day=D` (rewriting a day's partition is idempotent).

The merge state holds one row per product of *mergeable* partial aggregates: the
first file position, the representative listing as `min(struct(ranking key,
row))`, the listing count, the sorted listing ids, the stock flag and the price
range.  None of them depends on the brand map, and each combines with a later
day's partial aggregate by min / max / sum / concatenation.  The state is kept in
parts, oldest and largest first.  A day's merge

  1. aggregates only that day's listings per product,
  2. combines them by product_id with the youngest parts, as long as these are not
     much larger than what is being merged, and writes the result as one part;
     larger parts stay as they are,
  3. appends (day, parts) to the merge log.

So a row is written again only when its part about doubles, and merging many days
costs in proportion to their lines, not to lines times days.  Readers combine the
few parts by product_id: changed products are updated, new ones inserted.

The products table is the state joined with the brand map of the merged days'
vocabulary, so products whose brand repair changed are updated too.  A restart
resumes after the last logged day; a logged day is applied again only if it has
received more lines since, from the version before it, and a day interrupted
before its log entry is recomputed from the previous version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import brands as brand_ops
from vitrine.operators import clean as clean_ops
from vitrine.operators import products as product_ops
from vitrine.operators import validate as validate_ops
from vitrine.rules import Rules
from vitrine.sources import landing
from vitrine.sources.sinks import path_exists

DAY = r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})"
LOG_SCHEMA = "seq long, day string, parts array<struct<path:string,n_lines:long>>, n_lines long"


def _day(c: str = "src_file"):
    return F.regexp_extract(F.col(c), DAY, 1)


def _write_days(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def stage_days(spark: SparkSession, lines: DataFrame, days: list[str], state: str, rules: Rules) -> None:
    """Clean the landing lines of the given days into per-day partitions (only those days' partitions are replaced)."""
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # In file order a task holds lines of few days, so each day gets few files.
    _write_days(lines.filter(_day().isin(days)).repartitionByRange(n, *landing.FILE_ORDER).dropDuplicates(landing.FILE_ORDER).withColumn("day", _day()), f"{state}/records")
    recs = landing.parse_bodies(_staged(spark, state, "records").filter(F.col("day").isin(days))).withColumn(
        "pos", F.struct(F.col("src_file").alias("f"), F.col("line_no").alias("l"))).withColumn("src_index", F.lit(None).cast("long"))
    vocab = brand_ops.brand_seller_vocabulary(recs.filter(F.col("json_type") == "object"), position="pos", by=["day"])
    _write_days(vocab.hint("rebalance", "day"), f"{state}/vocabulary")
    validated = validate_ops.add_validation(recs)
    _write_days(clean_ops.listing_frame(validated.filter(F.col("accepted")), rules).withColumn("day", _day()), f"{state}/listings")


def _staged(spark: SparkSession, state: str, name: str) -> DataFrame:
    """A table of `stage_days`, with its day as text; files that name no day have an empty one."""
    return spark.read.parquet(f"{state}/{name}").withColumn("day", F.coalesce(F.col("day").cast("string"), F.lit("")))


def merge_log(spark: SparkSession, state: str) -> list:
    if not path_exists(spark, f"{state}/log"):
        return []
    return sorted(spark.read.schema(LOG_SCHEMA).json(f"{state}/log").collect(), key=lambda r: r["seq"])


def current_chain(log: list) -> list:
    """The log entries that the latest version builds on: a day merged again replaces its entry and all after it."""
    chain: list = []
    for entry in log:
        at = next((i for i, e in enumerate(chain) if e["day"] == entry["day"]), len(chain))
        chain = [*chain[:at], entry]
    return chain


def merge_day(spark: SparkSession, listings: DataFrame, state: str, day: str, seq: int, parts: list[tuple[str, int]], n_lines: int) -> list[tuple[str, int]]:
    """Merge one staged day into the product state; returns the parts (path, lines merged into it) of the new version."""
    merged, size, parts = product_ops.product_aggregate(listings.filter(F.col("day") == day), with_brand_map=False), n_lines, list(parts)
    young = []
    while parts and parts[-1][1] < 2 * size:
        path, n = parts.pop()
        young.append(path)
        size += n
    if young:
        old = spark.read.schema(merged.schema).parquet(*young)
        merged = product_ops.merge_product_aggregates(old.unionByName(merged))
    parts.append((f"{state}/state/v-{seq:05d}", size))
    merged.write.mode("overwrite").parquet(parts[-1][0])
    logged = F.array(*(F.struct(F.lit(path).alias("path"), F.lit(n).alias("n_lines")) for path, n in parts))
    spark.range(1).coalesce(1).select(F.lit(seq).alias("seq"), F.lit(day).alias("day"), logged.alias("parts"), F.lit(n_lines).alias("n_lines")).write.mode(
        "overwrite").json(f"{state}/log/seq={seq:05d}")
    return parts


def products_at(spark: SparkSession, state: str, days: list[str], parts: list[tuple[str, int]], rules: Rules) -> DataFrame:
    """The products table of a merged state: its parts combined, with the brand map of the merged days' vocabulary."""
    vocab = _staged(spark, state, "vocabulary").filter(F.col("day").isin(days)).groupBy("kind", "name").agg(
        F.sum("n").alias("n"), F.min("first_src_index").alias("first_src_index"))
    bmap = brand_ops.build_brand_map(vocab, rules.brand_overrides)
    agg = reduce(DataFrame.unionByName, [spark.read.parquet(path) for path, _ in parts])
    if len(parts) > 1:
        agg = product_ops.merge_product_aggregates(agg)
    return product_ops.build_products(product_ops.attach_brand_map_to_winner(agg, bmap), rules)


def merge_all(spark: SparkSession, landing_path: str, state: str, rules: Rules) -> DataFrame:
    """Stage and merge every landing day that is new or has changed, in date order, and write the products table.

    A merged day that has since received more lines is cleaned again, and merging
    resumes from the version before it.
    """
    lines = landing.read_landing(spark, landing_path)
    counts = lines.select(_day().alias("d"), "src_file", "line_no").distinct().groupBy("d").agg(F.count("*").alias("n"))
    sizes = {r["d"]: r["n"] for r in counts.collect()}  # one row per calendar day
    log = merge_log(spark, state)
    seq, valid = (log[-1]["seq"] if log else 0), []
    for entry in current_chain(log):
        if sizes.get(entry["day"]) != entry["n_lines"]:
            break
        valid.append(entry)
    done = {r["day"] for r in valid}
    open_days = [d for d in sorted(sizes) if d not in done]
    if open_days:
        stage_days(spark, lines, open_days, state, rules)
    parts = [(p["path"], p["n_lines"]) for p in valid[-1]["parts"]] if valid else []
    listings = _staged(spark, state, "listings")
    for day in open_days:
        seq += 1
        parts = merge_day(spark, listings, state, day, seq, parts, sizes[day])
    path = f"{state}/products/v-{seq:05d}"
    products_at(spark, state, [*done, *open_days], parts, rules).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
