"""Price, rating and stock history: one fact for each product and snapshot day, growing with every landing day.

Landing days are added one at a time, in date order. Most lines of a landing day were crawled the day
before; late ones reach further back. Only the snapshot days that a landing day touches are computed
and written anew, all others stay as they are. A log names the landing days added, so a run that
stopped goes on where it was; adding a day again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.products import completeness_score
from vitrine.operators.star import money
from vitrine.sources.sinks import path_exists

LANDING_DAY = r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})"
DAY_VALUES = ["mrp", "selling_price", "discount_pct", "effective_discount_pct", "avg_rating", "rating_bucket", "price_band", "is_out_of_stock", "has_rating", "image_count", "n_attributes"]
LOG = "landing_day string, n_lines long"


def snapshot_facts(listings: DataFrame) -> DataFrame:
    """One row per product_id and snapshot_date: the values of that day's most complete listing, and the range over all of that day's."""
    order = F.struct((-completeness_score()).alias("score"), "crawled_at", "src_index", F.struct(*DAY_VALUES).alias("row"))
    days = listings.groupBy("product_id", "snapshot_date").agg(
        F.min(order)["row"].alias("best"), F.count(F.lit(1)).cast("int").alias("n_listings"), F.coalesce(F.max("is_out_of_stock"), F.lit(False)).alias("any_out_of_stock"),
        F.min("selling_price").alias("min_selling_price"), F.max("selling_price").alias("max_selling_price"))
    flat = days.select("product_id", "snapshot_date", "best.*", "any_out_of_stock", "n_listings", "min_selling_price", "max_selling_price")
    return flat.select(
        "product_id", "snapshot_date", money("mrp"), money("selling_price"), "discount_pct", "effective_discount_pct", F.round(F.col("avg_rating").cast("decimal(38,10)"), 2).try_cast("decimal(3,2)").alias("avg_rating"),
        "rating_bucket", "price_band", "is_out_of_stock", "any_out_of_stock", "has_rating", "image_count", "n_attributes", "n_listings", money("min_selling_price"), money("max_selling_price"))


def added_days(spark: SparkSession, folder: str) -> dict[str, int]:
    """Landing days added so far, with the number of their listings."""
    if not path_exists(spark, f"{folder}/log"):
        return {}
    return {r["landing_day"]: r["n"] for r in spark.read.schema(LOG).parquet(f"{folder}/log").groupBy("landing_day").agg(F.max("n_lines").alias("n")).collect()}


def add_landing_days(spark: SparkSession, listings: DataFrame, folder: str) -> DataFrame:
    """Bring the fact table under `folder` up to date with `listings`, one landing day after the other; returns it.

    Listings without a snapshot day are left out. A landing day that has since received more lines
    is added again.
    """
    dated = listings.filter("snapshot_date is not null").withColumn("landing_day", F.regexp_extract("src_file", LANDING_DAY, 1))
    by_landing = dated.groupBy("landing_day").agg(F.count(F.lit(1)).alias("n"), F.collect_set("snapshot_date").alias("days")).collect()  # one row a day
    done = added_days(spark, folder)
    for r in sorted(by_landing, key=lambda r: r["landing_day"]):
        if done.get(r["landing_day"]) == r["n"]:
            continue
        upto = max([r["landing_day"], *done])
        known = dated.filter(F.col("snapshot_date").isin(r["days"]) & (F.col("landing_day") <= upto))
        snapshot_facts(known).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(f"{folder}/facts")
        spark.createDataFrame([(r["landing_day"], r["n"])], LOG).coalesce(1).write.mode("append").parquet(f"{folder}/log")
        done[r["landing_day"]] = r["n"]
    columns = snapshot_facts(dated).schema
    if not done:
        return spark.createDataFrame([], columns)
    return spark.read.parquet(f"{folder}/facts").select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in columns.fields))
