"""Streaming ingest and incremental product merges over the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans.catalog import catalog
from vitrine.streaming import ingest, snapshots, upsert


def ingest_stream(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Stream the landing files into out_dir (listings, quarantine); resumable from out_dir/_checkpoint."""
    c = catalog(spark, data_dir)
    ingest.run_stream(spark, f"{c.data_dir}/crawl_records.parquet", out_dir, c.rules)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return ingest.settle(spark, out_dir, c.rules, n, c.stash)


def streaming_listing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    listings = ingest_stream(spark, data_dir, c.stash.path("out/stream"))
    return listings.select("src_file", "line_no", "listing_id")


def incremental_products_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    products = upsert.merge_all(spark, f"{c.data_dir}/crawl_records.parquet", c.stash.path("out/upsert"), c.rules)
    return products.select("product_id", "n_listings", F.sort_array("listing_ids").alias("listing_ids"))


def build_snapshot_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price, rating and stock history of every product, grown landing day by landing day."""
    c = catalog(spark, data_dir)
    needed = ["src_file", "src_index", "product_id", "snapshot_date", "crawled_at", "has_no_description", *snapshots.DAY_VALUES]
    by_day = c.stash.put("listings_by_day", c.listings.select(needed), partition_by=["snapshot_date"])  # so that a landing day reads only the days it touches
    return snapshots.add_landing_days(spark, by_day, c.stash.path("out/snapshot_facts"))
