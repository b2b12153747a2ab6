"""Market analytics jobs over the built catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import market
from vitrine.plans.catalog import catalog
from vitrine.plans.serving import explorer_cards


def brand_leaderboard(spark, data_dir): return market.brand_leaderboard(catalog(spark, data_dir).view)
def seller_scorecard(spark, data_dir): return market.seller_scorecard(catalog(spark, data_dir).view)
def brand_concentration(spark, data_dir): return market.brand_concentration(catalog(spark, data_dir).view)
def brand_seller_competition(spark, data_dir): return market.brand_seller_competition(catalog(spark, data_dir).view)
def content_completeness(spark, data_dir): return market.content_completeness(catalog(spark, data_dir).view)
def measure_correlations(spark, data_dir): return market.measure_correlations(catalog(spark, data_dir).products)
def analytics_cube(spark, data_dir): return market.analytics_cube(catalog(spark, data_dir).cards)


def attribute_usage_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    return market.attribute_usage_by_category(c.products, c.product_attributes)


def faceted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.faceted_search(explorer_cards(spark, data_dir), catalog(spark, data_dir).product_attributes)


def track_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log, written with one folder for each snapshot day."""
    c = catalog(spark, data_dir)
    changes = market.product_changes(c.listings)
    return c.stash.put("product_changes", changes, partition_by=["snapshot_date"]).select(changes.columns)
