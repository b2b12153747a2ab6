"""Raw-data profiling jobs over the crawl's object records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import profiling as pr
from vitrine.plans.catalog import catalog


def _o(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).raw_fields


def profile_fields(spark, data_dir): return pr.profile_fields(_o(spark, data_dir))
def profile_uniqueness(spark, data_dir): return pr.profile_uniqueness(catalog(spark, data_dir).records)
def profile_text_lengths(spark, data_dir): return pr.profile_text_lengths(_o(spark, data_dir))
def profile_numeric(spark, data_dir): return pr.profile_numeric(_o(spark, data_dir))
def profile_invalid_values(spark, data_dir): return pr.profile_invalid_values(_o(spark, data_dir))
def profile_discount_consistency(spark, data_dir): return pr.profile_discount_consistency(_o(spark, data_dir))
def profile_stock_flag(spark, data_dir): return pr.profile_stock_flag(_o(spark, data_dir))
def profile_crawl_months(spark, data_dir): return pr.profile_crawl_months(_o(spark, data_dir))
def profile_arrays(spark, data_dir): return pr.profile_arrays(_o(spark, data_dir))
def profile_attribute_keys(spark, data_dir): return pr.profile_attribute_keys(_o(spark, data_dir))
def profile_categoricals(spark, data_dir): return pr.profile_categoricals(_o(spark, data_dir))
def profile_examples(spark, data_dir): return pr.profile_examples(_o(spark, data_dir))
def duplicate_evidence(spark, data_dir): return pr.duplicate_evidence(_o(spark, data_dir))
def anomaly_evidence(spark, data_dir): return pr.anomaly_evidence(_o(spark, data_dir))
def approx_distinct_keys(spark, data_dir): return pr.approx_distinct_keys(_o(spark, data_dir))


def brand_seller_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    return pr.brand_seller_evidence(c.raw_fields, c.rules.brand_overrides)


SECTIONS = {
    "fields": profile_fields, "uniqueness": profile_uniqueness, "text_lengths": profile_text_lengths,
    "numeric": profile_numeric, "invalid_values": profile_invalid_values,
    "discount_consistency": profile_discount_consistency, "stock_flag": profile_stock_flag,
    "crawl_months": profile_crawl_months, "arrays": profile_arrays, "attribute_keys": profile_attribute_keys,
    "categoricals": profile_categoricals, "examples": profile_examples,
}


def raw_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw profiles as one report: (section, row) with each profile row as JSON, written once."""
    c = catalog(spark, data_dir)
    parts = [fn(spark, data_dir).select(F.lit(name).alias("section"), F.to_json(F.struct("*")).alias("row"))
             for name, fn in SECTIONS.items()]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    path = c.stash.path("out/raw_profile_report")
    report.write.mode("overwrite").json(path)
    return spark.read.schema("section string, row string").json(path)
