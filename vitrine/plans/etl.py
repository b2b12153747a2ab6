"""ETL jobs: landing lines to validated, cleaned listings, attributes, products and the run report."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import brands as brand_ops
from vitrine.operators import products as product_ops
from vitrine.operators import validate as validate_ops
from vitrine.plans.catalog import LISTING_COLUMNS, catalog
from vitrine.sources import releases, sinks
from vitrine.sources.manifest import source_manifest as manifest_job

KEY = ["src_file", "line_no"]


def read_crawl_records(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    return c.records.select("src_file", "line_no", "src_index", "landed_at", "json_type", "body")


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_ops.validation_result(catalog(spark, data_dir).validated)


QUARANTINE_SCHEMA = "src_file string, line_no long, reason string, record string"


def write_quarantine(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write every reject as one JSON line (overwriting) and return what was written."""
    sinks.write_json_lines(validate_ops.rejects(catalog(spark, data_dir).validated), path)
    return spark.read.schema(QUARANTINE_SCHEMA).json(path)


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    return write_quarantine(spark, data_dir, c.stash.path("out/quarantine"))


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return manifest_job(c.records.select("src_file", "line_no", "landed_at", "body"), n)


def brand_seller_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).vocabulary


def build_brand_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).brand_map


def clean_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).listings.select(
        *KEY, "listing_id", "product_id", "url", "title", "description", "category", "brand", "is_out_of_stock",
        "image_count", "primary_image", "has_no_description")


def clean_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).listings.select(
        *KEY, "mrp", "selling_price", "discount_pct", "avg_rating", "has_rating", "effective_discount_pct", "price_band",
        "rating_bucket", "has_invalid_mrp", "has_invalid_selling_price", "has_malformed_discount", "has_invalid_rating")


def clean_crawl_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).listings.select(*KEY, "crawled_at", "snapshot_date", "has_invalid_crawled_at")


def clean_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).listings.select(*KEY, "seller")


def repair_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).listings.select(
        *KEY, "category", "sub_category", "channel", "sub_category_normalized", "is_category_anomaly")


def listing_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).attributes.select(
        *KEY, "attr_pos", "listing_id", "product_id", "attr_key", "attr_key_original", "attr_value", "attr_value_len")


def attribute_key_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    mapping = c.attribute_key_map
    path = c.stash.path("out/attribute_key_map")
    sinks.write_csv(mapping.orderBy(F.col("n").desc(), "attr_key_original", "attr_key").coalesce(1), path)
    return spark.read.schema("attr_key_original string, attr_key string, n long").option("header", True).option("escape", '"').csv(path)


def infer_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).listings_wide.select(*KEY, "ideal_for", "gender", "gender_source")


def listing_attribute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).listings.select(*KEY, "n_attributes", "pack_of")


def flag_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).listings.select(*KEY, "product_id", "is_duplicate_product")


def apply_brand_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).listings.select(
        *KEY, "brand", "brand_canonical", "brand_corrected", "brand_suspected_truncated")


def build_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listings table, also written as Parquet (overwrite) to the processed zone."""
    return catalog(spark, data_dir).listings


def pick_best_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_ops.pick_best(catalog(spark, data_dir).product_ranks)


def listing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_ops.listing_rollup(catalog(spark, data_dir).products)


def pivot_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    return c.products.select("product_id", *c.attribute_column_names)


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).products


def brand_corrections(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    from vitrine.functions.ranking import top_k

    l = catalog(spark, data_dir).listings.filter(F.col("brand_corrected"))
    pairs = l.groupBy("brand", "brand_canonical").agg(F.count(F.lit(1)).alias("n"))
    top = top_k(pairs, [F.col("n").desc(), F.col("brand").asc(), F.col("brand_canonical").asc()], k, "_r")
    total = pairs.agg(F.sum("n").alias("total_corrected"))  # one row
    return top.crossJoin(total).select("brand", "brand_canonical", "n", F.col("total_corrected").cast("long"))


def listing_distributions(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    from vitrine.functions.ranking import top_k

    c = catalog(spark, data_dir)
    l = c.listings
    long = l.select(F.explode(F.array(
        F.struct(F.lit("gender").alias("dimension"), F.col("gender").alias("value")),
        F.struct(F.lit("price_band").alias("dimension"), F.col("price_band").alias("value")),
        F.struct(F.lit("rating_bucket").alias("dimension"), F.col("rating_bucket").alias("value")),
        F.struct(F.lit("is_out_of_stock").alias("dimension"), F.col("is_out_of_stock").cast("string").alias("value")),
        F.struct(F.lit("category").alias("dimension"), F.col("category").alias("value")),
    )).alias("d")).select("d.*").filter(F.col("value").isNotNull())
    counts = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))
    brands = c.products.filter(F.col("brand_canonical").isNotNull()).groupBy(F.col("brand_canonical").alias("value")).agg(
        F.count(F.lit(1)).alias("n"))
    top = top_k(brands, [F.col("n").desc(), F.col("value").asc()], k, "_r").select(F.lit("brand").alias("dimension"), "value", "n")
    return counts.unionByName(top)


def representative_raw_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).raw_brand


def distinct_product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).product_attributes


RUN_METRICS = [
    "records_read", "accepted", "rejected", "rejected_not_object", "rejected_missing_field", "rejected_details_not_array",
    "listings", "duplicate_listings", "products", "attribute_rows", "original_keys", "canonical_keys", "corrected_brands",
    "normalized_sub_categories", "category_anomalies",
]


def run_etl(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The whole batch job; every output is overwritten, so a rerun after a failure is safe."""
    c = catalog(spark, data_dir)
    v = c.validated
    write_quarantine(spark, data_dir, f"{out_dir}/quarantine")
    sinks.write_parquet(c.listings, f"{out_dir}/listings")
    sinks.write_parquet(c.attributes.drop("src_index"), f"{out_dir}/listing_attributes")
    mapping = c.attribute_key_map
    sinks.write_csv(mapping.orderBy(F.col("n").desc(), "attr_key_original", "attr_key").coalesce(1), f"{out_dir}/attribute_key_map")
    rv = v.agg(
        F.count(F.lit(1)).alias("records_read"), F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.count_if(F.col("reason") == validate_ops.NOT_OBJECT).alias("rejected_not_object"),
        F.count_if(F.col("reason") == validate_ops.MISSING_FIELD).alias("rejected_missing_field"),
        F.count_if(F.col("reason") == validate_ops.DETAILS_NOT_ARRAY).alias("rejected_details_not_array"),
    )
    lv = c.listings.agg(
        F.count(F.lit(1)).alias("listings"), F.count_if("is_duplicate_product").alias("duplicate_listings"),
        F.count_distinct("product_id").alias("products"), F.count_if("brand_corrected").alias("corrected_brands"),
        F.count_if("sub_category_normalized").alias("normalized_sub_categories"),
        F.count_if("is_category_anomaly").alias("category_anomalies"),
    )
    av = c.attributes.agg(F.count(F.lit(1)).alias("attribute_rows"))
    kv = mapping.agg(F.count_distinct("attr_key_original").alias("original_keys"), F.count_distinct("attr_key").alias("canonical_keys"))
    report = rv.crossJoin(lv).crossJoin(av).crossJoin(kv).select(*[F.col(m).cast("long") for m in RUN_METRICS])  # one-row aggregates
    sinks.write_json_lines(report.coalesce(1), f"{out_dir}/run_report")
    return spark.read.schema(", ".join(f"{m} long" for m in RUN_METRICS)).json(f"{out_dir}/run_report")


def read_run(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """What an earlier `run_etl` wrote under `out_dir`, in this session or another: table name -> table."""
    key_map = spark.read.schema("attr_key_original string, attr_key string, n long").option("header", True).option("escape", '"')
    return {
        "listings": spark.read.parquet(f"{out_dir}/listings"),
        "listing_attributes": spark.read.parquet(f"{out_dir}/listing_attributes"),
        "quarantine": spark.read.schema(QUARANTINE_SCHEMA).json(f"{out_dir}/quarantine"),
        "attribute_key_map": key_map.csv(f"{out_dir}/attribute_key_map"),
        "run_report": spark.read.schema(", ".join(f"{m} long" for m in RUN_METRICS)).json(f"{out_dir}/run_report"),
    }


def catalog_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    return run_etl(spark, data_dir, c.stash.path("out/etl"))


def export_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write listings, products and listing attributes as Parquet and as CSV, and check that both read back the same.

    One row per table: table_name, path, n_rows, n_columns. In CSV, NULL and empty text look alike, so
    they count as equal; any other difference is an error.
    """
    c = catalog(spark, data_dir)
    tables = {"listings": c.listings, "products": c.products, "listing_attributes": listing_attributes(spark, data_dir)}
    rows = []
    for name, df in tables.items():
        path = f"{out_dir}/{name}"
        written = sinks.write_parquet(df, f"{path}/parquet")
        sinks.write_csv(df, f"{path}/csv")
        plain = lambda t: t.select(*(F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name) for f in df.schema.fields))
        found = releases.measure({kind: plain(t) for kind, t in (("parquet", spark.read.parquet(f"{path}/parquet")), ("csv", sinks.read_csv(spark, f"{path}/csv", df.schema)))})
        if found["parquet"] != found["csv"]:
            raise RuntimeError(f"the CSV copy of {name} differs from the Parquet table: {found}")
        rows.append((name, path, written.rows, written.columns))
    return spark.createDataFrame(rows, "table_name string, path string, n_rows long, n_columns int")


def export_processed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_tables(spark, data_dir, catalog(spark, data_dir).stash.path("out/export"))
