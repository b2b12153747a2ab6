"""Warehouse jobs: the star schema, its publication, the base view and the business questions."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import star as star_ops
from vitrine.operators import views
from vitrine.operators import warehouse as wh
from vitrine.plans.catalog import catalog
from vitrine.session import durable_path
from vitrine.sources import releases, sinks

STAR_TABLES = ["dim_brand", "dim_category", "dim_gender", "dim_seller", "dim_product", "fact_products", "product_attributes"]


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members of the four lookup tables together."""
    return star_ops.dimensions_long(catalog(spark, data_dir).dims)


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).dim_product


def build_fact_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).fact


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    return star_ops.check_constraints(c.dims, c.dim_product, c.fact, c.product_attributes)


def warehouse_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the warehouse of an input is published; the same in every session."""
    return durable_path(spark, "warehouse/" + hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12])


def star_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The seven star tables in the order in which they are written: lookups first."""
    c = catalog(spark, data_dir)
    return {**c.dims, "dim_product": c.dim_product, "fact_products": c.fact, "product_attributes": c.product_attributes}


def publish_star(spark: SparkSession, data_dir: str, target: str, allowed: bool = True) -> DataFrame:
    """Full refresh of the seven star tables under `target`, only when no warehouse rule is violated.

    They are released together: readers see the previous set or the new one, never a mix. If
    `allowed` is false, or a rule is broken, what was released last stays. Running again on the
    same input releases nothing new.
    """
    tables = star_tables(spark, data_dir)
    found = releases.measure(tables)
    broken = check_constraints(spark, data_dir).filter("violations > 0").count()
    if ok := allowed and not broken:
        releases.release(spark, target, tables, found, {"fact_products": ["snapshot_date"]})
    return spark.createDataFrame([(n, found[n][0], ok) for n in tables], "table_name string, rows long, published boolean")


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_star(spark, data_dir, warehouse_folder(spark, data_dir))


def published_view(spark: SparkSession, target: str) -> DataFrame | None:
    """The base view over the newest released star tables; None before the first release."""
    t = releases.read_release(spark, target, STAR_TABLES)
    return star_ops.product_view(t["fact_products"], t["dim_product"], t) if t else None


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make all SQL views answer from this input's build, and count each one's rows through SQL."""
    names = views.register_views(catalog(spark, data_dir).view)
    return reduce(DataFrame.unionByName, [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS n_rows FROM {n}") for n in names])


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled run: write the processed tables and the quality report, then promote the warehouse if all is well.

    The star tables and the SQL views change over together, and only if no quality check fails and no
    warehouse rule is broken. A blocked run leaves the warehouse promoted last, with its views. One row:
    records, listings, products, failed_checks, broken_rules and promoted.
    """
    from vitrine.plans import etl, quality

    c, target = catalog(spark, data_dir), warehouse_folder(spark, data_dir)
    out = f"{target}/latest-run"
    run = etl.run_etl(spark, data_dir, out).first()
    products = sinks.write_parquet(c.products, f"{out}/products")
    quality.run_quality_gate(spark, data_dir, out)
    failed = quality.gate_rows(spark, data_dir).filter("status = 'FAIL'").count()
    broken = check_constraints(spark, data_dir).filter("violations > 0").count()
    if promoted := not failed and not broken:
        releases.release(spark, target, star_tables(spark, data_dir), partition_by={"fact_products": ["snapshot_date"]})
    base = published_view(spark, target)
    if base is not None:
        views.register_views(base)
    return spark.createDataFrame([(run["records_read"], run["listings"], products.rows, failed, broken, promoted)],
                                 "records long, listings long, products long, failed_checks long, broken_rules long, promoted boolean")


def product_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base view, also registered as the SQL view vw_product."""
    return catalog(spark, data_dir).view


def _v(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).view


def catalog_summary(spark, data_dir): return wh.catalog_summary(_v(spark, data_dir))
def price_by_category(spark, data_dir): return wh.price_by_category(_v(spark, data_dir))
def price_by_brand(spark, data_dir): return wh.price_by_brand(_v(spark, data_dir))
def rating_by_category(spark, data_dir): return wh.rating_by_category(_v(spark, data_dir))
def rating_by_brand(spark, data_dir): return wh.rating_by_brand(_v(spark, data_dir))
def brand_category_matrix(spark, data_dir): return wh.brand_category_matrix(_v(spark, data_dir))
def out_of_stock_by_brand(spark, data_dir): return wh.out_of_stock_by_brand(_v(spark, data_dir))
def out_of_stock_by_category(spark, data_dir): return wh.out_of_stock_by_category(_v(spark, data_dir))
def products_by_category(spark, data_dir): return wh.products_by_category(_v(spark, data_dir))
def products_by_brand(spark, data_dir): return wh.products_by_brand(_v(spark, data_dir))
def products_by_gender(spark, data_dir): return wh.products_by_gender(_v(spark, data_dir))
def top_rated_products(spark, data_dir): return wh.top_rated_products(_v(spark, data_dir))
def most_expensive_products(spark, data_dir): return wh.most_expensive_products(_v(spark, data_dir))
def most_discounted_products(spark, data_dir): return wh.most_discounted_products(_v(spark, data_dir))
def largest_brands(spark, data_dir): return wh.largest_brands(_v(spark, data_dir))
def largest_categories(spark, data_dir): return wh.largest_categories(_v(spark, data_dir))
def average_prices(spark, data_dir): return wh.average_prices(_v(spark, data_dir))
def average_price_by_department(spark, data_dir): return wh.average_price_by_department(_v(spark, data_dir))
def priciest_brands(spark, data_dir): return wh.priciest_brands(_v(spark, data_dir))
def best_rated_categories(spark, data_dir): return wh.best_rated_categories(_v(spark, data_dir))
def best_rated_products(spark, data_dir): return wh.best_rated_products(_v(spark, data_dir))
def department_share(spark, data_dir): return wh.department_share(_v(spark, data_dir))
def leading_brand_by_department(spark, data_dir): return wh.leading_brand_by_department(_v(spark, data_dir))
def discounted_share(spark, data_dir): return wh.discounted_share(_v(spark, data_dir))
def price_range_by_department(spark, data_dir): return wh.price_range_by_department(_v(spark, data_dir))
def worst_stockout_brands(spark, data_dir): return wh.worst_stockout_brands(_v(spark, data_dir))
def largest_sellers(spark, data_dir): return wh.largest_sellers(_v(spark, data_dir))
def filter_domains(spark, data_dir): return wh.filter_domains(_v(spark, data_dir))


def common_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.common_attributes(catalog(spark, data_dir).product_attributes)


def leading_brand_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.leading_brand_by_category(wh.brand_category_matrix(_v(spark, data_dir)))
