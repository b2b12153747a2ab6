"""Quality-gate jobs over the processed tables."""

from __future__ import annotations

import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import clean as clean_ops
from vitrine.operators import products as product_ops
from vitrine.operators import quality as q
from vitrine.plans.catalog import catalog
from vitrine.sources import sinks


def _layers(spark: SparkSession, data_dir: str):
    c = catalog(spark, data_dir)
    return c.products, c.listings, c.attributes


def check_nulls(spark, data_dir): return q.check_nulls(*_layers(spark, data_dir))
def check_duplicates(spark, data_dir): return q.check_duplicates(*_layers(spark, data_dir))
def check_prices(spark, data_dir): return q.check_prices(catalog(spark, data_dir).products)
def check_ratings(spark, data_dir): return q.check_ratings(catalog(spark, data_dir).products)
def check_categories(spark, data_dir): return q.check_categories(catalog(spark, data_dir).products)
def check_brands(spark, data_dir): return q.check_brands(catalog(spark, data_dir).products)


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    return q.check_types(c.products, c.product_schema)


def check_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    return q.check_ids(c.products, c.listings)


def gate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    if "quality_gate" not in c.__dict__:
        gate = q.quality_gate(c.products, c.listings, c.attributes, c.product_schema)
        c.__dict__["quality_gate"] = c.stash.put("quality_gate", gate)
    return c.__dict__["quality_gate"]


def quality_gate_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check's row; the JSON report and the readable summary are written too.

    Column run_failed tells a scheduler to stop the run; the command line exits with status 1.
    """
    run_quality_gate(spark, data_dir, catalog(spark, data_dir).stash.path("out/quality"))
    return gate_rows(spark, data_dir)


def quality_summary(spark, data_dir): return q.quality_summary(gate_rows(spark, data_dir))
def health_score(spark, data_dir): return q.health_score(gate_rows(spark, data_dir))


def quality_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    p, l, a = _layers(spark, data_dir)
    return q.quality_overview(p, l, a, c.validated, q.check_duplicates(p, l, a))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the written layers: counts and invariants, and whether every value still follows from the layer before it."""
    c = catalog(spark, data_dir)
    cleaned = clean_ops.listing_frame(c.validated.filter("accepted"), c.rules)
    winners = product_ops.pick_best(c.product_ranks).select("src_file", "line_no")
    carried = [name for name in product_ops.PRODUCT_COLUMNS if name in c.listings.columns]
    values = [
        q.same_values("listings hold what cleaning the records gives", cleaned.drop("attrs"), c.listings_wide),
        q.same_values("attributes hold what the listings hold", clean_ops.attribute_rows(c.listings_core), c.attributes),
        q.same_values("products hold the values of their best listings", c.listings.join(winners, ["src_file", "line_no"]).select(carried), c.products),
        q.same_values("the product dimension holds the products' values", c.products.select("product_id", "title", "description", "channel", "n_listings"), c.dim_product),
    ]
    return reduce(DataFrame.unionByName, values, q.reconcile_layers(c.records, c.validated, c.listings, c.products, c.attributes))


def run_quality_gate(spark: SparkSession, data_dir: str, out_dir: str) -> bool:
    """Writes the JSON report and a readable summary; returns False when any check FAILs."""
    gate = gate_rows(spark, data_dir)
    sinks.write_json_lines(gate.coalesce(1), f"{out_dir}/quality_report")
    summary = q.quality_summary(gate)
    summary.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out_dir}/quality_summary")
    return not gate.filter(F.col("status") == q.FAIL).limit(1).count()


def main(argv: list[str] | None = None) -> int:
    """Command line: python -m vitrine.plans.quality DATA_DIR OUT_DIR; exit status 1 on any FAIL."""
    from vitrine.session import build_session

    args = argv if argv is not None else sys.argv[1:]
    spark = build_session()
    return 0 if run_quality_gate(spark, args[0], args[1]) else 1


if __name__ == "__main__":
    sys.exit(main())
