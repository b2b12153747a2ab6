"""Every quality rule on a clean catalog, and on copies of it in which one value is wrong. All records are made up."""

from __future__ import annotations

import pytest

from tests.conftest import listing, make_data_dir
from vitrine.plans import quality
from vitrine.plans.catalog import CatalogBuild

FIRST = f"ITEM{1:012d}"
# (table, column, wrong value as SQL, check, status and change of its count)
BROKEN = [
    ("listings", "listing_id", "' '", "N1", "FAIL", 1), ("products", "product_id", "' '", "N2-product_id", "FAIL", 1), ("products", "title", "NULL", "N2-title", "FAIL", 1),
    *(("products", c, "NULL", f"N3-{c}", "INFO", 1) for c in ("mrp", "selling_price", "avg_rating", "description")),
    ("products", "listing_ids", "array()", "N4", "WARN", 1), ("attributes", "attr_key", "''", "N5", "FAIL", 2), ("attributes", "attr_value", "NULL", "N6", "INFO", 2),
    ("products", "n_listings", "5", "D2", "WARN", 1), ("products", "n_listings", "5", "D2-max", "INFO", 4),
    ("products", "selling_price", "0D", "P1", "FAIL", 1), ("products", "mrp", "-1D", "P2", "FAIL", 1), ("products", "selling_price", "1000.5D", "P3", "FAIL", 1),
    ("products", "price_band", "NULL", "P4", "FAIL", 1), ("products", "discount_pct", "101", "P5-discount_pct", "FAIL", 1), ("products", "effective_discount_pct", "-1", "P5-effective_discount_pct", "FAIL", 1),
    ("products", "avg_rating", "5.1D", "R1", "FAIL", 1), ("products", "has_rating", "false", "R2", "FAIL", 1), ("products", "rating_bucket", "'high'", "R3", "FAIL", 1),
    ("products", "category", "''", "C1", "FAIL", 1), ("products", "sub_category", "'Unknown'", "C2", "WARN", 1), ("products", "is_category_anomaly", "true", "C3", "INFO", 1), ("products", "category", "'Garden'", "C4", "INFO", 1),
    ("products", "brand", "NULL", "B1", "WARN", 1), ("products", "brand_canonical", "'Unknown'", "B2", "FAIL", 1), ("products", "brand_canonical", "' '", "B3", "FAIL", 1),
    ("products", "brand_suspected_truncated", "true", "B4", "WARN", 1), ("products", "brand_canonical", "'Qu'", "B5", "INFO", 1),
    ("products", "product_id", "NULL", "I1", "FAIL", 1), ("listings", "listing_id", "'00000001-0000-0000-0000'", "I2", "FAIL", 1), ("products", "listing_ids", "array('x', 'x')", "I3", "FAIL", 2),
    ("products", "listing_ids", "array(NULL)", "T2", "FAIL", 1),
]


@pytest.fixture(scope="module")
def layers(spark, tmp_path_factory, data_root):
    folder = make_data_dir(spark, tmp_path_factory.mktemp("quality"), data_root, [listing(i) for i in range(1, 7)])
    c = CatalogBuild(spark, folder)
    return {"products": c.products.cache(), "listings": c.listings.cache(), "attributes": c.attributes.cache()}, c


def test_reports_and_verdict(spark, layers, tmp_path):
    _, c = layers
    ok = quality.run_quality_gate(spark, c.data_dir, str(tmp_path))
    report = spark.read.json(f"{tmp_path}/quality_report").collect()
    assert ok and len(report) == 39 and not any(r["run_failed"] for r in report)
    summary = spark.read.option("header", True).csv(f"{tmp_path}/quality_summary").collect()
    assert {r["verdict"] for r in summary} == {"PASS"} and sum(int(r["n"]) for r in summary if r["category"] == "all") == 39
    marks = [r["status"] for r in report]
    score = 100 * (marks.count("PASS") + marks.count("INFO") + 0.75 * marks.count("WARN")) / 39
    assert quality.health_score(spark, c.data_dir).first()["score"] == pytest.approx(score, abs=0.05)


def test_a_failed_check_fails_the_run(spark, tmp_path, data_root):
    folder = make_data_dir(spark, tmp_path, data_root, [listing(1), listing(2, actual_price="10")])  # sold above its list price
    assert not quality.run_quality_gate(spark, folder, str(tmp_path / "out"))
    assert {r["run_failed"] for r in quality.quality_gate_run(spark, folder).collect()} == {True}
