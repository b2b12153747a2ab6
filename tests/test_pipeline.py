"""A small landing file end to end: what is rejected, how brands are repaired, which listing stands for a product.

All records are made up for the tests; each case follows one rule.
"""

from __future__ import annotations

import json

import pytest

from tests.conftest import DROP, listing, listing_id, make_data_dir
from vitrine.operators import clean, profiling
from vitrine.operators.brands import brand_seller_vocabulary, build_brand_map
from vitrine.plans import etl, quality
from vitrine.plans.catalog import CatalogBuild

REJECTED = {
    "record is not a JSON object": ["", " \t", "[]", '["a"]', "12.5", '"text"', "true", "null", '{"_id": ', json.dumps(listing(90)) + "]", json.dumps(listing(91)) * 2],
    "one or more required fields missing or empty": [listing(92, _id=7), listing(93, pid="  "), listing(94, category=None), listing(95, pid=DROP, product_details="x")],
    "product_details is not a JSON array": [listing(96, product_details=DROP), listing(97, product_details={"Weave": "Plain"}), listing(98, product_details=None)],
}
SOFT = {"title_missing": dict(title=" "), "crawled_at_missing": dict(crawled_at=None), "images_not_list": dict(images="one.jpg"), "out_of_stock_not_bool": dict(out_of_stock="false")}


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory, data_root):
    bodies = [b for group in REJECTED.values() for b in group] + [listing(i, **changes) for i, changes in enumerate(SOFT.values(), 1)]
    bodies += [listing(10, pid="TWIN", images=[], description=""), listing(11, pid="TWIN"), listing(12, pid="TWIN", product_details=[])]
    return CatalogBuild(spark, make_data_dir(spark, tmp_path_factory.mktemp("pipeline"), data_root, bodies))


def test_each_reject_has_its_first_reason(spark, build, tmp_path):
    found = {r["line_no"]: r for r in build.validated.collect()}
    line = 0
    for reason, bodies in REJECTED.items():
        for _ in bodies:
            line += 1
            assert (found[line]["accepted"], found[line]["reason"]) == (False, reason), found[line]["body"]
            assert not any(found[line][flag] for flag in SOFT)
    for flag in SOFT:
        line += 1
        assert found[line]["accepted"] and [f for f in SOFT if found[line][f]] == [flag]
    etl.sinks.write_json_lines(etl.validate_ops.rejects(build.validated), str(tmp_path))
    kept = spark.read.schema(etl.QUARANTINE_SCHEMA).json(str(tmp_path)).collect()
    assert {(r["line_no"], r["reason"], r["record"]) for r in kept} == {(n, r["reason"], r["body"]) for n, r in found.items() if not r["accepted"]}


def test_repeated_lines_count_once_and_the_index_has_no_gap(spark, build, tmp_path):
    lines = build.landing_lines()
    lines.union(lines.filter("line_no % 3 = 0")).union(lines.filter("line_no = 3")).write.parquet(f"{tmp_path}/crawl_records.parquet")
    again = CatalogBuild(spark, str(tmp_path))
    rows = [(r["line_no"], r["src_index"], r["body"]) for r in again.records.orderBy("src_index").collect()]
    assert rows == [(r["line_no"], r["line_no"] - 1, r["body"]) for r in lines.orderBy("line_no").collect()]


def test_the_most_complete_listing_stands_for_its_product(build):
    twin = build.products.filter("product_id = 'TWIN'").first()
    assert (twin["n_listings"], twin["url"]) == (3, "https://market.example/item/11")
    assert twin["listing_ids"] == sorted(listing_id(i) for i in (10, 11, 12))
    assert [r[0] for r in build.listings.filter("product_id = 'TWIN'").orderBy("src_index").select("is_duplicate_product").collect()] == [False, True, True]


# Brand "Fern & Co" with sellers (name, records, first place): what the map makes of it.
REPAIRS = [
    ("no seller goes on", [("Moss", 50, 1)], "Fern & Co", False, False),
    ("a frequent seller goes on", [("Fern & Company", 10, 1)], "Fern & Company", True, True),
    ("nine records are too few", [("Fern & Company", 9, 1)], "Fern & Co", False, True),
    ("one more letter is too few", [("fern & com", 99, 1)], "Fern & Co", False, True),
    ("blanks, case and underscores do not count", [("FERN_&_COMPANY", 30, 1)], "FERN_&_COMPANY", True, True),
    ("the longest name wins", [("Fern & Company", 99, 1), ("Fern & Company Ltd", 10, 2)], "Fern & Company Ltd", True, True),
    ("of equal lengths, the more frequent", [("Fern & Corner", 20, 1), ("Fern & County", 21, 2)], "Fern & County", True, True),
    ("of equal counts, the one seen first", [("Fern & Corner", 20, 5), ("Fern & County", 20, 4)], "Fern & County", True, True),
    ("of one name's spellings, the most frequent stands for it", [("Fern&Company", 8, 1), ("Fern & Company", 12, 2)], "Fern & Company", True, True),
]


@pytest.mark.parametrize("case,sellers,canonical,corrected,suspected", REPAIRS, ids=[r[0] for r in REPAIRS])
def test_brand_repair_rules(spark, case, sellers, canonical, corrected, suspected):
    rows = [("brand", "Fern & Co", 3, 0), ("brand", "Fe", 3, 0), *(("seller", *s) for s in sellers)]
    found = build_brand_map(spark.createDataFrame(rows, "kind string, name string, n long, first_src_index long"), spark.createDataFrame([], "raw_brand string, canonical_brand string"))
    got = {r["brand"]: tuple(r)[1:] for r in found.collect()}
    assert got == {"Fern & Co": (canonical, corrected, suspected), "Fe": ("Fe", False, False)}


def test_overrides_come_before_sellers(spark):
    vocabulary = spark.createDataFrame([("brand", "Fern", 1, 0), ("seller", "Fernandez", 70, 1)], "kind string, name string, n long, first_src_index long")
    for target, corrected in (("Fern Hill", True), ("Fern", False)):
        row = build_brand_map(vocabulary, spark.createDataFrame([("Fern", target)], "raw_brand string, canonical_brand string")).first()
        assert (row["brand_canonical"], row["brand_corrected"]) == (target, corrected)


def test_layers_reconcile(build):
    found = quality.q.reconcile_layers(build.records, build.validated, build.listings, build.products, build.attributes).collect()
    assert found and not [r for r in found if not r["ok"]]


def test_choosing_the_best_listing_moves_no_texts(spark, build):
    fresh = CatalogBuild(spark, build.data_dir)
    assert fresh.products.count() == build.products.count()
    stored = {name: spark.read.parquet(fresh.stash.path(name)).schema.simpleString() for name in fresh.stash._written}
    assert {name for name, schema in stored.items() if "description:" in schema} == {"listings_core", "listings", "products"}


def test_records_are_stored_as_text_and_parsed_once_by_each_reader(spark, build):
    assert build.records.count() and "variant" not in spark.read.parquet(build.stash.path("records")).schema.simpleString()
    readers = {
        "listings": clean.listing_frame(build.validated.filter("accepted"), build.rules),
        "vocabulary": brand_seller_vocabulary(build.objects()),
        "attribute keys": clean.attribute_key_mapping(build.validated.filter("accepted"), build.rules),
        "fields": profiling.raw_fields(build.objects()),
    }
    parsed = {name: df._jdf.queryExecution().optimizedPlan().toString().count("parseJson(") for name, df in readers.items()}
    assert parsed == dict.fromkeys(readers, 1)


def test_marking_listings_moves_no_attribute_lists(spark, build):
    assert build.listings.count() and "attrs" not in spark.read.parquet(build.stash.path("listings")).columns
