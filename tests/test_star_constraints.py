"""Foreign-key checks of the star schema count orphans exactly, one pass per child table."""

from __future__ import annotations

from vitrine.operators.star import _orphans


def _brute_orphans(child: list[dict], key: str, parent_keys: set) -> int:
    return sum(1 for r in child if r[key] is None or r[key] not in parent_keys)


def test_orphans_match_plain_counts(spark):
    # made-up ids: a NULL key, keys with no parent, repeated child keys and a parent key listed twice
    child = [
        {"product_id": "P1", "brand_id": 1, "seller_id": 10},
        {"product_id": "P2", "brand_id": 2, "seller_id": 10},
        {"product_id": "P2", "brand_id": 2, "seller_id": 11},
        {"product_id": "P3", "brand_id": None, "seller_id": 99},
        {"product_id": None, "brand_id": 7, "seller_id": None},
        {"product_id": "P9", "brand_id": 1, "seller_id": 12},
    ]
    brands = [{"brand_id": 1}, {"brand_id": 2}, {"brand_id": 2}, {"brand_id": None}]
    sellers = [{"seller_id": 10}, {"seller_id": 11}, {"seller_id": 12}]
    products = [{"product_id": "P1"}, {"product_id": "P2"}, {"product_id": "P3"}, {"product_id": "P3"}]
    cdf = spark.createDataFrame(child, "product_id string, brand_id int, seller_id int")
    parents = [
        ("brand_id", spark.createDataFrame(brands, "brand_id int")),
        ("seller_id", spark.createDataFrame(sellers, "seller_id int")),
        ("product_id", spark.createDataFrame(products, "product_id string")),
    ]
    got = [(r["table_name"], r["rule"], r["violations"]) for r in _orphans(cdf, parents, "fact_products").collect()]
    want = [
        ("fact_products", "fk_brand_id", _brute_orphans(child, "brand_id", {b["brand_id"] for b in brands} - {None})),
        ("fact_products", "fk_seller_id", _brute_orphans(child, "seller_id", {s["seller_id"] for s in sellers})),
        ("fact_products", "fk_product_id", _brute_orphans(child, "product_id", {p["product_id"] for p in products})),
    ]
    assert got == want
    assert [w[2] for w in want] == [2, 2, 2]


def test_orphans_of_a_clean_child_are_zero(spark):
    child = spark.createDataFrame([("P1", 1), ("P1", 1), ("P2", 2)], "product_id string, brand_id int")
    parents = [("brand_id", spark.createDataFrame([(1,), (2,)], "brand_id int"))]
    got = [(r["rule"], r["violations"]) for r in _orphans(child, parents, "dim_product").collect()]
    assert got == [("fk_brand_id", 0)]
