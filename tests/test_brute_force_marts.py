"""Star lookups, cards, positioning, samples and the approximate queries against plain Python."""

from __future__ import annotations

import json
from collections import defaultdict

import duckdb
import pytest

from vitrine.plans import etl, profiling, serving, warehouse
from vitrine.plans.catalog import catalog


@pytest.fixture(scope="module")
def world(spark, data_root):
    d = f"{data_root}/sf0.001"
    c = catalog(spark, d)
    return d, c, [r.asDict() for r in c.products.collect()], [r.asDict() for r in c.cards.collect()]


def test_dimensions_and_keys(spark, world):
    d, c, products, _ = world
    dims = defaultdict(dict)
    for r in warehouse.build_dimensions(spark, d).collect():
        dims[r["dimension"]][r["id"]] = (r["name"], r["sub_category"])
    brands = sorted({p["brand_canonical"] for p in products if p["brand_canonical"] not in (None, "Unknown")})
    assert [dims["brand"][i][0] for i in range(1, len(brands) + 1)] == brands and dims["brand"][0][0] == "Unknown"
    cats = sorted({(p["category"], p["sub_category"]) for p in products})
    assert [dims["category"][i] for i in range(1, len(cats) + 1)] == cats
    assert dims["category"][0] == ("Unknown", "Unknown")
    bid = {v[0]: k for k, v in dims["brand"].items()}
    dp = {r["product_id"]: r for r in warehouse.build_dim_product(spark, d).collect()}
    for p in products:
        want = bid.get(p["brand_canonical"], 0) if p["brand_canonical"] not in (None, "Unknown") else 0
        assert dp[p["product_id"]]["brand_id"] == want
        assert dp[p["product_id"]]["pack_of"] == (p["pack_of"] if p["pack_of"] is not None and p["pack_of"] >= 1 else None)


def test_cards(spark, world):
    d, c, products, cards = world
    by = {p["product_id"]: p for p in products}
    attrs = defaultdict(list)
    for r in sorted(c.attributes.collect(), key=lambda r: (r["src_index"], r["attr_pos"])):
        attrs[r["product_id"]].append(f'{r["attr_key"]}: {r["attr_value"]}')
    for card in cards:
        p = by[card["product_id"]]
        assert card["brand"] == (p["brand_canonical"] or p["brand"] or "Unknown")
        assert card["available"] == (not p["any_out_of_stock"])
        both = p["mrp"] is not None and p["selling_price"] is not None
        want = (p["discount_pct"] if p["discount_pct"] is not None else p["effective_discount_pct"]) if both else None
        assert card["shown_discount"] == want
        assert card["attributes"] == attrs[p["product_id"]][:4]
        assert card["seller"] == (p["seller"] or "")


def test_positioning_and_sample(spark, world):
    d, _, _, cards = world
    seg, brand = defaultdict(list), defaultdict(list)
    seg_r = defaultdict(list)
    for c in cards:
        if c["selling_price"] is not None:
            seg[c["segment"]].append(c["selling_price"])
            brand[c["brand"]].append(c["selling_price"])
        if c["avg_rating"] is not None:
            seg_r[c["segment"]].append(c["avg_rating"])
    mean = lambda xs: sum(xs) / len(xs) if xs else None
    got = {r["product_id"]: r for r in serving.product_positioning(spark, d).collect()}
    for c in cards:
        m = mean(seg[c["segment"]])
        want = None if c["selling_price"] is None or m is None else (0.0 if m == 0 else (c["selling_price"] / m - 1) * 100)
        g = got[c["product_id"]]["price_vs_segment"]
        assert (g is None and want is None) or abs(g - want) < 1e-6
    eligible = sorted(c["product_id"] for c in cards if c["selling_price"] is not None and c["avg_rating"] is not None)
    step = max(1, len(eligible) // 1500)
    sample = sorted(r["product_id"] for r in serving.price_rating_sample(spark, d).collect())
    assert sample == eligible[::step]


def test_approximate_bounds(spark, world):
    d, c, _, cards = world
    rows = duckdb.sql(f"select distinct src_file, line_no, body from '{d}/crawl_records.parquet'").fetchall()
    exact = defaultdict(set)
    for _, _, body in rows:
        try:
            o = json.loads(body)
        except ValueError:
            continue
        if isinstance(o, dict):
            for f in ["_id", "pid", "url", "brand", "seller"]:
                v = o.get(f)
                if isinstance(v, str) and v.strip():
                    exact[f].add(v)
    for r in profiling.approx_distinct_keys(spark, d).collect():
        assert abs(r["approx_distinct"] - len(exact[r["field"]])) <= 0.05 * len(exact[r["field"]])
    prices = defaultdict(list)
    for card in cards:
        if card["selling_price"] is not None:
            prices[card["segment"]].append(card["selling_price"])
    for r in serving.approx_segment_price_quantiles(spark, d).collect():
        xs = sorted(prices[r["segment"]])
        n = len(xs)
        assert r["n"] == n
        tol = max(1, 0.01 * n)
        for q, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[col]]  # 1-based ranks holding the value
            assert ranks and min(abs(k - q * n) for k in ranks) <= tol
