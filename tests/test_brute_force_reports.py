"""Report queries equal plain-Python answers computed from the products rows."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict

import pytest

from vitrine.plans import serving, warehouse
from vitrine.plans.catalog import catalog


def close(a, b, tol=0.011):
    if a is None or b is None:
        return a is b
    return abs(a - b) <= tol


def median(xs):
    return statistics.median(xs) if xs else None


def mean(xs):
    return sum(xs) / len(xs) if xs else None


@pytest.fixture(scope="module")
def world(spark, data_root):
    d = f"{data_root}/sf0.001"
    c = catalog(spark, d)
    products = [r.asDict() for r in c.products.collect()]
    view = []
    for p in products:
        canon = p["brand_canonical"]
        view.append(dict(
            p, brand_name=canon if canon not in (None, "Unknown") else "Unknown",
            seller_name=p["seller"] if p["seller"] is not None else "Unknown"))
    filters = [r.asDict() for r in c.table("dashboard_filters").collect()]
    return d, products, view, filters


def test_catalog_summary(spark, world):
    d, _, v, _ = world
    got = warehouse.catalog_summary(spark, d).first().asDict()
    prices = [r["selling_price"] for r in v if r["selling_price"] is not None]
    assert got["total_products"] == len(v)
    assert got["total_brands"] == len({r["brand_name"] for r in v if r["brand_name"] != "Unknown"})
    assert got["products_without_brand"] == sum(r["brand_name"] == "Unknown" for r in v)
    assert got["rated_products"] == sum(r["has_rating"] for r in v)
    assert close(got["avg_selling_price"], mean(prices)) and close(got["median_selling_price"], median(prices))
    assert got["min_selling_price"] == min(prices) and got["max_selling_price"] == max(prices)
    assert close(got["avg_rating"], mean([r["avg_rating"] for r in v if r["has_rating"]]))
    assert close(got["out_of_stock_pct"], 100 * sum(r["is_out_of_stock"] for r in v) / len(v))
    assert close(got["avg_effective_discount_pct"], mean([r["effective_discount_pct"] for r in v if r["effective_discount_pct"] is not None]), 0.051)


def test_brand_rankings(spark, world):
    d, _, v, _ = world
    known = Counter(r["brand_name"] for r in v if r["brand_name"] != "Unknown")
    want = sorted(known.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r["brand_name"], r["n_products"]) for r in warehouse.largest_brands(spark, d).orderBy("rank").collect()]
    assert got == want
    shares = {r["brand_name"]: r["pct"] for r in warehouse.products_by_brand(spark, d).collect()}
    allb = Counter(r["brand_name"] for r in v)
    assert all(close(shares[b], 100 * n / len(v)) for b, n in allb.items())
    oos = defaultdict(list)
    for r in v:
        if r["brand_name"] != "Unknown":
            oos[r["brand_name"]].append(r["is_out_of_stock"])
    rates = {b: round(100 * sum(x) / len(x) + 1e-9, 2) for b, x in oos.items() if len(x) >= 20}
    want = [b for b, _ in sorted(rates.items(), key=lambda kv: (-kv[1], kv[0]))[:10]]
    got = [r["brand_name"] for r in warehouse.worst_stockout_brands(spark, d).orderBy("rank").collect()]
    assert got == want


def selection(v, f):
    out = []
    for r in v:
        if f["brands"] and r["brand_name"] not in f["brands"]:
            continue
        if f["categories"] and r["category"] not in f["categories"]:
            continue
        if f["genders"] and r["gender"] not in f["genders"]:
            continue
        p = r["selling_price"]
        if p is None or not (f["price_min"] <= p <= f["price_max"]):
            continue
        if f["min_rating"] > 0 and not (r["has_rating"] and r["avg_rating"] >= f["min_rating"]):
            continue
        out.append(r)
    return out


def test_saved_filters(spark, world):
    d, _, v, filters = world
    kpis = {r["filter_id"]: r.asDict() for r in serving.saved_filter_kpis(spark, d).collect()}
    bands = {(r["filter_id"], r["value"]): r["n"] for r in serving.saved_filter_breakdowns(spark, d).collect()
             if r["breakdown"] == "price_band"}
    assert len(kpis) == len(filters)
    for f in filters:
        s = selection(v, f)
        k = kpis[f["filter_id"]]
        assert k["n_products"] == len(s)
        assert k["n_brands"] == len({r["brand_name"] for r in s})
        assert close(k["avg_price"], mean([r["selling_price"] for r in s]), 1e-6)
        assert close(k["median_price"], median([r["selling_price"] for r in s]), 1e-6)
        for b in ["budget", "mid", "premium", "luxury"]:
            assert bands[(f["filter_id"], b)] == sum(r["price_band"] == b for r in s)


def test_mart_histograms(spark, world):
    d, p, _, _ = world
    hist = {(r["scope"], r["bin_no"]): r["n"] for r in serving.price_histogram(spark, d).collect()}
    want = Counter(min(int(r["selling_price"] // 100), 40) + 1 for r in p if r["selling_price"] is not None)
    assert all(hist[("all", b)] == want.get(b, 0) for b in range(1, 42))
    rh = {r["bin_no"]: r["n"] for r in serving.rating_histogram(spark, d).collect()}
    want = Counter(min(int(r["avg_rating"] * 2), 9) + 1 for r in p if r["has_rating"])
    assert rh == {b: want.get(b, 0) for b in range(1, 11)}


def test_five_number(spark, world):
    d, p, _, _ = world
    got = {r["segment"]: r.asDict() for r in serving.price_five_number(spark, d).collect()}
    by = defaultdict(list)
    for r in p:
        if r["selling_price"] is not None:
            by[r["sub_category"]].append(r["selling_price"])

    def q(xs, f):
        xs = sorted(xs)
        pos = (len(xs) - 1) * f
        lo = int(pos)
        hi = min(lo + 1, len(xs) - 1)
        return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)

    for seg, xs in by.items():
        g = got[seg]
        assert g["n"] == len(xs)
        assert close(g["q1"], q(xs, 0.25), 1e-6) and close(g["median"], q(xs, 0.5), 1e-6) and close(g["q3"], q(xs, 0.75), 1e-6)


def test_view_questions(spark, world):
    d, _, v, _ = world
    by_cat = defaultdict(list)
    for r in v:
        by_cat[(r["category"], r["sub_category"])].append(r)
    got = {(r["category"], r["sub_category"]): r.asDict() for r in warehouse.price_by_category(spark, d).collect()}
    for k, rows in by_cat.items():
        prices = [r["selling_price"] for r in rows if r["selling_price"] is not None]
        g = got[k]
        assert g["n_products"] == len(rows)
        assert close(g["avg_selling_price"], mean(prices)) and close(g["median_selling_price"], median(prices))
        assert g["min_price"] == (min(prices) if prices else None)
    # top lists
    rated = [r for r in v if r["has_rating"]]
    want = sorted(rated, key=lambda r: (-r["avg_rating"], -(r["selling_price"] if r["selling_price"] is not None else float("inf")),
                                        r["product_id"]))[:10]
    assert [r["product_id"] for r in warehouse.top_rated_products(spark, d).orderBy("rank").collect()] == [r["product_id"] for r in want]
    want = sorted(v, key=lambda r: (r["selling_price"] is None, -(r["selling_price"] or 0), r["product_id"]))[:10]
    assert [r["product_id"] for r in warehouse.most_expensive_products(spark, d).orderBy("rank").collect()] == [r["product_id"] for r in want]
    disc = [r for r in v if r["effective_discount_pct"] is not None]
    want = sorted(disc, key=lambda r: (-r["effective_discount_pct"], r["product_id"]))[:10]
    assert [r["product_id"] for r in warehouse.most_discounted_products(spark, d).orderBy("rank").collect()] == [r["product_id"] for r in want]
    # leaders and shares
    counts = Counter((r["category"], r["brand_name"]) for r in v if r["brand_name"] != "Unknown")
    lead = {}
    for (cat, b), n in counts.items():
        if cat not in lead or (-n, b) < (-lead[cat][1], lead[cat][0]):
            lead[cat] = (b, n)
    got = {r["category"]: (r["brand_name"], r["n_products"]) for r in warehouse.leading_brand_by_department(spark, d).collect()}
    assert got == lead
    dept = Counter(r["category"] for r in v)
    got = {r["category"]: (r["n_products"], r["pct"]) for r in warehouse.department_share(spark, d).collect()}
    assert all(got[c][0] == n and close(got[c][1], 100 * n / len(v)) for c, n in dept.items())
    share = warehouse.discounted_share(spark, d).first()
    assert close(share["pct_with_discount"], 100 * sum(r["discount_pct"] is not None for r in v) / len(v))
    assert close(share["pct_effectively_discounted"], 100 * sum((r["effective_discount_pct"] or 0) > 0 for r in v) / len(v))
    sellers = Counter(r["seller_name"] for r in v if r["seller_name"] != "Unknown")
    want = [s for s, _ in sorted(sellers.items(), key=lambda kv: (-kv[1], kv[0]))[:10]]
    assert [r["seller_name"] for r in warehouse.largest_sellers(spark, d).orderBy("rank").collect()] == want
    rb = defaultdict(list)
    for r in v:
        if r["has_rating"]:
            rb[r["brand_name"]].append(r["avg_rating"])
    got = {r["brand_name"]: r["avg_rating"] for r in warehouse.rating_by_brand(spark, d).collect()}
    assert set(got) == {b for b, xs in rb.items() if len(xs) >= 10}
    assert all(close(got[b], mean(rb[b])) for b in got)
    dom = warehouse.filter_domains(spark, d).first()
    assert dom["brands"] == sorted({r["brand_name"] for r in v})
    prices = [r["selling_price"] for r in v if r["selling_price"] is not None]
    assert (dom["price_lo"], dom["price_hi"]) == (int(min(prices)), int(max(prices)))
