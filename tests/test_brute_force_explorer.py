"""Explorer requests answered in plain Python over the product cards equal the Spark answers."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from vitrine.plans import serving
from vitrine.plans.catalog import catalog

PRESETS = {"0-500": (0, 500), "500-1500": (500, 1500), "1500-4000": (1500, 4000), "4000+": (4000, math.inf)}


def selected(cards, q):
    text = (q["search_text"] or "").strip().lower()
    out = []
    for c in cards:
        if text and not (text in (c["title"] or "").lower() or text in (c["brand"] or "").lower()):
            continue
        if q["brand"] is not None and c["brand"] != q["brand"]:
            continue
        if q["sub_category"] is not None and c["segment"] != q["sub_category"]:
            continue
        if q["gender"] is not None and c["gender"] != q["gender"]:
            continue
        if q["price_min"] is not None or q["price_max"] is not None:
            lo, hi = q["price_min"] or 0, q["price_max"] if q["price_max"] is not None else math.inf
        elif q["price_preset"] is not None:
            lo, hi = PRESETS[q["price_preset"]]
        else:
            lo = hi = None
        if lo is not None and (c["selling_price"] is None or not lo <= c["selling_price"] <= hi):
            continue
        if q["min_rating"] is not None and (c["avg_rating"] is None or c["avg_rating"] < q["min_rating"]):
            continue
        if q["stock"] == "in" and not c["available"] or q["stock"] == "out" and c["available"]:
            continue
        out.append(c)
    return out


@pytest.fixture(scope="module")
def world(spark, data_root):
    d = f"{data_root}/sf0.001"
    c = catalog(spark, d)
    return d, [r.asDict() for r in c.cards.collect()], [r.asDict() for r in c.table("explorer_queries").collect()]


def test_matches_and_numeric_pages(spark, world):
    d, cards, reqs = world
    res = {}
    for r in serving.explorer_results(spark, d).collect():
        res.setdefault(r["query_id"], []).append(r)
    for q in reqs:
        sel = selected(cards, q)
        rows = sorted(res.get(q["query_id"], []), key=lambda r: r["position"])
        assert all(r["n_matches"] == len(sel) for r in rows)
        start = (q["page"] - 1) * 15
        assert len(rows) == max(0, min(15, len(sel) - start))
        key = {"price": "selling_price", "rating": "avg_rating"}.get(q["sort_key"])
        if key:
            nulls = [c for c in sel if c[key] is None]
            vals = sorted((c for c in sel if c[key] is not None), key=lambda c: (-c[key], c["product_id"]) if q["sort_desc"]
                          else (c[key], c["product_id"]))
            order = vals + sorted(nulls, key=lambda c: c["product_id"]) if q["sort_desc"] else sorted(
                nulls, key=lambda c: c["product_id"]) + vals
            assert [r["product_id"] for r in rows] == [c["product_id"] for c in order[start:start + 15]]


def test_rating_histogram_and_search(spark, world):
    d, cards, reqs = world
    hist = {(r["query_id"], r["bin_no"]): r["n"] for r in serving.explorer_rating_histogram(spark, d).collect()}
    for q in reqs:
        sel = selected(cards, q)
        want = Counter(min(int(c["avg_rating"] / 0.5), 10) + 1 for c in sel if c["avg_rating"] is not None)
        for b in range(1, 11):
            assert hist[(q["query_id"], b)] == want.get(b, 0)
        assert hist.get((q["query_id"], 11), 0) == want.get(11, 0)
        assert (want.get(11, 0) > 0) == ((q["query_id"], 11) in hist)
    search = {}
    for r in serving.catalog_search(spark, d).collect():
        search.setdefault((r["query_id"], r["kind"]), []).append((r["ordinal"], r["value"]))
    for q in reqs:
        text = (q["search_text"] or "").strip().lower()
        want = sorted(c["product_id"] for c in cards if not text or text in (c["title"] or "").lower()
                      or text in (c["brand"] or "").lower())[:12]
        assert [v for _, v in sorted(search.get((q["query_id"], "product"), []))] == want
