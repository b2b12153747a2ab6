"""Market analytics against SQL and plain Python over the same layers, and on made-up crawls."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import listing, make_data_dir
from vitrine.operators import market
from vitrine.operators.warehouse_sql import REPORTS
from vitrine.plans import etl, serving, warehouse
from vitrine.plans import market as jobs
from vitrine.plans.catalog import catalog


@pytest.fixture(scope="module")
def layers(spark, tmp_path_factory, data_root):
    """The layers of the small test data as DuckDB views."""
    folder, out = f"{data_root}/sf0.001", tmp_path_factory.mktemp("layers")
    c, db = catalog(spark, folder), duckdb.connect()
    for name, df in {"vw_product": c.view, "products": c.products, "product_attributes": c.product_attributes}.items():
        df.write.parquet(f"{out}/{name}")
        db.sql(f"CREATE VIEW {name} AS SELECT * FROM '{out}/{name}/*.parquet'")
    return folder, c, db


def same(got, want) -> None:
    key = lambda r: tuple((x is None, str(round(x, 6) if isinstance(x, float) else x)) for x in r)
    got, want = sorted(map(tuple, got), key=key), sorted(want, key=key)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert all(x == y or (isinstance(x, float) and math.isclose(x, y, rel_tol=1e-9)) for x, y in zip(a, b)), (a, b)


@pytest.mark.parametrize("job,sql", [
    (jobs.brand_leaderboard, market.BRAND_LEADERBOARD_SQL), (jobs.seller_scorecard, market.SELLER_SCORECARD_SQL), (jobs.brand_concentration, market.BRAND_CONCENTRATION_SQL),
    (jobs.brand_seller_competition, market.BRAND_SELLER_COMPETITION_SQL), (jobs.content_completeness, market.CONTENT_COMPLETENESS_SQL), (jobs.attribute_usage_by_category, market.ATTRIBUTE_USAGE_SQL)],
    ids=lambda x: getattr(x, "__name__", "sql"))
def test_reports_equal_sql(spark, layers, job, sql):
    folder, _, db = layers
    got = job(spark, folder)
    same(got.collect(), db.sql(f"SELECT {', '.join(got.columns)} FROM ({sql})").fetchall())


@pytest.mark.parametrize("name", list(REPORTS))
def test_warehouse_reports_equal_sql(spark, layers, name):
    folder, _, db = layers
    got = getattr(warehouse, name)(spark, folder)
    want = db.sql(REPORTS[name])
    assert got.columns == want.columns
    same(got.collect(), [tuple(float(x) if isinstance(x, Decimal) else x for x in r) for r in want.fetchall()])


def test_correlations(spark, layers):
    folder, c, _ = layers
    rows = c.products.collect()
    got = {(r["category"], r["pair"]): (r["n"], r["correlation"]) for r in jobs.measure_correlations(spark, folder).collect()}
    fields = {"price_rating": ("selling_price", "avg_rating"), "discount_stockout": ("effective_discount_pct", "is_out_of_stock")}
    for category in {r["category"] for r in rows}:
        for pair, (a, b) in fields.items():
            xy = [(float(r[a]), float(r[b])) for r in rows if r["category"] == category and r[a] is not None and r[b] is not None]
            x, y = zip(*xy) if xy else ((), ())
            want = statistics.correlation(x, y) if len(set(x)) > 1 and len(set(y)) > 1 else None
            n, found = got[category, pair]
            assert n == len(xy) and (found is None) == (want is None) and (want is None or abs(found - want) < 1e-4)


def test_every_setting_of_the_filters(spark, layers):
    folder, c, _ = layers
    want = defaultdict(list)
    for r in c.cards.collect():
        values = (r["brand"], r["segment"], r["gender"], r["price_band"], "in" if r["available"] else "out")
        for mask in range(32):
            setting = tuple(v if mask >> i & 1 else "all" for i, v in enumerate(values))
            if None not in setting:
                want[setting].append(r)
    got = {tuple(r)[:5]: r for r in jobs.analytics_cube(spark, folder).collect()}
    assert set(got) == set(want)
    for setting, rows in want.items():
        prices, ratings = ([r[k] for r in rows if r[k] is not None] for k in ("selling_price", "avg_rating"))
        r = got[setting]
        assert (r["n_products"], r["rated_products"]) == (len(rows), len(ratings))
        assert r["median_price"] == (statistics.median(prices) if prices else None)
        assert r["avg_price"] == pytest.approx(statistics.fmean(prices) if prices else None)


def test_facets_count_what_a_request_leaves(spark, layers):
    folder, c, _ = layers
    attributes, want = defaultdict(set), defaultdict(set)
    for r in c.product_attributes.collect():
        attributes[r["product_id"]].add((r["attr_key"], r["attr_value"]))
    for r in serving.explorer_cards(spark, folder).collect():
        for key, value in attributes[r["product_id"]]:
            want[r["query_id"], key, value].add(r["product_id"])
            want[r["query_id"], key].add(r["product_id"])
    got = {tuple(r)[:3]: (r["n_products"], r["key_products"]) for r in jobs.faceted_search(spark, folder).collect()}
    assert got == {k: (len(v), len(want[k[:2]])) for k, v in want.items() if len(k) == 3}


def plain_changes(rows: list) -> list[tuple]:
    seen, out = set(), []
    by_product = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["src_index"]):
        if r["crawled_at"] is not None and (r["product_id"], r["listing_id"], r["crawled_at"]) not in seen:
            seen.add((r["product_id"], r["listing_id"], r["crawled_at"]))
            by_product[r["product_id"]].append(r)
    for own in by_product.values():
        price = stock = None
        for r in sorted(own, key=lambda r: (r["crawled_at"], r["src_index"])):
            at = (r["src_file"], r["line_no"])
            if r["selling_price"] is not None and price not in (None, r["selling_price"]):
                out.append((*at, "price", price, r["selling_price"]))
            if stock is not None and r["is_out_of_stock"] != stock:
                out.append((*at, "sold_out" if r["is_out_of_stock"] else "restocked", None, None))
            price, stock = r["selling_price"] if r["selling_price"] is not None else price, r["is_out_of_stock"]
    return out


def test_changes_of_products_over_days(spark, layers, tmp_path, data_root):
    steps = [("05/09/2025, 10:00:00", "900", False), ("05/09/2025, 10:00:00", "900", False), ("05/09/2025, 09:00:00", "800", True), ("07/09/2025, 08:00:00", "", True), ("09/09/2025, 08:00:00", "950", False),
             ("06/09/2025, 08:00:00", "900", False), ("", "1", True), ("09/09/2025, 07:00:00", "900", True)]
    crawls = [listing(i, pid="ONE", crawled_at=at, selling_price=price, out_of_stock=out) for i, (at, price, out) in enumerate(steps, 1)]
    made = make_data_dir(spark, tmp_path, data_root, [*crawls, crawls[2], listing(50)])
    for folder in (made, layers[0]):
        rows = catalog(spark, folder).listings.collect()
        got = [(r["src_file"], r["line_no"], r["change"], r["old_price"], r["new_price"]) for r in jobs.track_product_changes(spark, folder).collect()]
        same(got, plain_changes(rows))
        assert got


def test_a_finished_run_is_read_back_by_path(spark, tmp_path, data_root):
    folder = make_data_dir(spark, tmp_path, data_root, [listing(1), listing(2), "not a record"])
    report = etl.run_etl(spark, folder, str(tmp_path / "run")).first()
    tables = etl.read_run(spark, str(tmp_path / "run"))
    assert tables["run_report"].first() == report and {n: t.count() for n, t in tables.items() if n != "run_report"} == {
        "listings": 2, "listing_attributes": 4, "quarantine": 1, "attribute_key_map": 2}


def test_serving_documents_hold_their_parts(spark, tmp_path, data_root):
    folder = make_data_dir(spark, tmp_path, data_root, [listing(i) for i in range(1, 8)])
    serving.write_serving_marts(spark, folder, str(tmp_path / "marts"))
    overview = spark.read.json(f"{tmp_path}/marts/overview").first()
    assert [b["brand"] for b in overview["top_brands"]] == ["Quillfern"] and overview["top_brands"][0]["products"] == 7
    assert [x["segment"] for x in overview["segment_summary"]] == ["Aprons"] and sum(b["n"] for b in overview["price_histogram"]) == 7
    quality = spark.read.json(f"{tmp_path}/marts/quality").first()
    assert len(quality["checks"]) == 39 and (quality["totals"]["products"], quality["totals"]["rejected"]) == (7, 0)


def test_ranks_inside_value_ranges(spark):
    from vitrine.functions.ranking import values_at_ranks

    values = [(g, float(v * v % 977), 1 + v % 3) for g in "ab" for v in range(900)]
    counts = spark.createDataFrame(values, "g string, value double, n long").groupBy("g", "value").agg(F.sum("n").alias("n"))
    flat = sorted(v for g, v, n in values if g == "a" for _ in range(n))
    asked = [1, 2, 700, len(flat) // 2, len(flat) - 1, len(flat)]
    ranks = spark.createDataFrame([(g, str(r), r) for g in "ab" for r in asked], "g string, name string, rank long")
    assert {(r["g"], int(r["name"]), r["value"]) for r in values_at_ranks(counts, ranks, "g").collect()} == {(g, r, flat[r - 1]) for g in "ab" for r in asked}
