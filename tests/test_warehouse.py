"""The warehouse of a small clean catalog: lookups, publication, SQL views, exports and point lookups. All records are made up."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import listing, make_data_dir
from vitrine.functions.fingerprint import table_fingerprint
from vitrine.functions.ranking import rank_all
from vitrine.operators import views
from vitrine.plans import etl, serving, warehouse
from vitrine.plans.catalog import CatalogBuild, catalog
from vitrine.sources import lookup, releases, sinks

BRANDS = ["Quillfern", "Åre", "ash", "Zinc", "Unknown", ""]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, data_root):
    records = [listing(i, brand=BRANDS[i % 6], seller=f"Shop {'BCA'[i % 3]}", sub_category=["Aprons", "Towels"][i % 2]) for i in range(1, 31)]
    return make_data_dir(spark, tmp_path_factory.mktemp("warehouse"), data_root, records)


def test_lookups_are_numbered_in_code_point_order(spark, folder):
    dims = catalog(spark, folder).dims
    names = lambda table, key, *columns: [tuple(r)[1:] for r in dims[table].select(key, *columns).orderBy(key).collect()]
    assert names("dim_brand", "brand_id", "brand_name") == [("Unknown",), ("Quillfern",), ("Zinc",), ("ash",), ("Åre",)]
    assert names("dim_seller", "seller_id", "seller_name") == [("Unknown",), ("Shop A",), ("Shop B",), ("Shop C",)]
    assert names("dim_category", "category_id", "category", "sub_category") == [("Unknown", "Unknown"), ("Kitchen", "Aprons"), ("Kitchen", "Towels")]
    for name, table in dims.items():  # four tables, each in a folder of its own name
        assert f"/{name}/" in table.inputFiles()[0]
        ids = sorted(r[0] for r in table.select(table.columns[0]).collect())
        assert ids == list(range(len(ids)))


def test_a_release_is_whole_and_repeats_change_nothing(spark, folder, tmp_path):
    target = str(tmp_path)
    first = warehouse.publish_star(spark, folder, target)
    assert {r["published"] for r in first.collect()} == {True} and {r["table_name"]: r["rows"] for r in first.collect()}["fact_products"] == 30
    tables = releases.read_release(spark, target, warehouse.STAR_TABLES)
    assert {n: t.count() for n, t in tables.items()} == {r["table_name"]: r["rows"] for r in first.collect()}
    warehouse.publish_star(spark, folder, target)
    assert releases.released(spark, target).count() == 1


def test_readers_keep_the_old_tables_until_all_new_ones_are_there(spark, tmp_path, monkeypatch):
    target, frame = str(tmp_path), lambda v: spark.createDataFrame([(v,)], "v int")
    assert releases.read_release(spark, target, ["a"]) is None
    releases.release(spark, target, {"a": frame(1), "b": frame(1)})
    write = releases.write_parquet

    def stops(df, path, partition_by=None):
        if path.endswith("/b"):
            raise RuntimeError("stopped")
        return write(df, path, partition_by)

    monkeypatch.setattr(releases, "write_parquet", stops)
    with pytest.raises(RuntimeError):
        releases.release(spark, target, {"a": frame(2), "b": frame(2)})
    assert {t.first()["v"] for t in releases.read_release(spark, target, ["a", "b"]).values()} == {1}
    monkeypatch.undo()
    releases.release(spark, target, {"a": frame(2), "b": frame(2)})
    assert {t.first()["v"] for t in releases.read_release(spark, target, ["a", "b"]).values()} == {2}
    assert [r["number"] for r in releases.released(spark, target).orderBy("number").collect()] == [1, 2]


def test_a_blocked_refresh_leaves_the_warehouse_and_its_views(spark, tmp_path, data_root):
    folder = make_data_dir(spark, tmp_path, data_root, [listing(i) for i in range(1, 6)])
    assert tuple(warehouse.refresh_warehouse(spark, folder).first()) == (5, 5, 5, 0, 0, True)
    make_data_dir(spark, tmp_path, data_root, [listing(i) for i in range(1, 8)] + [listing(8, actual_price="1")])  # sold above its list price
    row = warehouse.refresh_warehouse(spark, folder).first()
    assert (row["products"], row["promoted"]) == (8, False) and row["failed_checks"] > 0 and row["broken_rules"] > 0
    assert spark.sql("SELECT total_products FROM vw_catalog_summary").first()[0] == 5
    out = f"{warehouse.warehouse_folder(spark, folder)}/latest-run"
    assert spark.read.parquet(f"{out}/products").count() == 8 and spark.read.json(f"{out}/quality_report").filter("run_failed").count() == 39


def test_views_answer_sql_from_the_input_asked_last(spark, folder, tmp_path, data_root):
    other = make_data_dir(spark, tmp_path, data_root, [listing(1), listing(2, average_rating="")])
    for source, products, rated in ((folder, 30, 30), (other, 2, 1), (folder, 30, 30)):
        rows = {r["view_name"]: r["n_rows"] for r in warehouse.register_views(spark, source).collect()}
        assert set(rows) == {views.BASE_VIEW, *views.VIEWS} and len(rows) == 15
        assert (rows["vw_product"], rows["vw_most_expensive_products"], rows["vw_top_rated_products"], rows["vw_catalog_summary"]) == (products, products, rated, 1)
    assert spark.sql("SELECT product_id FROM vw_most_expensive_products WHERE rank = 1").first()[0] == catalog(spark, folder).products.orderBy(F.col("selling_price").desc(), "product_id").first()["product_id"]
    assert {r[0] for r in spark.sql("SELECT brand_name FROM vw_rating_by_brand").collect()} == {"Quillfern", "Åre", "ash", "Zinc", "Unknown"}


def test_ranks_of_all_rows_equal_a_sort(spark):
    rows = [(i, [None, 3.0, 7.5, 7.5][i % 4], i % 3) for i in range(40)]
    df = spark.createDataFrame(rows, "id int, price double, stars int").repartition(4)
    got = rank_all(df, [F.col("stars").desc(), F.col("price").desc_nulls_last(), F.col("id").asc()], ["stars", "price"]).orderBy("rank").collect()
    want = sorted(rows, key=lambda r: (-r[2], r[1] is None, -(r[1] or 0), r[0]))
    assert [(r["rank"], r["id"]) for r in got] == [(i, r[0]) for i, r in enumerate(want, 1)]


def test_exports_report_what_they_wrote_and_read_back_the_same(spark, tmp_path, data_root):
    odd = listing(1, title='  Tab\t "quoted", back\\slash\nnew  line é ', description=" x ", product_details=[{"a,b": 'c"d'}, {" e ": "\\"}])
    folder = make_data_dir(spark, tmp_path, data_root, [odd, listing(2), listing(3, pid=odd["pid"])])
    found = {r["table_name"]: r for r in etl.export_tables(spark, folder, str(tmp_path / "out")).collect()}
    assert {n: (r["n_rows"], r["n_columns"]) for n, r in found.items()}["listings"] == (3, len(catalog(spark, folder).listings.columns))
    assert found["products"]["n_rows"] == 2 and os.path.isdir(tmp_path / "out/products/csv")
    written = sinks.write_parquet(spark.range(0), str(tmp_path / "none"))
    assert (written.rows, written.columns) == (0, 1)


def test_a_large_csv_table_is_not_one_file(spark, tmp_path):
    table = spark.range(0, 2 * sinks.ROWS_PER_CSV_FILE + 1, 1, 1)
    assert sinks.write_csv(table, str(tmp_path / "t")).rows == table.count()
    assert len(list((tmp_path / "t").glob("*.csv"))) == 3
    assert sinks.read_csv(spark, str(tmp_path / "t"), table.schema).agg(F.count_distinct("id")).first()[0] == table.count()


def test_a_fingerprint_ignores_order_and_sees_every_change(spark):
    rows = [(1, "a", None), (1, None, "a"), (2, "b", "c"), (2, "b", "c")]
    mark = lambda r: table_fingerprint(spark.createDataFrame(r, "i int, x string, y string"), "t").first()["fingerprint"]
    assert mark(rows) == mark(rows[::-1])
    assert len({mark(rows), mark(rows[:3]), mark([rows[0], rows[0], *rows[2:]]), mark([(1, "a", ""), *rows[1:]]), mark([])}) == 5


def test_point_lookups(spark, folder, tmp_path):
    c = CatalogBuild(spark, folder)
    product = c.products.orderBy("product_id").first()
    requests = [(1, f" {product['product_id']} ", "Zinc", "Towels"), (2, "no such", "zinc", None), (3, None, " ", "towels")]
    spark.createDataFrame(requests, "query_id long, search_text string, brand string, sub_category string").write.mode("overwrite").parquet(f"{folder}/explorer_queries.parquet")
    got = {(r["query_id"], r["kind"]): r for r in serving.lookup_entities(spark, folder).collect()}
    assert {k: r["found"] for k, r in got.items()} == {(1, "product"): True, (1, "brand"): True, (1, "segment"): True, (2, "product"): False, (2, "brand"): False, (3, "segment"): False}
    assert tuple(got[1, "product"])[4:] == (1, product["selling_price"], product["avg_rating"]) and tuple(got[2, "brand"])[4:] == (None, None, None)
    assert got[1, "brand"]["products"] == 5 and got[1, "segment"]["products"] == 15


def test_a_looked_up_key_lies_in_one_row_group(spark, tmp_path):
    path = str(tmp_path)
    lookup.write_lookup(spark.range(40_000).select(F.concat(F.lit("k"), F.sha1(F.col("id").cast("string"))).alias("k"), "id"), "k", path, group_bytes=100_000)
    groups = [pq.ParquetFile(f"{path}/{f}").metadata for f in os.listdir(path) if f.endswith(".parquet")]
    ranges = [(m.row_group(i).column(0).statistics.min, m.row_group(i).column(0).statistics.max) for m in groups for i in range(m.num_row_groups)]
    wanted = lookup.find(spark, path, "k", spark.range(1).select(F.concat(F.lit("k"), F.sha1(F.lit("77")))))
    key = wanted.first()["k"]
    assert len(ranges) > 8 and sum(low <= key <= high for low, high in ranges) == 1
    assert "PushedFilters: [IsNotNull(k), EqualTo(k," in wanted._jdf.queryExecution().toString() or "In(k" in wanted._jdf.queryExecution().toString()
    many = spark.range(1500).select(F.concat(F.lit("k"), F.sha1(F.col("id").cast("string"))))  # more than are named one by one
    assert lookup.find(spark, path, "k", many).count() == 1500


def test_exported_selections_have_a_folder_for_every_request(spark, folder, tmp_path, data_root):
    d = make_data_dir(spark, tmp_path, data_root, [listing(i) for i in range(1, 5)])
    rows = serving.export_selection(spark, d).groupBy("query_id").count().collect()
    out = catalog(spark, d).stash.path("out/export_selection").removeprefix("file:")
    asked = {r[0] for r in spark.read.parquet(f"{d}/explorer_queries.parquet").select("query_id").collect()}
    assert {int(f.split("=")[1]) for f in os.listdir(out) if f.startswith("query_id=")} == asked and len(rows) < len(asked)
    empty = sorted(asked - {r["query_id"] for r in rows})[0]
    text = [open(f"{out}/query_id={empty}/{f}").read() for f in os.listdir(f"{out}/query_id={empty}") if f.startswith("part")]
    assert text == ["ordinal,product_id,title,brand,segment,gender,price,mrp,rating,available\n"]


def test_insights_are_those_that_exceed_their_limits(spark, folder):
    got = [tuple(r) for r in serving.catalog_insights(spark, folder).collect()]
    p = catalog(spark, folder).products.collect()
    upper = round(100 * sum(r["price_band"] in ("premium", "luxury") for r in p) / len(p), 1)
    assert [g[0] for g in got] == list(range(1, len(got) + 1)) and len(got) <= 6 and all(g[3] > g[4] for g in got)
    assert [g[3] for g in got if g[1] == "upper_price_bands"] == [upper] and json.dumps(got)
