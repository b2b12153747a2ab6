"""Dense file-order index, per-group ordinals and the explorer's sort (made-up rows)."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.operators import explorer as ex
from vitrine.session import Stash
from vitrine.sources import landing


def test_dense_index_matches_row_number(spark):
    # one "file" holds most rows, as a hot landing file would
    rows = [("f-hot", i) for i in range(300)] + [(f"f-{i % 7}", i) for i in range(50)]
    df = spark.createDataFrame(rows, "src_file string, line_no long")
    stash = Stash(spark)
    tagged = stash.put("t", landing.range_sorted(df, ["src_file", "line_no"], 5))
    got = {(r["src_file"], r["line_no"]): r["src_index"] for r in landing.attach_dense_index(tagged).collect()}
    want = {(r["src_file"], r["line_no"]): r["rn"] - 1 for r in df.withColumn(
        "rn", F.row_number().over(Window.orderBy("src_file", "line_no"))).collect()}
    assert got == want


def test_group_ordinal(spark):
    rows = [(g, i) for g in (1, 2, 3) for i in range(40 * g)]
    df = spark.createDataFrame(rows, "g long, x long")
    stash = Stash(spark)
    tagged = stash.put("g", landing.range_sorted(df, [F.col("g").asc(), F.col("x").desc()], 4))
    got = sorted((r["g"], r["x"], r["ordinal"]) for r in landing.attach_group_ordinal(tagged, ["g"]).collect())
    want = sorted((r["g"], r["x"], r["o"]) for r in df.withColumn(
        "o", F.row_number().over(Window.partitionBy("g").orderBy(F.col("x").desc()))).collect())
    assert got == want


CARD_SCHEMA = ("product_id string, title string, brand string, segment string, gender string, selling_price double,"
               " avg_rating double, available boolean")


def test_explorer_filters_sort_and_page(spark):
    cards = spark.createDataFrame([
        ("p1", "apple shirt", "Zed", "Tops", "Men", 450.0, 4.5, True),
        ("p2", "Banana Shirt", "Abe", "Tops", "Women", 500.0, None, True),
        ("p3", None, "Abe", "Tops", "Men", None, 3.0, False),
        ("p4", "cherry kurta", "abe", "Kurtas", "Women", 1500.0, 4.0, True),
    ], CARD_SCHEMA)
    req_schema = ("query_id long, search_text string, brand string, sub_category string, gender string, min_rating int,"
                  " stock string, price_preset string, price_min double, price_max double, sort_key string,"
                  " sort_desc boolean, page int")
    reqs = spark.createDataFrame([
        (1, None, None, None, None, None, None, None, None, None, "title", False, 1),
        (2, "  SHIRT ", None, None, None, None, None, "0-500", None, None, "price", True, 1),
        (3, None, None, "Tops", None, 4, "in", None, None, None, None, False, 1),
        (4, None, None, None, None, None, None, None, None, None, "rating", True, 2),
    ], req_schema)
    sel = ex.explorer_selection(cards, reqs)
    out = {}
    for r in ex.explorer_results(sel, reqs).collect():
        out.setdefault(r["query_id"], []).append((r["position"], r["product_id"], r["n_matches"]))
    # NULL title sorts lowest; the root collation puts 'apple' before 'Banana'
    assert [p for _, p, _ in sorted(out[1])] == ["p3", "p1", "p2", "p4"]
    assert [p for _, p, _ in sorted(out[2])] == ["p2", "p1"]
    assert [p for _, p, _ in sorted(out[3])] == ["p1"]
    assert 4 not in out  # page 2 of four rows is empty
