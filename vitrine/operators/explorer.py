"""The product explorer: saved explorer requests answered over the product cards.

A request filters cards by text, brand, segment, gender, price, rating and
stock, sorts by one key and returns a page.  Requests find their cards through
the indexes of `search_index`; each report is then grouped by query_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.blocks import join_in_blocks
from vitrine.functions.labels import pct
from vitrine.functions.text import strip_ws
from vitrine.functions.ranking import top_k_per_group
from vitrine.operators.search_index import GRAM, join_by_condition, price_bin, price_bins

PAGE_SIZE = 15
PRESETS = {"0-500": (0.0, 500.0), "500-1500": (500.0, 1500.0), "1500-4000": (1500.0, 4000.0), "4000+": (4000.0, None)}
SORT_KEYS = {"title": "title", "brand": "brand", "segment": "segment", "price": "selling_price", "rating": "avg_rating"}
TEXT_KEYS = {"title", "brand", "segment"}
SEARCH_PRODUCTS = 12
SEARCH_BRANDS = 60


def search_term(c: Column) -> Column:
    return F.lower(strip_ws(F.coalesce(c, F.lit(""))))


def _matches_text(q: Column) -> Column:
    hit = F.coalesce(F.contains(F.lower(F.col("title")), q), F.lit(False)) | F.coalesce(
        F.contains(F.lower(F.col("brand")), q), F.lit(False))
    return (q == "") | hit


def explorer_selection(cards: DataFrame, requests: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """(query_id, sort_key, sort_desc, page, card columns...) for every card each request selects.

    `candidates` (_term, product_id) lists the products that may hold a search term of three letters or more;
    without it, every text is tested.
    """
    r = requests.select(
        "query_id", F.col("search_text").alias("_text"), F.col("brand").alias("_brand"),
        F.col("sub_category").alias("_segment"), F.col("gender").alias("_gender"), F.col("min_rating").alias("_min_rating"),
        F.col("stock").alias("_stock"), F.col("price_preset").alias("_preset"), F.col("price_min").alias("_pmin"),
        F.col("price_max").alias("_pmax"), F.coalesce(F.col("sort_key"), F.lit("title")).alias("sort_key"),
        "sort_desc", "page", search_term(F.col("search_text")).alias("_term"),
    )
    explicit = F.col("_pmin").isNotNull() | F.col("_pmax").isNotNull()
    lo = F.when(explicit, F.coalesce(F.col("_pmin"), F.lit(0.0)))
    hi = F.when(explicit, F.coalesce(F.col("_pmax"), F.lit(float("inf"))))
    for name, (plo, phi) in PRESETS.items():
        lo = lo.when(F.col("_preset") == name, F.lit(plo))
        hi = hi.when(F.col("_preset") == name, F.lit(phi if phi is not None else float("inf")))
    price = F.col("selling_price")
    price_ok = lo.isNull() | (price.isNotNull() & (price >= lo) & (price <= hi))
    cond = (
        _matches_text(F.col("_term"))
        & (F.col("_brand").isNull() | (F.col("brand") == F.col("_brand")))
        & (F.col("_segment").isNull() | (F.col("segment") == F.col("_segment")))
        & (F.col("_gender").isNull() | (F.col("gender") == F.col("_gender")))
        & (F.col("_min_rating").isNull() | F.coalesce(F.col("avg_rating") >= F.col("_min_rating"), F.lit(False)))
        & (F.col("_stock").isNull() | ((F.col("_stock") == "in") & F.col("available")) | ((F.col("_stock") == "out") & ~F.col("available")))
        & price_ok
    )
    # A term of three letters or more goes through the text index, all else through the other conditions.
    indexed = F.length("_term") >= GRAM if candidates is not None else F.lit(False)
    one = lambda c: F.when(F.col(c).isNotNull(), F.array(c))
    ways = [(one("_brand"), F.col("brand")), (one("_segment"), F.col("segment")), (F.when(lo.isNotNull(), price_bins(lo, hi)), price_bin(price)), (one("_gender"), F.col("gender"))]
    sel = join_by_condition(cards, r.filter(~indexed), "query_id", ways, cond)
    if candidates is not None:
        sel = sel.unionByName(cards.join(candidates, "product_id").join(r.filter(indexed), "_term").filter(cond))
    return sel.drop("_term", "_text", "_brand", "_segment", "_gender", "_min_rating", "_stock", "_preset", "_pmin", "_pmax")


def sort_order() -> list[Column]:
    """Per-request ordering: only the request's own key is non-NULL, so the others are constant.

    NULL sorts lowest (first ascending, last descending); text compares under the
    Unicode root collation; ties go to product_id ascending.
    """
    order = []
    for key, col in SORT_KEYS.items():
        value = F.collate(F.col(col), "UNICODE") if key in TEXT_KEYS else F.col(col).cast("double")
        active = F.col("sort_key") == key
        order += [
            F.when(active & ~F.col("sort_desc"), value).asc_nulls_first(),
            F.when(active & F.col("sort_desc"), value).desc_nulls_last(),
        ]
    return order + [F.col("product_id").asc()]


def explorer_results(sel: DataFrame, requests: DataFrame) -> DataFrame:
    max_page = requests.agg(F.max("page")).first()[0] or 1
    limit = int(max_page) * PAGE_SIZE
    n = sel.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_matches"))
    ranked = top_k_per_group(sel, ["query_id"], sort_order(), limit, "_rn")
    page = ranked.filter(
        (F.col("_rn") > (F.col("page") - 1) * PAGE_SIZE) & (F.col("_rn") <= F.col("page") * PAGE_SIZE))
    return page.join(n, "query_id").select(
        "query_id", (F.col("_rn") - (F.col("page") - 1) * PAGE_SIZE).cast("int").alias("position"), "product_id",
        "n_matches")


def explorer_rating_histogram(sel: DataFrame, requests: DataFrame, width: float = 0.5, top: float = 5.0) -> DataFrame:
    nb = int(round(top / width))
    rated = sel.filter(F.col("avg_rating").isNotNull()).select(
        "query_id", F.least(F.floor(F.col("avg_rating") / width), F.lit(nb)).cast("int").alias("b"))
    counts = rated.groupBy("query_id", "b").agg(F.count(F.lit(1)).alias("n"))
    grid = requests.select("query_id", F.explode(F.sequence(F.lit(0), F.lit(nb - 1))).alias("b"))
    fixed = grid.join(counts, ["query_id", "b"], "left").select(
        "query_id", "b", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    overflow = counts.filter(F.col("b") == nb)
    label = F.when(F.col("b") == nb, F.lit(f"{top:g}+")).otherwise(
        F.concat(F.format_number(F.col("b") * width, 1), F.lit("-"), F.format_number((F.col("b") + 1) * width, 1)))
    return fixed.unionByName(overflow).select(
        "query_id", (F.col("b") + 1).cast("int").alias("bin_no"), label.alias("label"), "n")


def price_five_number(cards: DataFrame) -> DataFrame:
    priced = cards.filter(F.col("selling_price").isNotNull())
    g = priced.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("selling_price").alias("min"),
        F.percentile("selling_price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.max("selling_price").alias("max"),
        F.avg("selling_price").alias("avg_price"),
        F.avg("avg_rating").alias("avg_rating"),
        F.count("avg_rating").alias("rated"),
    )
    return g.select(
        "segment", "n", F.col("min").cast("double").alias("min"), F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), F.col("max").cast("double").alias("max"),
        "avg_price", "avg_rating", "rated", pct(F.col("rated"), F.col("n")).alias("coverage_pct"))


def facet_counts(cards: DataFrame) -> DataFrame:
    long = cards.select(F.explode(F.array(
        F.struct(F.lit("brand").alias("facet"), F.col("brand").alias("value")),
        F.struct(F.lit("segment").alias("facet"), F.col("segment").alias("value")),
        F.struct(F.lit("gender").alias("facet"), F.col("gender").alias("value")),
    )).alias("f")).select("f.*").filter(F.col("value").isNotNull())
    return long.groupBy("facet", "value").agg(F.count(F.lit(1)).alias("n"))


def catalog_search(cards: DataFrame, brand_names: DataFrame, requests: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per request: the first 12 matching products by id and the first 60 matching brands by name.

    Equal search terms are answered once; `candidates` is as for `explorer_selection`.
    """
    q = requests.select("query_id", search_term(F.col("search_text")).alias("_q"))
    shown, terms = cards.select("product_id", "title", "brand"), q.select("_q").distinct()
    short = join_in_blocks(shown, terms.filter(F.length("_q") < GRAM), "_q", _matches_text(F.col("_q")))
    long = shown.join(candidates.withColumnRenamed("_term", "_q"), "product_id").filter(_matches_text(F.col("_q")))
    first = top_k_per_group(short.unionByName(long.select(short.columns)), ["_q"], [F.col("product_id").asc()], SEARCH_PRODUCTS, "ordinal")
    products = first.join(q, "_q")
    p = products.select(
        "query_id", F.lit("product").alias("kind"), "ordinal", F.col("product_id").alias("value"))
    brands = brand_names.select(F.col("brand").alias("value")).distinct().join(
        F.broadcast(q), (F.col("_q") == "") | F.contains(F.lower(F.col("value")), F.col("_q")))
    b = top_k_per_group(brands, ["query_id"], [F.col("value").asc()], SEARCH_BRANDS, "ordinal").select(
        "query_id", F.lit("brand").alias("kind"), "ordinal", "value")
    return p.unionByName(b)


def product_positioning(cards: DataFrame) -> DataFrame:
    seg = cards.groupBy("segment").agg(F.avg("selling_price").alias("_seg_price"), F.avg("avg_rating").alias("_seg_rating"))
    brand = cards.groupBy("brand").agg(F.avg("selling_price").alias("_brand_price"))

    def rel(x: str, m: str) -> Column:
        return F.when(F.col(x).isNull() | F.col(m).isNull(), F.lit(None).cast("double")).when(
            F.col(m) == 0, F.lit(0.0)).otherwise((F.col(x) / F.col(m) - 1) * 100)

    j = cards.select("product_id", "segment", "brand", "selling_price", "avg_rating").join(seg, "segment", "left").join(
        brand, "brand", "left")
    return j.select("product_id", rel("selling_price", "_seg_price").alias("price_vs_segment"),
                    rel("selling_price", "_brand_price").alias("price_vs_brand"),
                    rel("avg_rating", "_seg_rating").alias("rating_vs_segment"))


def approx_segment_price_quantiles(cards: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles with rank error at most n/accuracy per segment (bounded memory per group)."""
    priced = cards.filter(F.col("selling_price").isNotNull())
    g = priced.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("selling_price", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return g.select("segment", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def title_label(c: Column, keep: int = 47, longest: int = 48) -> Column:
    return F.when(F.length(c) > longest, F.concat(F.left(c, F.lit(keep)), F.lit("…"))).otherwise(c)

