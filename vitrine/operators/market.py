"""Market analytics over the catalog: who leads, who sells what, how complete and how connected the data are.

The *_SQL constants state the expected results over the same layers, for the tests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.labels import pct, round_half_up
from vitrine.functions.ranking import top_k
from vitrine.operators.warehouse import as_double, known_brands, mean

BOARDS = {"products": 15, "price": 12, "rating": 12}  # brands on each
BEFORE = (Window.unboundedPreceding, -1)


def n_rows() -> Column:
    """The number of rows."""
    return F.count(F.lit(1))


def brand_leaderboard(view: DataFrame) -> DataFrame:
    """The largest, the dearest and the best-rated known brands: board, ordinal, brand_name, value."""
    values = known_brands(view).groupBy("brand_name").agg(
        n_rows().cast("double").alias("products"), mean("selling_price", 2).alias("price"), mean("avg_rating", 2).alias("rating"))
    return reduce(DataFrame.unionByName, [
        top_k(values.select("brand_name", F.col(board).alias("value")).dropna(), [F.col("value").desc(), F.col("brand_name").asc()], k, "ordinal").select(
            F.lit(board).alias("board"), "ordinal", "brand_name", "value")
        for board, k in BOARDS.items()])


BRAND_LEADERBOARD_SQL = """
WITH b AS (SELECT brand_name, count(*)::DOUBLE AS products, avg(selling_price::DECIMAL(18,2)) AS price, avg(avg_rating::DECIMAL(18,2)) AS rating
           FROM vw_product WHERE brand_id <> 0 GROUP BY brand_name),
v AS (SELECT 'products' AS board, 15 AS k, brand_name, products AS value FROM b UNION ALL SELECT 'price', 12, brand_name, round(price + 1e-9, 2) FROM b
      UNION ALL SELECT 'rating', 12, brand_name, round(rating + 1e-9, 2) FROM b),
r AS (SELECT *, row_number() OVER (PARTITION BY board ORDER BY value DESC, brand_name) AS ordinal FROM v WHERE value IS NOT NULL)
SELECT board, ordinal, brand_name, value FROM r WHERE ordinal <= k
"""


def _ranked_by_size(rows: DataFrame, group: list[str], name: str) -> DataFrame:
    """Adds size_rank by n_products, ties by `name`, and upto, the products of this and all better-ranked rows.

    Only the distinct sizes of a group are counted through in one task; rows of one size follow from there.
    """
    sizes = rows.groupBy(*group, "n_products").agg(n_rows().alias("k"))
    larger = Window.partitionBy(*group).orderBy(F.col("n_products").desc()).rowsBetween(*BEFORE)
    starts = sizes.select(*group, "n_products", F.coalesce(F.sum("k").over(larger), F.lit(0)).alias("ahead"),
                          F.coalesce(F.sum(F.col("k") * F.col("n_products")).over(larger), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(*group, "n_products").orderBy(name))
    return rows.join(starts, [*group, "n_products"]).withColumn("place", within).withColumns(
        {"size_rank": F.col("ahead") + F.col("place"), "upto": F.col("before") + F.col("place") * F.col("n_products")})


def seller_scorecard(view: DataFrame) -> DataFrame:
    """Every known seller's size, brands, price level and stock-outs, with its rank and the share that sellers up to it hold."""
    rows = view.filter("seller_id <> 0").groupBy("seller_id", "seller_name").agg(
        n_rows().alias("n_products"), F.count_distinct(F.when(F.col("brand_id") != 0, F.col("brand_id"))).alias("n_brands"),
        F.avg(as_double("selling_price")).alias("avg_price"), pct(F.count_if("is_out_of_stock"), n_rows()).alias("out_of_stock_pct"))
    total = view.agg(n_rows().alias("total"))  # one row
    return _ranked_by_size(rows, [], "seller_name").crossJoin(total).select(
        "seller_id", "seller_name", "n_products", "n_brands", "avg_price", "out_of_stock_pct", "size_rank", pct(F.col("upto"), F.col("total")).alias("cumulative_pct"))


SELLER_SCORECARD_SQL = """
WITH s AS (SELECT seller_id, seller_name, count(*) AS n_products, count(DISTINCT CASE WHEN brand_id <> 0 THEN brand_id END) AS n_brands,
           avg(selling_price::DOUBLE) AS avg_price, 100.0 * count(*) FILTER (is_out_of_stock) / count(*) AS out_of_stock_pct
           FROM vw_product WHERE seller_id <> 0 GROUP BY ALL)
SELECT *, row_number() OVER w AS size_rank, 100.0 * sum(n_products) OVER w / (SELECT count(*) FROM vw_product) AS cumulative_pct
FROM s WINDOW w AS (ORDER BY n_products DESC, seller_name ROWS UNBOUNDED PRECEDING)
"""


def brand_concentration(view: DataFrame) -> DataFrame:
    """Each known brand's share of the catalog and of every category, ranked, with the share that brands up to it hold."""
    scopes = F.array(F.struct(F.lit("catalog").alias("scope"), F.lit("").alias("category")), F.struct(F.lit("category").alias("scope"), F.col("category").alias("category")))
    counts = view.groupBy("category", "brand_id", "brand_name").agg(n_rows().alias("n")).select(F.inline(scopes), "brand_id", "brand_name", "n")
    group = ["scope", "category"]
    totals = counts.groupBy(*group).agg(F.sum("n").alias("total"))
    rows = known_brands(counts).groupBy(*group, "brand_id", "brand_name").agg(F.sum("n").alias("n_products"))
    return _ranked_by_size(rows, group, "brand_name").join(totals, group).select(
        *group, "brand_id", "brand_name", "n_products", pct(F.col("n_products"), F.col("total")).alias("share_pct"), "size_rank", pct(F.col("upto"), F.col("total")).alias("cumulative_pct"))


BRAND_CONCENTRATION_SQL = """
WITH v AS (SELECT 'catalog' AS scope, '' AS category, brand_id, brand_name FROM vw_product UNION ALL SELECT 'category', category, brand_id, brand_name FROM vw_product),
t AS (SELECT scope, category, count(*) AS total FROM v GROUP BY ALL),
b AS (SELECT scope, category, brand_id, brand_name, count(*) AS n_products FROM v WHERE brand_id <> 0 GROUP BY ALL)
SELECT scope, category, brand_id, brand_name, n_products, 100.0 * n_products / total AS share_pct, row_number() OVER w AS size_rank, 100.0 * sum(n_products) OVER w / total AS cumulative_pct
FROM b JOIN t USING (scope, category) WINDOW w AS (PARTITION BY scope, category ORDER BY n_products DESC, brand_name ROWS UNBOUNDED PRECEDING)
"""


def brand_seller_competition(view: DataFrame) -> DataFrame:
    """Which known sellers offer each known brand, how much of it each holds, and how their prices compare."""
    rows = view.filter("brand_id <> 0 and seller_id <> 0")
    price = lambda name: (F.sum(as_double("selling_price")).alias(f"{name}sum"), F.count("selling_price").alias(f"{name}priced"))
    sellers = rows.groupBy("brand_id", "seller_id", "brand_name", "seller_name").agg(n_rows().alias("n_products"), *price(""))
    brands = sellers.groupBy("brand_id").agg(n_rows().alias("brand_sellers"), F.sum("n_products").alias("total"), F.sum("sum").alias("bsum"), F.sum("priced").alias("bpriced"))
    return sellers.join(brands, "brand_id").select(
        "brand_id", "seller_id", "brand_name", "seller_name", "n_products", "brand_sellers", pct(F.col("n_products"), F.col("total")).alias("share_pct"),
        F.try_divide("sum", "priced").alias("avg_price"), F.try_divide("bsum", "bpriced").alias("brand_avg_price"))


BRAND_SELLER_COMPETITION_SQL = """
WITH v AS (SELECT *, selling_price::DOUBLE AS p FROM vw_product WHERE brand_id <> 0 AND seller_id <> 0),
b AS (SELECT brand_id, count(DISTINCT seller_id) AS brand_sellers, count(*) AS total, avg(p) AS brand_avg_price FROM v GROUP BY brand_id)
SELECT brand_id, seller_id, brand_name, seller_name, count(*) AS n_products, brand_sellers, 100.0 * count(*) / total AS share_pct, avg(p) AS avg_price, brand_avg_price
FROM v JOIN b USING (brand_id) GROUP BY brand_id, seller_id, brand_name, seller_name, brand_sellers, total, brand_avg_price
"""


def content_completeness(view: DataFrame) -> DataFrame:
    """How many products of each category have a description, images and a rating, and how many attributes on average."""
    parts = {"described_pct": F.col("description").isNotNull(), "with_images_pct": F.coalesce(F.col("image_count") > 0, F.lit(False)), "rated_pct": F.col("has_rating")}
    parts["complete_pct"] = reduce(lambda a, b: a & b, parts.values())
    return view.groupBy("category_id", "category", "sub_category").agg(
        n_rows().alias("n_products"), *(pct(F.count_if(ok), n_rows()).alias(name) for name, ok in parts.items()), F.avg(F.coalesce("n_attributes", F.lit(0))).alias("avg_attributes"))


CONTENT_COMPLETENESS_SQL = """
SELECT category_id, category, sub_category, count(*) AS n_products, 100.0 * count(description) / count(*) AS described_pct,
       100.0 * count(*) FILTER (image_count > 0) / count(*) AS with_images_pct, 100.0 * count(*) FILTER (has_rating) / count(*) AS rated_pct,
       100.0 * count(*) FILTER (description IS NOT NULL AND image_count > 0 AND has_rating) / count(*) AS complete_pct, avg(coalesce(n_attributes, 0)) AS avg_attributes
FROM vw_product GROUP BY ALL
"""


def measure_correlations(products: DataFrame) -> DataFrame:
    """Pearson correlation per category between price, discount, rating, stock-outs and pack size."""
    pairs = {"price_rating": ("selling_price", "avg_rating"), "discount_rating": ("effective_discount_pct", "avg_rating"),
             "discount_stockout": ("effective_discount_pct", "is_out_of_stock"), "pack_price": ("pack_of", "selling_price")}
    p = products.withColumn("pack_of", F.when(F.col("pack_of") >= 1, F.col("pack_of")))
    rows = p.select("category", F.inline(F.array(*(F.struct(F.lit(name).alias("pair"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y")) for name, (a, b) in pairs.items()))))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = (F.when(both, F.col(c)) for c in "xy")
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    # F.corr itself fails where a value never varies, so the correlation is put together from its parts.
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return rows.groupBy("category", "pair").agg(F.count_if(both).alias("n"), F.when(varies, round_half_up(correlation, 4)).alias("correlation"))


def attribute_usage_by_category(products: DataFrame, attributes: DataFrame) -> DataFrame:
    """How many products of a category have each attribute value, and each attribute at all."""
    kinds = products.select("product_id", "category")
    a = attributes.join(kinds, "product_id")
    values = a.groupBy("category", "attr_key", "attr_value").agg(n_rows().alias("n_products"))
    keys = a.select("category", "attr_key", "product_id").distinct().groupBy("category", "attr_key").agg(n_rows().alias("key_products"))
    totals = kinds.groupBy("category").agg(n_rows().alias("category_products"))
    ranked = _ranked_by_size(values, ["category", "attr_key"], "attr_value")
    return ranked.join(keys, ["category", "attr_key"]).join(totals, "category").select(
        "category", "attr_key", "attr_value", "n_products", "key_products", "category_products", F.col("size_rank").alias("value_rank"))


ATTRIBUTE_USAGE_SQL = """
WITH a AS (SELECT category, attr_key, attr_value, product_id FROM product_attributes JOIN products USING (product_id)),
k AS (SELECT category, attr_key, count(DISTINCT product_id) AS key_products FROM a GROUP BY ALL),
t AS (SELECT category, count(*) AS category_products FROM products GROUP BY ALL),
v AS (SELECT category, attr_key, attr_value, count(*) AS n_products FROM a GROUP BY ALL)
SELECT category, attr_key, attr_value, n_products, key_products, category_products, row_number() OVER (PARTITION BY category, attr_key ORDER BY n_products DESC, attr_value) AS value_rank
FROM v JOIN k USING (category, attr_key) JOIN t USING (category)
"""


def faceted_search(selected: DataFrame, attributes: DataFrame) -> DataFrame:
    """For each request, the attribute values among the products it selects, and how many products each would leave.

    `selected` has (query_id, product_id), each pair once.
    """
    a = selected.select("query_id", "product_id").join(attributes, "product_id")
    values = a.groupBy("query_id", "attr_key", "attr_value").agg(n_rows().alias("n_products"))
    keys = a.select("query_id", "attr_key", "product_id").distinct().groupBy("query_id", "attr_key").agg(n_rows().alias("key_products"))
    return values.join(keys, ["query_id", "attr_key"]).select("query_id", "attr_key", "attr_value", "n_products", "key_products")


CUBE = ["brand", "segment", "gender", "price_band", "availability"]


def analytics_cube(cards: DataFrame) -> DataFrame:
    """Products, prices, ratings and discounts for every setting of the five filters, each open ('all') or set to one value.

    Cards with equal filter values and price are added up before they are spread over the 32 kinds of setting.
    """
    dims = cards.withColumn("availability", F.when(F.col("available"), "in").otherwise("out"))
    sums = {"rating": "avg_rating", "discount": "effective_discount_pct"}
    same = dims.groupBy(*CUBE, F.col("selling_price").cast("double").alias("price")).agg(
        n_rows().alias("k"), *(F.sum(as_double(c)).alias(f"{n}_sum") for n, c in sums.items()), *(F.count(c).alias(f"{n}_n") for n, c in sums.items()))
    priced = F.when(F.col("price").isNotNull(), F.col("k"))
    cube = same.cube(*CUBE).agg(
        F.grouping_id().alias("open"), F.sum("k").alias("n_products"), F.sum("rating_n").alias("rated_products"),
        F.try_divide(F.sum(F.col("price") * priced), F.sum(priced)).alias("avg_price"), F.percentile("price", F.lit(0.5), F.col("k")).alias("median_price"),
        F.try_divide(F.sum("rating_sum"), F.sum("rating_n")).alias("avg_rating"), F.try_divide(F.sum("discount_sum"), F.sum("discount_n")).alias("avg_discount_pct"))
    is_open = [F.col("open").bitwiseAND(1 << (len(CUBE) - 1 - i)) != 0 for i in range(len(CUBE))]
    settable = reduce(lambda a, b: a & b, [o | (F.col(c).isNotNull() & (F.col(c) != "all")) for o, c in zip(is_open, CUBE)])
    return cube.filter(settable & (F.col("n_products") > 0)).select(
        *(F.when(o, "all").otherwise(F.col(c)).alias(c) for o, c in zip(is_open, CUBE)),
        "n_products", "rated_products", "avg_price", "median_price", "avg_rating", "avg_discount_pct")


def product_changes(listings: DataFrame) -> DataFrame:
    """Every time a product was repriced, sold out or restocked between two crawls, at the listing that shows it.

    Crawls are ordered by crawl time, then file order; a listing that was sent again at the same time
    counts once. Each product's days are linked by one row a day, so a product that is crawled very often
    spreads over many tasks.
    """
    day = ["product_id", "snapshot_date"]
    l = listings.filter("crawled_at is not null").select("src_file", "line_no", "src_index", "listing_id", "product_id", "crawled_at", "snapshot_date", "selling_price", "is_out_of_stock")
    again = F.row_number().over(Window.partitionBy("product_id", "crawled_at", "listing_id").orderBy("src_index"))
    l = l.withColumn("again", again).filter("again = 1").drop("again")
    at = F.struct("crawled_at", "src_index")
    days = l.groupBy(*day).agg(F.max(F.when(F.col("selling_price").isNotNull(), F.struct(at.alias("at"), F.col("selling_price").alias("v"))))["v"].alias("last_price"),
                               F.max_by("is_out_of_stock", at).alias("last_stock"))
    earlier = Window.partitionBy("product_id").orderBy("snapshot_date").rowsBetween(*BEFORE)
    carried = days.select(*day, F.last("last_price", ignorenulls=True).over(earlier).alias("carried_price"), F.last("last_stock").over(earlier).alias("carried_stock"))
    today = Window.partitionBy(*day).orderBy("crawled_at", "src_index").rowsBetween(*BEFORE)
    seen = l.join(carried, day).withColumns({
        "old_price": F.coalesce(F.last("selling_price", ignorenulls=True).over(today), F.col("carried_price")),
        "was_out": F.when(F.count(F.lit(1)).over(today) > 0, F.last("is_out_of_stock").over(today)).otherwise(F.col("carried_stock"))})
    price, none = F.col("selling_price"), F.lit(None).cast("double")
    change = lambda when, kind, old, new: F.when(when, F.struct(kind.alias("change"), old.alias("old_price"), new.alias("new_price")))
    stock = F.when(F.col("is_out_of_stock"), "sold_out").otherwise("restocked")
    found = F.array_compact(F.array(change(price != F.col("old_price"), F.lit("price"), F.col("old_price"), price),
                                    change(F.col("is_out_of_stock") != F.col("was_out"), stock, none, none)))
    return seen.select("src_file", "line_no", F.explode(found).alias("c"), "product_id", "crawled_at", "snapshot_date").select(
        "src_file", "line_no", "c.change", "product_id", "crawled_at", "snapshot_date", "c.old_price", "c.new_price")
