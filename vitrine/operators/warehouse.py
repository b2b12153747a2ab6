"""Business questions and report views over the denormalised product view.

Every function takes `vw_product` (one row per product) and returns a small
table.  Means are derived from sums and counts and rounded half up; ties in
rankings are broken by the row's natural key so answers are reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.labels import pct, round_half_up
from vitrine.functions.ranking import rank_all, top_k

CATEGORY_KEY = ["category_id", "category", "sub_category"]
BRAND_KEY = ["brand_id", "brand_name"]


def mean(c: str | Column, places: int) -> Column:
    """Mean of non-NULL values with up to two decimals, from their exact sum, rounded half up (NULL when there are none)."""
    c = F.col(c) if isinstance(c, str) else c
    exact = F.sum(c.cast("decimal(18,2)")).cast("decimal(20,2)")
    return F.round(F.try_divide(exact, F.count(c).cast("decimal(15,0)")), places).cast("double")


def median(c: str, places: int | None = 2) -> Column:
    m = F.percentile(F.col(c).cast("double"), F.lit(0.5))
    return m if places is None else round_half_up(m, places)


def as_double(c: str) -> Column:
    return F.col(c).cast("double")


def known_brands(v: DataFrame) -> DataFrame:
    return v.filter(F.col("brand_id") != 0)


def catalog_summary(v: DataFrame) -> DataFrame:
    return v.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_distinct(F.when(F.col("brand_id") != 0, F.col("brand_id"))).alias("total_brands"),
        F.count_if(F.col("brand_id") == 0).alias("products_without_brand"),
        F.count_distinct("category").alias("total_categories"),
        F.count_distinct("category_id").alias("total_sub_categories"),
        F.count_distinct(F.when(F.col("seller_id") != 0, F.col("seller_id"))).alias("total_sellers"),
        F.count_distinct("gender").alias("total_genders"),
        F.count_if("has_rating").alias("rated_products"),
        mean("selling_price", 2).alias("avg_selling_price"),
        median("selling_price").alias("median_selling_price"),
        F.min(as_double("selling_price")).alias("min_selling_price"),
        F.max(as_double("selling_price")).alias("max_selling_price"),
        mean("mrp", 2).alias("avg_mrp"),
        mean("discount_pct", 1).alias("avg_discount_pct"),
        mean("effective_discount_pct", 1).alias("avg_effective_discount_pct"),
        mean(F.when(F.col("has_rating"), F.col("avg_rating")), 2).alias("avg_rating"),
        round_half_up(pct(F.count_if("is_out_of_stock"), F.count(F.lit(1))), 2).alias("out_of_stock_pct"),
    )


def _price_profile(v: DataFrame, key: list[str]) -> DataFrame:
    return v.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_products"),
        mean("selling_price", 2).alias("avg_selling_price"),
        median("selling_price").alias("median_selling_price"),
        F.min(as_double("selling_price")).alias("min_price"),
        F.max(as_double("selling_price")).alias("max_price"),
        mean("mrp", 2).alias("avg_mrp"),
        mean("effective_discount_pct", 1).alias("avg_effective_discount_pct"),
    )


def price_by_category(v: DataFrame) -> DataFrame:
    return _price_profile(v, CATEGORY_KEY)


def price_by_brand(v: DataFrame) -> DataFrame:
    return _price_profile(v, BRAND_KEY)


def rating_by_category(v: DataFrame) -> DataFrame:
    return v.groupBy(*CATEGORY_KEY).agg(
        F.count_if("has_rating").alias("rated_products"),
        mean(F.when(F.col("has_rating"), F.col("avg_rating")), 2).alias("avg_rating"),
        mean("avg_rating", 2).alias("avg_rating_incl_unrated"),
    )


def rating_by_brand(v: DataFrame, min_rated: int = 10) -> DataFrame:
    return (
        v.groupBy(*BRAND_KEY)
        .agg(
            F.count_if("has_rating").alias("rated_products"),
            mean(F.when(F.col("has_rating"), F.col("avg_rating")), 2).alias("avg_rating"),
        )
        .filter(F.col("rated_products") >= min_rated)
    )


def brand_category_matrix(v: DataFrame) -> DataFrame:
    return known_brands(v).groupBy("brand_id", "brand_name", "category", "sub_category").agg(
        F.count(F.lit(1)).alias("n_products")
    )


def _stockout(v: DataFrame, key: list[str]) -> DataFrame:
    return v.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count_if("is_out_of_stock").alias("out_of_stock"),
    ).withColumn("out_of_stock_pct", round_half_up(pct(F.col("out_of_stock"), F.col("n_products")), 2))


def out_of_stock_by_brand(v: DataFrame) -> DataFrame:
    return _stockout(known_brands(v), BRAND_KEY)


def out_of_stock_by_category(v: DataFrame) -> DataFrame:
    return _stockout(v, CATEGORY_KEY)


def _share(v: DataFrame, key: list[str]) -> DataFrame:
    """Count per key and its percentage of all rows (a grand-total window over the aggregate)."""
    counts = v.groupBy(*key).agg(F.count(F.lit(1)).alias("n_products"))
    total = F.sum("n_products").over(Window.partitionBy())
    return counts.withColumn("pct", round_half_up(pct(F.col("n_products"), total), 2))


def products_by_category(v: DataFrame) -> DataFrame:
    return _share(v, CATEGORY_KEY)


def products_by_brand(v: DataFrame) -> DataFrame:
    return _share(v, BRAND_KEY)


def products_by_gender(v: DataFrame) -> DataFrame:
    return _share(v, ["gender_id", "gender"])


def department_share(v: DataFrame) -> DataFrame:
    return _share(v, ["category"])


def _listed(v: DataFrame, order: list[Column], values: list[str], k: int | None) -> DataFrame:
    """The first k rows, or all of them if k is None, with their rank."""
    return rank_all(v, order, values) if k is None else top_k(v, order, k)


def top_rated_products(v: DataFrame, k: int | None = 10) -> DataFrame:
    order = [F.col("avg_rating").desc(), F.col("selling_price").desc_nulls_first(), F.col("product_id").asc()]
    t = _listed(v.filter(F.col("has_rating")), order, ["avg_rating", "selling_price"], k)
    return t.select(
        "rank", "product_id", "title", "brand_name", "category", "sub_category", "gender",
        as_double("avg_rating").alias("avg_rating"), as_double("selling_price").alias("selling_price"), "rating_bucket",
    )


def most_expensive_products(v: DataFrame, k: int | None = 10) -> DataFrame:
    order = [F.col("selling_price").desc_nulls_last(), F.col("product_id").asc()]
    return _listed(v, order, ["selling_price"], k).select(
        "rank", "product_id", "title", "brand_name", "category", "sub_category", "gender",
        as_double("selling_price").alias("selling_price"), as_double("mrp").alias("mrp"), "effective_discount_pct",
    )


def most_discounted_products(v: DataFrame, k: int | None = 10) -> DataFrame:
    order = [F.col("effective_discount_pct").desc(), F.col("product_id").asc()]
    return _listed(v.filter(F.col("effective_discount_pct").isNotNull()), order, ["effective_discount_pct"], k).select(
        "rank", "product_id", "title", "brand_name", "category", "sub_category", "effective_discount_pct",
        "discount_pct", as_double("selling_price").alias("selling_price"), as_double("mrp").alias("mrp"),
    )


def largest_brands(v: DataFrame, k: int = 10) -> DataFrame:
    counts = known_brands(v).groupBy("brand_name").agg(F.count(F.lit(1)).alias("n_products"))
    return top_k(counts, [F.col("n_products").desc(), F.col("brand_name").asc()], k).select("rank", "brand_name", "n_products")


def largest_categories(v: DataFrame, k: int = 10) -> DataFrame:
    counts = v.groupBy("category", "sub_category").agg(F.count(F.lit(1)).alias("n_products"))
    order = [F.col("n_products").desc(), F.col("category").asc(), F.col("sub_category").asc()]
    return top_k(counts, order, k).select("rank", "category", "sub_category", "n_products")


def average_prices(v: DataFrame) -> DataFrame:
    return v.agg(
        mean("selling_price", 2).alias("avg_selling"),
        mean("mrp", 2).alias("avg_mrp"),
        mean("effective_discount_pct", 1).alias("avg_effective_discount"),
    )


def average_price_by_department(v: DataFrame) -> DataFrame:
    return v.groupBy("category").agg(F.count(F.lit(1)).alias("n"), mean("selling_price", 2).alias("avg_selling"))


def priciest_brands(v: DataFrame, min_n: int = 10, k: int = 10) -> DataFrame:
    g = known_brands(v).groupBy("brand_name").agg(F.count(F.lit(1)).alias("n"), mean("selling_price", 2).alias("avg_selling"))
    g = g.filter(F.col("n") >= min_n)
    return top_k(g, [F.col("avg_selling").desc_nulls_first(), F.col("brand_name").asc()], k).select(
        "rank", "brand_name", "n", "avg_selling"
    )


def best_rated_categories(v: DataFrame) -> DataFrame:
    return v.groupBy("category", "sub_category").agg(
        mean(F.when(F.col("has_rating"), F.col("avg_rating")), 2).alias("avg_rating"),
        F.count_if("has_rating").alias("rated_products"),
    )


def best_rated_products(v: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("avg_rating").desc(), F.col("selling_price").desc_nulls_first(), F.col("product_id").asc()]
    return top_k(v.filter(F.col("has_rating")), order, k).select(
        "rank", "product_id", "title", "brand_name",
        as_double("avg_rating").alias("avg_rating"), as_double("selling_price").alias("selling_price"),
    )


def common_attributes(product_attributes: DataFrame, k: int = 10) -> DataFrame:
    counts = product_attributes.groupBy("attr_key").agg(F.count(F.lit(1)).alias("n_products"))
    return top_k(counts, [F.col("n_products").desc(), F.col("attr_key").asc()], k).select("rank", "attr_key", "n_products")


def leading_brand_by_department(v: DataFrame) -> DataFrame:
    counts = known_brands(v).groupBy("category", "brand_name").agg(F.count(F.lit(1)).alias("n_products"))
    best = counts.groupBy("category").agg(
        F.min(F.struct((-F.col("n_products")).alias("neg"), F.col("brand_name").alias("b"))).alias("m")
    )
    return best.select("category", F.col("m.b").alias("brand_name"), (-F.col("m.neg")).alias("n_products"))


def leading_brand_by_category(matrix: DataFrame) -> DataFrame:
    best = matrix.groupBy("category", "sub_category").agg(
        F.min(F.struct((-F.col("n_products")).alias("neg"), F.col("brand_name").alias("b"))).alias("m")
    )
    return best.select("category", "sub_category", F.col("m.b").alias("brand_name"), (-F.col("m.neg")).alias("n_products"))


def discounted_share(v: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return v.agg(
        round_half_up(pct(F.count_if(F.col("discount_pct").isNotNull()), n), 2).alias("pct_with_discount"),
        round_half_up(pct(F.count_if(F.col("effective_discount_pct") > 0), n), 2).alias("pct_effectively_discounted"),
    )


def price_range_by_department(v: DataFrame) -> DataFrame:
    g = v.groupBy("category").agg(
        F.min(as_double("selling_price")).alias("min_price"), F.max(as_double("selling_price")).alias("max_price")
    )
    return g.withColumn("range_inr", F.col("max_price") - F.col("min_price"))


def worst_stockout_brands(v: DataFrame, min_n: int = 20, k: int = 10) -> DataFrame:
    g = known_brands(v).groupBy("brand_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_out_of_stock").alias("oos")
    ).filter(F.col("n") >= min_n).withColumn("out_of_stock_pct", round_half_up(pct(F.col("oos"), F.col("n")), 2))
    return top_k(g, [F.col("out_of_stock_pct").desc(), F.col("brand_name").asc()], k).select(
        "rank", "brand_name", "n", "out_of_stock_pct"
    )


def largest_sellers(v: DataFrame, k: int = 10) -> DataFrame:
    counts = v.filter(F.col("seller_id") != 0).groupBy("seller_name").agg(F.count(F.lit(1)).alias("n_products"))
    return top_k(counts, [F.col("n_products").desc(), F.col("seller_name").asc()], k).select("rank", "seller_name", "n_products")


def filter_domains(v: DataFrame) -> DataFrame:
    return v.agg(
        F.sort_array(F.collect_set("brand_name")).alias("brands"),
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.sort_array(F.collect_set("gender")).alias("genders"),
        F.min("selling_price").cast("long").alias("price_lo"),
        F.max("selling_price").cast("long").alias("price_hi"),
    )
