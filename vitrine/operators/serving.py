"""Serving marts: product cards, overview, histograms, brand and segment profiles, insights.

Marts read the products table, where a *segment* is the sub-category and a
product is available unless any of its listings was out of stock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.labels import pct, round_half_up
from vitrine.functions.ranking import top_k, top_k_per_group

PRICE_BIN_WIDTH = 100
PRICE_BINS = 40  # '0-100' ... '3900-4000', then '4000+'
RATING_BINS = 10  # '0.0-0.5' ... '4.5-5.0', the last closed


def r2(c: Column) -> Column:
    return round_half_up(c, 2)


def product_cards(products: DataFrame, preview: DataFrame) -> DataFrame:
    """One display row per product for the explorer."""
    p = products.join(preview, "product_id", "left")
    both_prices = F.col("mrp").isNotNull() & F.col("selling_price").isNotNull()
    return p.select(
        "product_id", "title",
        F.coalesce("brand_canonical", "brand", F.lit("Unknown")).alias("brand"),
        F.col("sub_category").alias("segment"),
        F.col("category").alias("department"),
        "gender", "selling_price", "mrp", "discount_pct", "effective_discount_pct",
        F.when(both_prices, F.coalesce("discount_pct", "effective_discount_pct")).alias("shown_discount"),
        "avg_rating", "has_rating", "price_band", "rating_bucket",
        (~F.col("any_out_of_stock")).alias("available"),
        F.coalesce("primary_image", F.lit("")).alias("primary_image"),
        "n_attributes", "image_count", "pack_of",
        F.coalesce("seller", F.lit("")).alias("seller"),
        F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("attributes", F.array().cast("array<string>")).alias("attributes"),
    )


def overview_kpis(products: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    o = products.agg(
        n.alias("total_products"),
        F.count_distinct("brand_canonical").alias("brands"),
        F.count_distinct("sub_category").alias("segments"),
        r2(F.avg("selling_price")).alias("avg_price"),
        r2(F.percentile("selling_price", F.lit(0.5))).alias("median_price"),
        r2(F.avg(F.when(F.col("has_rating"), F.col("avg_rating")))).alias("avg_rating"),
        r2(F.avg(F.col("effective_discount_pct").cast("double"))).alias("avg_discount_pct"),
        r2(pct(F.count_if("has_rating"), n)).alias("rating_coverage_pct"),
        F.count_if("has_rating").alias("products_rated"),
        F.count_if("any_out_of_stock").alias("out_of_stock"),
        F.count_if(~F.col("any_out_of_stock")).alias("in_stock"),
        F.sort_array(F.collect_set("snapshot_date")).alias("snapshot_dates"),
    )
    return o.withColumn("snapshot_start", F.try_element_at("snapshot_dates", F.lit(1))).withColumn(
        "snapshot_end", F.try_element_at("snapshot_dates", F.lit(-1)))


def segment_summary(products: DataFrame) -> DataFrame:
    return products.groupBy(F.col("sub_category").alias("segment")).agg(
        F.count(F.lit(1)).alias("n"),
        r2(F.avg("selling_price")).alias("avg_price"),
        r2(F.avg("avg_rating")).alias("avg_rating"),
    )


def _price_bin_label(b: Column) -> Column:
    lo = (b * PRICE_BIN_WIDTH).cast("string")
    hi = ((b + 1) * PRICE_BIN_WIDTH).cast("string")
    return F.when(b >= PRICE_BINS, F.lit(f"{PRICE_BINS * PRICE_BIN_WIDTH}+")).otherwise(F.concat(lo, F.lit("-"), hi))


def price_histogram(products: DataFrame) -> DataFrame:
    """41 zero-filled bins for the whole catalog ('all') and for every segment."""
    scopes = products.select(F.col("sub_category").alias("scope")).filter(F.col("scope").isNotNull()).distinct().unionByName(
        products.sparkSession.range(1).select(F.lit("all").alias("scope")))
    grid = scopes.select("scope", F.explode(F.sequence(F.lit(0), F.lit(PRICE_BINS))).alias("b"))
    priced = products.filter(F.col("selling_price").isNotNull()).select(
        F.least(F.floor(F.col("selling_price") / PRICE_BIN_WIDTH), F.lit(PRICE_BINS)).cast("int").alias("b"),
        F.array(F.lit("all"), F.col("sub_category")).alias("scopes"),
    ).select("b", F.explode("scopes").alias("scope")).filter(F.col("scope").isNotNull())
    counts = priced.groupBy("scope", "b").agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["scope", "b"], "left").select(
        "scope", (F.col("b") + 1).cast("int").alias("bin_no"), _price_bin_label(F.col("b")).alias("bin"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def _half_point_label(b: Column) -> Column:
    return F.concat(F.format_number(b * 0.5, 1), F.lit("-"), F.format_number((b + 1) * 0.5, 1))


def rating_histogram(products: DataFrame) -> DataFrame:
    rated = products.filter(F.col("has_rating") & F.col("avg_rating").isNotNull())
    counts = rated.groupBy(F.least(F.floor(F.col("avg_rating") * 2), F.lit(RATING_BINS - 1)).cast("int").alias("b")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = products.sparkSession.range(RATING_BINS).select(F.col("id").cast("int").alias("b"))
    return grid.join(counts, "b", "left").select(
        (F.col("b") + 1).cast("int").alias("bin_no"), _half_point_label(F.col("b")).alias("bin"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def product_distributions(products: DataFrame) -> DataFrame:
    long = products.select(
        F.explode(F.array(
            F.struct(F.lit("price_band").alias("dimension"), F.col("price_band").alias("value")),
            F.struct(F.lit("rating_bucket").alias("dimension"), F.col("rating_bucket").alias("value")),
            F.struct(F.lit("gender").alias("dimension"), F.col("gender").alias("value")),
            F.struct(F.lit("availability").alias("dimension"),
                     F.when(F.col("any_out_of_stock"), "Out of stock").otherwise("In stock").alias("value")),
        )).alias("d")
    ).select("d.*").filter(F.col("value").isNotNull())
    counts = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))
    avail = products.sparkSession.createDataFrame([("availability", "In stock"), ("availability", "Out of stock")], "dimension string, value string")
    filled = avail.join(counts, ["dimension", "value"], "left").select(
        "dimension", "value", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    return counts.filter(F.col("dimension") != "availability").unionByName(filled)


def top_members(products: DataFrame, group: str, member: str, k: int, out: str) -> DataFrame:
    """Per group, up to k member values with most products (ties by name), as an ordered array."""
    counts = products.filter(F.col(group).isNotNull() & F.col(member).isNotNull()).groupBy(group, member).agg(
        F.count(F.lit(1)).alias("_n"))
    top = top_k_per_group(counts, [group], [F.col("_n").desc(), F.col(member).asc()], k, "_rk")
    return top.groupBy(group).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_rk", F.col(member).alias("m")))), lambda s: s["m"]).alias(out))


def brand_profiles(products: DataFrame) -> DataFrame:
    b = products.filter(F.col("brand_canonical").isNotNull())
    g = b.groupBy(F.col("brand_canonical").alias("brand")).agg(
        F.count(F.lit(1)).alias("products"),
        r2(F.avg("selling_price")).alias("avg_price"),
        r2(F.avg("avg_rating")).alias("avg_rating"),
        F.count_if("brand_corrected").alias("corrected"),
        F.count_if("brand_suspected_truncated").alias("suspected_truncated"),
    ).withColumn("corrected_pct", r2(pct(F.col("corrected"), F.col("products"))))
    tops = top_members(b.select(F.col("brand_canonical").alias("brand"), "sub_category"), "brand", "sub_category", 5, "top_segments")
    return g.join(tops, "brand", "left").select(
        "brand", "products", "avg_price", "avg_rating", "corrected", "corrected_pct", "suspected_truncated",
        F.coalesce("top_segments", F.array().cast("array<string>")).alias("top_segments"))


def segment_profiles(products: DataFrame) -> DataFrame:
    g = products.groupBy(F.col("sub_category").alias("segment")).agg(
        F.count(F.lit(1)).alias("products"),
        r2(F.avg("selling_price")).alias("avg_price"),
        r2(F.percentile("selling_price", F.lit(0.5))).alias("median_price"),
        r2(F.avg("avg_rating")).alias("avg_rating"),
        r2(pct(F.count_if("has_rating"), F.count(F.lit(1)))).alias("rating_coverage_pct"),
    )
    tops = top_members(products.select(F.col("sub_category").alias("segment"), "brand_canonical"), "segment", "brand_canonical", 5, "top_brands")
    return g.join(tops, "segment", "left").select(
        "segment", "products", "avg_price", "median_price", "avg_rating", "rating_coverage_pct",
        F.coalesce("top_brands", F.array().cast("array<string>")).alias("top_brands"))


def dense_brand_matrix(products: DataFrame, n_brands: int = 20, n_segments: int = 12) -> DataFrame:
    bc = products.filter(F.col("brand_canonical").isNotNull()).groupBy(F.col("brand_canonical").alias("brand")).agg(
        F.count(F.lit(1)).alias("_n"))
    sc = products.filter(F.col("sub_category").isNotNull()).groupBy(F.col("sub_category").alias("segment")).agg(
        F.count(F.lit(1)).alias("_n"))
    brands = top_k(bc, [F.col("_n").desc(), F.col("brand").asc()], n_brands, "brand_rank").select("brand", "brand_rank")
    segs = top_k(sc, [F.col("_n").desc(), F.col("segment").asc()], n_segments, "segment_rank").select("segment", "segment_rank")
    grid = brands.crossJoin(segs)  # at most n_brands x n_segments cells
    cells = products.select(F.col("brand_canonical").alias("brand"), F.col("sub_category").alias("segment")).join(
        F.broadcast(grid), ["brand", "segment"], "left_semi").groupBy("brand", "segment").agg(F.count(F.lit(1)).alias("n"))
    return grid.join(cells, ["brand", "segment"], "left").select(
        "brand_rank", "brand", "segment_rank", "segment", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def catalog_insights(products: DataFrame, most: int = 6) -> DataFrame:
    """What stands out in the catalog: ordinal, measure, subject, value and the limit that the value exceeds.

    Values are percentages. The measures that exceed their limits come in a set order, `most` of them at most.
    """
    largest = lambda c: top_k(products.filter(F.col(c).isNotNull()).groupBy(F.col(c).alias("subject")).agg(F.count(F.lit(1)).alias("n")),
                              [F.col("n").desc(), F.col("subject").asc()], 1).select(F.struct("subject", "n").alias(f"largest_{c}"))
    rows, rated = F.count(F.lit(1)), F.count_if("has_rating")
    share = lambda part, whole: round_half_up(pct(part, whole), 1)
    stats = products.agg(
        rows.alias("rows"),
        share(F.count_if(F.col("price_band").isin("premium", "luxury")), rows).alias("upper_price_bands"),
        share(F.count_if(F.col("has_rating") & (F.col("avg_rating") > 4.5)), rated).alias("rated_above_4_5"),
        share(rows - rated, rows).alias("unrated"),
        share(F.count_if("any_out_of_stock"), rows).alias("sold_out_at_times"),
        r2(F.avg(F.col("effective_discount_pct").cast("double"))).alias("mean_discount"),
    ).join(largest("gender"), how="left").join(largest("brand_canonical"), how="left")  # one row each
    of_largest = lambda c: (F.col(f"largest_{c}.subject"), share(F.col(f"largest_{c}.n"), F.col("rows")))
    measures = [
        ("gender_share", *of_largest("gender"), 50.0),
        ("brand_share", *of_largest("brand_canonical"), 0.0),
        *((name, F.lit(None), F.col(name), 0.0) for name in ("upper_price_bands", "rated_above_4_5", "unrated", "sold_out_at_times", "mean_discount")),
    ]
    found = F.array(*(F.struct(F.lit(name).alias("measure"), subject.cast("string").alias("subject"), value.cast("double").alias("value"), F.lit(limit).alias("limit"))
                      for name, subject, value, limit in measures))
    kept = F.slice(F.filter(found, lambda m: m["value"] > m["limit"]), 1, most)
    return stats.select(F.posexplode(kept).alias("i", "m")).select((F.col("i") + 1).alias("ordinal"), "m.*")


def brand_kpis(profiles: DataFrame) -> DataFrame:
    return profiles.agg(
        F.count(F.lit(1)).alias("n_brands"),
        F.round(F.try_divide(F.sum("products").cast("double"), F.count(F.lit(1)))).cast("long").alias("products_per_brand"),
        F.avg(F.coalesce(F.col("avg_price"), F.lit(0.0))).alias("mean_of_brand_prices"),
        F.min(F.when(F.col("avg_rating").isNotNull(), F.struct((-F.col("avg_rating")).alias("neg"), F.col("brand").alias("b")))).alias("_best"),
    ).select("n_brands", "products_per_brand", "mean_of_brand_prices",
             F.col("_best.b").alias("best_rated_brand"), (-F.col("_best.neg")).alias("best_rating"))


def segment_kpis(profiles: DataFrame) -> DataFrame:
    def pick(c: str) -> Column:
        return F.min(F.when(F.col(c).isNotNull(), F.struct(
            (-F.col(c).cast("double")).alias("neg"), (-F.col("products")).alias("neg_n"), F.col("segment").alias("s"))))["s"]

    return profiles.agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.min(F.struct((-F.col("products")).alias("neg_n"), F.col("segment").alias("s"))).alias("_largest"),
        F.sum("products").alias("_total"),
        pick("avg_price").alias("dearest_segment"),
        pick("avg_rating").alias("best_rated_segment"),
    ).select(
        "n_segments", F.col("_largest.s").alias("largest_segment"),
        pct(-F.col("_largest.neg_n"), F.col("_total")).alias("largest_share"),
        "dearest_segment", "best_rated_segment",
    )
