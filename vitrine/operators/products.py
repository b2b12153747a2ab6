"""From listings to products: duplicate flags, representative listing, roll-ups and the pivot.

A product's figures come from one hash aggregation keyed by product_id whose
buffers are partial-aggregated map-side, so a product re-crawled millions of
times never lands whole in one task before the final merge.  The representative
listing is a `min(struct)` over the ranking key.  Where all listings are at hand,
the key alone is aggregated and one join marks the listings; merges of partial
aggregates carry the representative's row along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.rules import Rules

# Listing columns copied from the representative listing onto the product.
PRODUCT_COLUMNS = [
    "product_id", "url", "title", "description", "category", "sub_category", "channel",
    "sub_category_normalized", "is_category_anomaly", "brand", "brand_canonical", "brand_corrected",
    "brand_suspected_truncated", "seller", "mrp", "selling_price", "discount_pct",
    "effective_discount_pct", "avg_rating", "has_rating", "price_band", "rating_bucket",
    "is_out_of_stock", "crawled_at", "snapshot_date", "image_count", "primary_image", "n_attributes",
    "pack_of", "gender", "gender_source", "title_missing", "crawled_at_missing", "images_not_list",
    "out_of_stock_not_bool", "has_invalid_mrp", "has_invalid_selling_price", "has_invalid_rating",
    "has_malformed_discount", "has_invalid_crawled_at", "has_no_description",
]
ROLLUP_COLUMNS = ["n_listings", "listing_ids", "any_out_of_stock", "min_selling_price", "max_selling_price"]


def completeness_score(df: DataFrame | None = None) -> Column:
    """Attributes + images + 1 if rated + 1 if described."""
    return (
        F.coalesce(F.col("n_attributes"), F.lit(0))
        + F.coalesce(F.col("image_count"), F.lit(0))
        + F.col("has_rating").cast("int")
        + (~F.col("has_no_description")).cast("int")
    ).cast("int")


def _position() -> Column:
    return F.struct(F.col("src_file").alias("f"), F.col("line_no").alias("l"))


def _rank_key(*carried: Column) -> Column:
    """Highest score, then earliest crawled_at (NULL last), then file order."""
    return F.struct(
        (-completeness_score()).alias("neg_score"),
        F.col("crawled_at").isNull().alias("no_crawl"),
        F.col("crawled_at").alias("crawled"),
        _position().alias("pos"),
        *carried,
    )


def _rollups() -> list[Column]:
    return [
        F.count(F.lit(1)).cast("int").alias("n_listings"),
        F.sort_array(F.collect_list("listing_id")).alias("listing_ids"),
        F.coalesce(F.max("is_out_of_stock"), F.lit(False)).alias("any_out_of_stock"),
        F.min("selling_price").alias("min_selling_price"),
        F.max("selling_price").alias("max_selling_price"),
    ]


BRAND_MAP_COLUMNS = ["brand_canonical", "brand_corrected", "brand_suspected_truncated"]


def product_aggregate(listings: DataFrame, extra: list[str] | None = None, with_brand_map: bool = True) -> DataFrame:
    """One row per product_id with the first position, the winner row and the roll-ups.

    Winner order: highest score, then earliest crawled_at (NULL last), then file order
    ((src_file, line_no), which src_index ranks densely).
    """
    carried = [c for c in PRODUCT_COLUMNS if c != "product_id" and (with_brand_map or c not in BRAND_MAP_COLUMNS)]
    carried += ["src_file", "line_no", "listing_id", "attrs"]
    carried += [c for c in (extra or []) if c not in carried]
    return listings.groupBy("product_id").agg(
        F.min(_position()).alias("first_pos"),
        F.min(_rank_key(F.struct(*[F.col(c) for c in carried]).alias("row"))).alias("winner"),
        *_rollups(),
    )


def product_ranks(listings: DataFrame) -> DataFrame:
    """One row per product_id with the first position, the winner's place and the roll-ups, but not the winner's row."""
    return listings.groupBy("product_id").agg(
        F.min(_position()).alias("first_pos"), F.min(_rank_key(F.col("listing_id"))).alias("winner"), *_rollups())


def merge_product_aggregates(parts: DataFrame) -> DataFrame:
    """Combine partial product aggregates (rows of `product_aggregate`) of the same product_id."""
    return parts.groupBy("product_id").agg(
        F.min("first_pos").alias("first_pos"),
        F.min("winner").alias("winner"),
        F.sum("n_listings").cast("int").alias("n_listings"),
        F.sort_array(F.flatten(F.collect_list("listing_ids"))).alias("listing_ids"),
        F.max("any_out_of_stock").alias("any_out_of_stock"),
        F.min("min_selling_price").alias("min_selling_price"),
        F.max("max_selling_price").alias("max_selling_price"),
    )


def attach_brand_map_to_winner(agg: DataFrame, brand_map: DataFrame) -> DataFrame:
    """Fill the winner's brand_canonical / corrected / suspected from a brand map (aggregates built without it)."""
    m = brand_map.select(F.col("brand").alias("_b"), F.col("brand_canonical").alias("_c"),
                         F.col("brand_corrected").alias("_k"), F.col("brand_suspected_truncated").alias("_s"))
    j = agg.withColumn("_b", F.col("winner.row.brand")).join(m, "_b", "left")
    row = (
        F.col("winner.row")
        .withField("brand_canonical", F.when(F.col("_b").isNotNull(), F.coalesce(F.col("_c"), F.col("_b"))))
        .withField("brand_corrected", F.coalesce(F.col("_k"), F.lit(False)))
        .withField("brand_suspected_truncated", F.coalesce(F.col("_s"), F.lit(False)))
    )
    return j.withColumn("winner", F.col("winner").withField("row", row)).drop("_b", "_c", "_k", "_s")


def first_positions(listings: DataFrame) -> DataFrame:
    """(product_id, first_pos): where each product is listed first."""
    return listings.groupBy("product_id").agg(F.min(_position()).alias("first_pos"))


def flag_duplicates(listings: DataFrame, agg: DataFrame) -> DataFrame:
    """is_duplicate_product on every listing of a product but the first in file order.

    A join against the per-product first position; adaptive execution splits the
    partition of a hot product across tasks.
    """
    first = agg.select("product_id", "first_pos")
    return listings.join(first, "product_id").withColumn(
        "is_duplicate_product", _position() != F.col("first_pos")
    ).drop("first_pos")


def mark_listings(listings: DataFrame, ranks: DataFrame) -> DataFrame:
    """`flag_duplicates`, and `rollup`: the product's roll-ups on its representative listing, NULL on all others."""
    found = ranks.select("product_id", "first_pos", F.col("winner.pos").alias("_best"), F.struct(*ROLLUP_COLUMNS).alias("rollup"))
    return listings.join(found, "product_id").withColumns({
        "is_duplicate_product": _position() != F.col("first_pos"),
        "rollup": F.when(_position() == F.col("_best"), F.col("rollup")),
    }).drop("first_pos", "_best")


def pick_best(ranks: DataFrame) -> DataFrame:
    return ranks.select(
        "product_id",
        F.col("winner.pos.f").alias("src_file"),
        F.col("winner.pos.l").alias("line_no"),
        F.col("winner.listing_id").alias("listing_id"),
        (-F.col("winner.neg_score")).cast("int").alias("score"),
    )


def pivot_columns(attrs: Column, rules: Rules) -> list[Column]:
    """For each configured key, distinct values in first-occurrence order joined with ', '."""

    def values_of(key: str) -> Column:
        return F.transform(F.filter(attrs, lambda a: a["attr_key"] == F.lit(key)), lambda a: a["attr_value"])

    return [
        F.nullif(F.array_join(F.array_distinct(values_of(key)), ", "), F.lit("")).alias(name)
        for key, name in rules.attribute_columns
    ]


def build_products(agg: DataFrame, rules: Rules) -> DataFrame:
    """The products table: representative listing, roll-ups and wide attribute columns."""
    row = lambda c: F.col(f"winner.row.{c}").alias(c)
    return agg.select(
        "product_id",
        *[row(c) for c in PRODUCT_COLUMNS if c != "product_id"],
        (F.struct(F.col("winner.row.src_file").alias("f"), F.col("winner.row.line_no").alias("l")) != F.col("first_pos")).alias(
            "is_duplicate_product"
        ),
        *ROLLUP_COLUMNS,
        *pivot_columns(F.col("winner.row.attrs"), rules),
    )


def products_of_marked(marked: DataFrame, attribute_columns: list[str]) -> DataFrame:
    """`build_products` from the listings of `mark_listings` with their `pivot_columns`: the representatives, without a shuffle."""
    return marked.filter(F.col("rollup").isNotNull()).select(
        *PRODUCT_COLUMNS, "is_duplicate_product", *[F.col(f"rollup.{c}").alias(c) for c in ROLLUP_COLUMNS],
        *attribute_columns)


def listing_rollup(products: DataFrame) -> DataFrame:
    return products.select("product_id", *ROLLUP_COLUMNS)


def representative_raw_brand(products: DataFrame) -> DataFrame:
    """Most frequent cleaned raw spelling per canonical brand, ties to the smallest."""
    counts = (
        products.filter(F.col("brand_canonical").isNotNull())
        .groupBy("brand_canonical", "brand")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.groupBy("brand_canonical").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("brand").isNull().alias("nul"), F.col("brand").alias("b"))).alias("m")
    )
    return best.select(
        "brand_canonical",
        F.col("m.b").alias("brand_raw"),
        F.coalesce(F.col("m.b") != F.col("brand_canonical"), F.lit(True)).alias("is_canonicalized"),
    )


def distinct_product_attributes(attributes: DataFrame) -> DataFrame:
    return (
        attributes.select("product_id", "attr_key", "attr_value")
        .dropna()
        .dropDuplicates()
    )


def attribute_preview(attributes: DataFrame, k: int = 4) -> DataFrame:
    """First k 'key: value' strings per product over all its listings, by (src_index, attr_pos).

    A row_number filter becomes a WindowGroupLimit, which trims each map-side
    partition to k rows per product before the shuffle.
    """
    w = Window.partitionBy("product_id").orderBy("src_index", "attr_pos")
    top = attributes.select("product_id", "src_index", "attr_pos", "attr_key", "attr_value").withColumn(
        "_rn", F.row_number().over(w)
    ).filter(F.col("_rn") <= k)
    return top.groupBy("product_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("_rn", F.concat_ws(": ", "attr_key", "attr_value").alias("kv")))),
            lambda s: s["kv"],
        ).alias("attributes")
    )
