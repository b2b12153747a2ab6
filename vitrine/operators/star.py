"""The warehouse star: lookups with surrogate ids, product dimension, fact table, base view.

Lookups are small vocabularies (brands, category pairs, genders, sellers), so
their joins are left to adaptive execution, which broadcasts them once their
runtime size is known.  Ids follow binary code-point order and are rebuilt by
every full refresh.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.labels import PRICE_BAND_ORDER, RATING_BUCKET_ORDER
from vitrine.session import Stash
from vitrine.sources.landing import attach_dense_index, partition_offsets, range_sorted

UNKNOWN = "Unknown"


def _numbered(members: DataFrame, order: list[str], id_col: str, stash: Stash) -> DataFrame:
    """Distinct members with ids 1..n in code-point order. Every task numbers its own range of members."""
    n_parts = max(1, int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    tagged = stash.put(f"{id_col}_order", range_sorted(members.distinct(), order, n_parts))
    return attach_dense_index(tagged, id_col, partition_offsets(tagged)).withColumn(id_col, (F.col(id_col) + 1).cast("int"))


def build_dimensions(products: DataFrame, raw_brand: DataFrame, stash: Stash) -> dict[str, DataFrame]:
    """The four lookups, each with an Unknown member of id 0."""
    spark = products.sparkSession
    unknown = lambda values, schema: spark.createDataFrame([values], schema)
    brands = products.select(F.col("brand_canonical").alias("brand_name")).where(F.col("brand_name") != UNKNOWN)
    categories = products.select("category", "sub_category").dropna()
    genders = products.select("gender").where(F.col("gender") != UNKNOWN)
    sellers = products.select(F.col("seller").alias("seller_name")).dropna()
    dim_brand = _numbered(brands, ["brand_name"], "brand_id", stash).join(
        raw_brand.withColumnRenamed("brand_canonical", "brand_name"), "brand_name", "left").select(
        "brand_id", "brand_name", "brand_raw", F.coalesce("is_canonicalized", F.lit(False)).alias("is_canonicalized"))
    return {
        "dim_brand": dim_brand.unionByName(unknown((0, UNKNOWN, None, False), "brand_id int, brand_name string, brand_raw string, is_canonicalized boolean")),
        "dim_category": _numbered(categories, ["category", "sub_category"], "category_id", stash).select("category_id", "category", "sub_category").unionByName(
            unknown((0, UNKNOWN, UNKNOWN), "category_id int, category string, sub_category string")),
        "dim_gender": _numbered(genders, ["gender"], "gender_id", stash).select("gender_id", "gender").unionByName(unknown((0, UNKNOWN), "gender_id int, gender string")),
        "dim_seller": _numbered(sellers, ["seller_name"], "seller_id", stash).select("seller_id", "seller_name").unionByName(
            unknown((0, UNKNOWN), "seller_id int, seller_name string")),
    }


def dimensions_long(dims: dict[str, DataFrame]) -> DataFrame:
    """All four lookups in one (dimension, id, name, sub_category, brand_raw, is_canonicalized) table."""
    b = dims["dim_brand"].select(F.lit("brand").alias("dimension"), F.col("brand_id").alias("id"), F.col("brand_name").alias("name"),
                                 F.lit(None).cast("string").alias("sub_category"), "brand_raw", "is_canonicalized")
    c = dims["dim_category"].select(F.lit("category").alias("dimension"), F.col("category_id").alias("id"), F.col("category").alias("name"),
                                    "sub_category", F.lit(None).cast("string").alias("brand_raw"), F.lit(False).alias("is_canonicalized"))
    g = dims["dim_gender"].select(F.lit("gender").alias("dimension"), F.col("gender_id").alias("id"), F.col("gender").alias("name"),
                                  F.lit(None).cast("string").alias("sub_category"), F.lit(None).cast("string").alias("brand_raw"), F.lit(False).alias("is_canonicalized"))
    s = dims["dim_seller"].select(F.lit("seller").alias("dimension"), F.col("seller_id").alias("id"), F.col("seller_name").alias("name"),
                                  F.lit(None).cast("string").alias("sub_category"), F.lit(None).cast("string").alias("brand_raw"), F.lit(False).alias("is_canonicalized"))
    return b.unionByName(c).unionByName(g).unionByName(s)


def resolve_keys(products: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Products with brand_id, category_id, gender_id, seller_id (NULL, unmatched or Unknown -> 0)."""
    b = dims["dim_brand"].where(F.col("brand_id") > 0).select(F.col("brand_name").alias("brand_canonical"), "brand_id")
    c = dims["dim_category"].where(F.col("category_id") > 0).select("category", "sub_category", "category_id")
    g = dims["dim_gender"].where(F.col("gender_id") > 0).select("gender", "gender_id")
    s = dims["dim_seller"].where((F.col("seller_id") > 0) & (F.col("seller_name") != "Unknown")).select(F.col("seller_name").alias("seller"), "seller_id")
    keyed = (
        products.join(b, "brand_canonical", "left")
        .join(c, ["category", "sub_category"], "left")
        .join(g, "gender", "left")
        .join(s, "seller", "left")
    )
    return keyed.withColumns({k: F.coalesce(F.col(k), F.lit(0)) for k in ["brand_id", "category_id", "gender_id", "seller_id"]})


DIM_PRODUCT_HEAD = [
    "product_id", "title", "description", "brand_id", "category_id", "gender_id", "seller_id", "channel",
    "listing_ids", "crawled_at", "n_listings", "n_attributes", "image_count", "pack_of", "primary_image",
    "is_category_anomaly",
]


def build_dim_product(keyed: DataFrame, attribute_columns: list[str]) -> DataFrame:
    cols = [F.when(F.col("pack_of") >= 1, F.col("pack_of")).alias("pack_of") if c == "pack_of" else F.col(c) for c in DIM_PRODUCT_HEAD]
    return keyed.select(*cols, *attribute_columns)


def money(c: str, precision: int = 10) -> Column:
    return F.round(F.col(c).cast("decimal(38,10)"), 2).try_cast(f"decimal({precision},2)").alias(c)


def build_fact_products(keyed: DataFrame) -> DataFrame:
    return keyed.select(
        "product_id", "brand_id", "category_id", "gender_id", "seller_id", "snapshot_date",
        money("mrp"), money("selling_price"), "discount_pct", "effective_discount_pct",
        F.round(F.col("avg_rating").cast("decimal(38,10)"), 2).try_cast("decimal(3,2)").alias("avg_rating"),
        "rating_bucket", "price_band", "is_out_of_stock", "any_out_of_stock", "has_rating",
        "image_count", "n_attributes", "n_listings", money("min_selling_price"), money("max_selling_price"),
    )


def product_view(fact: DataFrame, dim_product: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Each fact row with its product's title/description and the names of its lookups."""
    v = (
        fact.join(dim_product.select("product_id", "title", "description"), "product_id")
        .join(dims["dim_brand"].select("brand_id", "brand_name"), "brand_id")
        .join(dims["dim_category"].select("category_id", "category", "sub_category"), "category_id")
        .join(dims["dim_gender"].select("gender_id", "gender"), "gender_id")
        .join(dims["dim_seller"].select("seller_id", "seller_name"), "seller_id")
    )
    return v.select(
        "product_id", "title", "description", "brand_id", "brand_name", "category_id", "category", "sub_category",
        "gender_id", "gender", "seller_id", "seller_name", "snapshot_date", "mrp", "selling_price", "discount_pct",
        "effective_discount_pct", "avg_rating", "rating_bucket", "price_band", "is_out_of_stock", "any_out_of_stock",
        "has_rating", "image_count", "n_attributes", "n_listings", "min_selling_price", "max_selling_price",
    )


# ---------------------------------------------------------------------------
# Warehouse rules as violation counts
# ---------------------------------------------------------------------------

def _counts(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    aggs = [F.count_if(cond).alias(name) for name, cond in rules.items()]
    row = df.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}`" for n in rules)
    return row.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violations)").select(
        F.lit(table).alias("table_name"), "rule", F.col("violations").cast("long")
    )


def _dup_keys(df: DataFrame, table: str, keys: list[str], rule: str) -> DataFrame:
    dups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations"))
    return dups.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("violations").cast("long"))


def _orphans(child: DataFrame, parents: list[tuple[str, DataFrame]], table: str) -> DataFrame:
    """fk_<key> violations for every (key, parent) of one child table, in one pass over the child.

    Each parent contributes its distinct keys, so a left join never multiplies
    child rows even when the parent's own key is not unique; a child row whose
    key (NULL included) finds no parent is an orphan.
    """
    df = child.select(*dict.fromkeys(k for k, _ in parents))
    for i, (k, parent) in enumerate(parents):
        df = df.join(parent.select(k).distinct().withColumn(f"_found{i}", F.lit(True)), k, "left")
    return _counts(df, table, {f"fk_{k}": F.col(f"_found{i}").isNull() for i, (k, _) in enumerate(parents)})


def check_constraints(dims: dict[str, DataFrame], dim_product: DataFrame, fact: DataFrame, attrs: DataFrame) -> DataFrame:
    """(table_name, rule, violations): keys, NOT NULL, foreign keys, ranges, label sets, price sanity."""
    parts = []
    for t, (idc, names) in {
        "dim_brand": ("brand_id", ["brand_name"]),
        "dim_category": ("category_id", ["category", "sub_category"]),
        "dim_gender": ("gender_id", ["gender"]),
        "dim_seller": ("seller_id", ["seller_name"]),
    }.items():
        d = dims[t]
        parts.append(_dup_keys(d, t, [idc], "primary_key_unique"))
        parts.append(_dup_keys(d, t, names, "name_unique"))
        nn = {"primary_key_not_null": F.col(idc).isNull()}
        for n in names:
            nn[f"{n}_not_null"] = F.col(n).isNull()
        last = names[-1]
        nn["id0_is_unknown"] = (F.col(idc) == 0) & ~F.coalesce(F.col(last) == UNKNOWN, F.lit(False))
        parts.append(_counts(d, t, nn))
    parts.append(_dup_keys(dim_product, "dim_product", ["product_id"], "primary_key_unique"))
    parts.append(_counts(dim_product, "dim_product", {
        "primary_key_not_null": F.col("product_id").isNull(),
        "title_not_null": F.col("title").isNull(),
        "listing_ids_not_null": F.col("listing_ids").isNull(),
        "crawled_at_not_null": F.col("crawled_at").isNull(),
        "n_listings_at_least_1": ~F.coalesce(F.col("n_listings") >= 1, F.lit(False)),
        "n_attributes_not_negative": ~F.coalesce(F.col("n_attributes") >= 0, F.lit(False)),
        "image_count_not_negative": ~F.coalesce(F.col("image_count") >= 0, F.lit(False)),
        "pack_of_at_least_1": F.col("pack_of") < 1,
        "is_category_anomaly_not_null": F.col("is_category_anomaly").isNull(),
    }))
    parts.append(_dup_keys(fact, "fact_products", ["product_id"], "primary_key_unique"))
    parts.append(_counts(fact, "fact_products", {
        "primary_key_not_null": F.col("product_id").isNull(),
        "snapshot_date_not_null": F.col("snapshot_date").isNull(),
        "mrp_positive": F.col("mrp") <= 0,
        "selling_price_positive": F.col("selling_price") <= 0,
        "discount_pct_range": ~F.col("discount_pct").between(0, 100),
        "effective_discount_pct_range": ~F.col("effective_discount_pct").between(0, 100),
        "avg_rating_range": ~F.col("avg_rating").between(0, 5),
        "rating_bucket_label": ~F.col("rating_bucket").isin(RATING_BUCKET_ORDER),
        "price_band_label": ~F.col("price_band").isin(PRICE_BAND_ORDER),
        "flags_not_null": F.col("is_out_of_stock").isNull() | F.col("any_out_of_stock").isNull() | F.col("has_rating").isNull(),
        "counts_valid": ~F.coalesce((F.col("image_count") >= 0) & (F.col("n_attributes") >= 0) & (F.col("n_listings") >= 1), F.lit(False)),
        "selling_price_le_mrp": F.col("selling_price") > F.col("mrp"),
        "min_le_max_price": F.col("min_selling_price") > F.col("max_selling_price"),
    }))
    parts.append(_dup_keys(attrs, "product_attributes", ["product_id", "attr_key", "attr_value"], "primary_key_unique"))
    parts.append(_counts(attrs, "product_attributes", {
        "primary_key_not_null": F.col("product_id").isNull() | F.col("attr_key").isNull() | F.col("attr_value").isNull(),
    }))
    lookups = [("brand_id", dims["dim_brand"]), ("category_id", dims["dim_category"]),
               ("gender_id", dims["dim_gender"]), ("seller_id", dims["dim_seller"])]
    parts.append(_orphans(dim_product, lookups, "dim_product"))
    parts.append(_orphans(fact, [*lookups, ("product_id", dim_product)], "fact_products"))
    parts.append(_orphans(attrs, [("product_id", dim_product)], "product_attributes"))
    return reduce(DataFrame.unionByName, parts)
