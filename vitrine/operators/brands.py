"""Brand repair: truncated brand spellings are restored from seller names.

Sellers are often named after the full brand ("Black Beatle"), while scraped
brand fields are cut short ("Black Beat").  Vocabulary counts are the evidence;
sellers are listed under the beginnings of their names, so a brand finds those that
go on from it by an equality join on its whole name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.parsing import clean_seller
from vitrine.functions.text import brand_key, clean_text
from vitrine.functions.variant import as_string, field

MIN_SELLER_COUNT = 10  # a seller spelling needs this many records to repair a brand
MIN_KEY_LEN = 3  # shorter brand keys are never repaired or suspected
MIN_EXTENSION = 2  # a repair must add at least this many key characters
MAX_SUSPECT_KEY_LEN = 10  # brand keys up to this length are suspected when any seller extends them


def brand_seller_vocabulary(objects: DataFrame, position: str = "src_index", by: list[str] | None = None) -> DataFrame:
    """(kind, name, n, first_src_index) over object records, rejected ones included.

    first_src_index is the smallest `position` among the records; any column that
    orders records in file order will do (the merge jobs use (src_file, line_no)).
    `by` adds grouping columns (such as the landing day).
    """
    v = F.col("v")
    by = by or []
    texts = objects.select(
        *by,
        F.col(position).alias("src_index"),
        clean_text(as_string(field(v, "brand"))).alias("_brand"),
        clean_text(as_string(field(v, "seller"))).alias("_seller"),
    )
    # `stack` gives both rows as they are; exploding an array would first test each record whether it has any, cleaning its names again.
    names = texts.select(*by, "src_index", F.stack(
        F.lit(2), F.lit("brand"), F.col("_brand"), F.lit("seller"), clean_seller(F.col("_seller"))).alias("kind", "name"))
    return (
        names.filter(F.col("name").isNotNull())
        .groupBy(*by, "kind", "name")
        .agg(F.count(F.lit(1)).alias("n"), F.min("src_index").alias("first_src_index"))
    )


def build_brand_map(vocabulary: DataFrame, overrides: DataFrame) -> DataFrame:
    """One row per brand spelling: brand, brand_canonical, brand_corrected, brand_suspected_truncated."""
    sellers = (
        vocabulary.filter(F.col("kind") == "seller")
        .withColumn("skey", brand_key(F.col("name")))
        .groupBy("skey")
        .agg(
            # most frequent spelling, ties to the one seen first; keep its own count
            F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("first_src_index").alias("first"), F.col("name").alias("name"))).alias("best")
        )
        .select(
            "skey",
            F.col("best.name").alias("seller_name"),
            (-F.col("best.neg_n")).alias("seller_n"),
            F.col("best.first").alias("seller_first"),
            F.length("skey").alias("skey_len"),
        )
        .filter(F.col("skey_len") > MIN_KEY_LEN)
    )
    brands = vocabulary.filter(F.col("kind") == "brand").select(F.col("name").alias("brand")).withColumn("bkey", brand_key(F.col("brand"))).withColumn(
        "bkey_len", F.length("bkey"))
    lengths = sorted(r[0] for r in brands.select("bkey_len").distinct().collect() if r[0] >= MIN_KEY_LEN)  # one number for each length
    # Every seller stands under each beginning that is as long as some brand. What a brand needs to know is
    # settled for each beginning before the join, so a beginning that many sellers share is one row.
    beginnings = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n < F.col("skey_len"))
    strong = F.col("seller_n") >= MIN_SELLER_COUNT
    extended = sellers.withColumn("n_chars", F.explode(beginnings)).groupBy(F.left("skey", F.col("n_chars")).alias("bkey")).agg(
        F.min(
            F.when(
                strong,
                F.struct(
                    (-F.col("skey_len")).alias("neg_len"),
                    (-F.col("seller_n")).alias("neg_n"),
                    F.col("seller_first").alias("first"),
                    F.col("seller_name").alias("name"),
                ),
            )
        ).alias("pick"),
        F.lit(True).alias("any_candidate"),
    )
    picked = brands.join(extended, "bkey", "left")
    repaired = F.when(
        (F.col("bkey_len") >= MIN_KEY_LEN)
        & F.col("pick").isNotNull()
        & ((-F.col("pick.neg_len")) >= F.col("bkey_len") + MIN_EXTENSION),
        F.col("pick.name"),
    )
    ov = overrides.select(F.col("raw_brand").alias("brand"), F.col("canonical_brand"))
    out = picked.join(F.broadcast(ov), "brand", "left").withColumn(
        "brand_canonical", F.coalesce(F.col("canonical_brand"), repaired, F.col("brand"))
    )
    corrected = F.col("brand_canonical") != F.col("brand")
    suspected = corrected | (
        F.col("bkey_len").between(MIN_KEY_LEN, MAX_SUSPECT_KEY_LEN) & F.coalesce(F.col("any_candidate"), F.lit(False))
    )
    return out.select(
        "brand", "brand_canonical", corrected.alias("brand_corrected"), suspected.alias("brand_suspected_truncated")
    )


def apply_brand_map(listings: DataFrame, brand_map: DataFrame) -> DataFrame:
    """Attach brand_canonical / corrected / suspected by exact cleaned spelling; NULL brand -> NULL, false, false."""
    joined = listings.join(brand_map, "brand", "left")
    return joined.withColumns(
        {
            "brand_canonical": F.when(F.col("brand").isNotNull(), F.coalesce(F.col("brand_canonical"), F.col("brand"))),
            "brand_corrected": F.coalesce(F.col("brand_corrected"), F.lit(False)),
            "brand_suspected_truncated": F.coalesce(F.col("brand_suspected_truncated"), F.lit(False)),
        }
    )
