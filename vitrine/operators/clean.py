"""Cleaning and derivation of accepted records into listing rows.

All cleaners are column expressions over the parsed body, applied in two staged
projections: one that pulls typed values out of the VARIANT, one that derives
labels from them.  No shuffle happens here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import labels
from vitrine.functions.parsing import (
    clean_seller,
    parse_crawl_time,
    parse_discount,
    parse_price,
    parse_rating,
)
from vitrine.functions.text import WHITESPACE_RUN, clean_text, strip_ws
from vitrine.functions.variant import as_array, as_string, field, is_present, vtype
from vitrine.rules import Rules

GENDER_ORDER = ["Men", "Women", "Kids", "Mixed"]


def _literal_map(d: dict) -> Column | None:
    if not d:
        return None
    args = []
    for k, v in d.items():
        args += [F.lit(k), F.lit(v)]
    return F.create_map(*args)


def text_field(name: str) -> Column:
    return clean_text(as_string(field("v", name)))


def truthy(fv: Column) -> Column:
    """Python truthiness of a JSON value: absent, null, false, 0, '' and empty containers are false."""
    t = vtype(fv)
    return (
        F.when(fv.isNull() | (t == "VOID"), F.lit(False))
        .when(t == "BOOLEAN", F.variant_get(fv, "$", "boolean"))
        .when(t == "STRING", F.length(F.variant_get(fv, "$", "string")) > 0)
        .when(t.startswith("ARRAY"), F.size(F.try_variant_get(fv, "$", "array<variant>")) > 0)
        .when(t.startswith("OBJECT"), F.to_json(fv) != "{}")
        .otherwise(F.coalesce(F.try_variant_get(fv, "$", "double") != 0, F.lit(True)))
    )


def canonical_attr_key(key: Column, rules: Rules) -> Column:
    """Trim, look up the synonym table exactly, else collapse inner white space."""
    t = strip_ws(key)
    syn = _literal_map(rules.attr_synonyms)
    collapsed = F.regexp_replace(t, WHITESPACE_RUN, " ")
    return collapsed if syn is None else F.coalesce(F.try_element_at(syn, t), collapsed)


def item_maps(details: Column) -> Column:
    """Each item of product_details as a map from key to value; NULL where the item is not an object."""
    return F.transform(as_array(details), lambda x: F.try_variant_get(x, "$", "map<string,variant>"))


def pairs_in_page_order(maps: Column, body: Column) -> Column:
    """Every key/value pair of the items' maps, in the order in which the page gives them.

    A VARIANT keeps the keys of an object sorted. Only where an object has several keys are their
    places read from the text of the listing. A repeated key stands where it first occurs, with its
    last value.
    """
    several = F.exists(maps, lambda m: F.size(m) > 1)
    texts = F.when(several, F.from_json(body, "product_details array<string>")["product_details"])
    keys = F.zip_with(maps, F.coalesce(texts, F.array().cast("array<string>")), lambda m, text: F.struct(
        m.alias("m"), F.coalesce(F.when(F.size(m) > 1, F.array_distinct(F.json_object_keys(text))), F.map_keys(m)).alias("keys")))
    return _pairs(keys, lambda e: F.transform(e["keys"], lambda k: F.struct(k.alias("key"), F.element_at(e["m"], k).alias("value"))))


def detail_pairs_of(details: Column) -> Column:
    """Every key/value pair of the object items of product_details; the keys of one object in no set order.

    array<struct<item int (1-based item position), key string, value variant>>.
    Items that are not objects are skipped.
    """
    return _pairs(item_maps(details), F.map_entries)


def _pairs(items: Column, entries) -> Column:
    per_item = F.transform(items, lambda e, i: F.transform(
        entries(e), lambda kv: F.struct((i + 1).alias("item"), kv["key"].alias("key"), kv["value"].alias("value"))))
    return F.coalesce(F.flatten(F.filter(per_item, lambda x: x.isNotNull())), F.array().cast("array<struct<item:int,key:string,value:variant>>"))


def kept_attributes(pairs: Column, rules: Rules) -> Column:
    """Canonical (attr_key, attr_key_original, attr_value) with a non-blank string value, in order."""
    mapped = F.transform(
        pairs,
        lambda p: F.struct(
            canonical_attr_key(p["key"], rules).alias("attr_key"),
            p["key"].alias("attr_key_original"),
            clean_text(as_string(p["value"])).alias("attr_value"),
        ),
    )
    return F.filter(mapped, lambda a: a["attr_value"].isNotNull())


def first_value(attrs: Column, key: str) -> Column:
    """attr_value of the first kept attribute named `key`; NULL when there is none.

    A position lookup rather than a lambda, so the projection stays in generated code.
    """
    pos = F.array_position(attrs["attr_key"], key).cast("int")
    return F.when(pos > 0, F.element_at(attrs, pos)["attr_value"])


def word_tokens(text: Column) -> Column:
    """Lower-case tokens of a text split at commas and white space.

    Lower-casing never makes or removes a separator, so lower-casing the whole
    text first gives the same tokens as lower-casing each token.
    """
    return F.split(F.lower(text), r"(?U)[,\s]+")


def gender_of_tokens(toks: Column, rules: Rules) -> Column:
    """Men with Women is Mixed; otherwise the first of Men, Women, Kids, Mixed named by a token; NULL when none.

    Each label is one `arrays_overlap` of the tokens with that label's words from
    the token table (empty tokens never match).
    """
    words: dict[str, list[str]] = {}
    for tok, g in rules.gender_tokens.items():
        if tok:
            words.setdefault(g, []).append(tok)

    def has(g: str) -> Column:
        if g not in words:
            return F.lit(False)
        return F.coalesce(F.arrays_overlap(toks, F.array(*[F.lit(w) for w in words[g]])), F.lit(False))

    expr = F.when(has("Men") & has("Women"), F.lit("Mixed"))
    for g in GENDER_ORDER:
        expr = expr.when(has(g), F.lit(g))
    return expr


def classify_gender(text: Column, rules: Rules) -> Column:
    return gender_of_tokens(word_tokens(text), rules)


def taxonomy_matches(cat: Column, sub: Column, rules: Rules) -> dict[str, Column]:
    """The three tests of the taxonomy repair, to be staged before `repair_taxonomy_cols`."""
    lsub, lcat = F.lower(sub), F.lower(cat)
    hit = F.lit(None).cast("string")
    for p in reversed(rules.channel_prefixes):  # first prefix in priority order wins
        hit = F.when(F.startswith(lsub, F.lower(F.lit(p))), F.lit(p)).otherwise(hit)
    return {
        "_same": sub.isNull() | (lsub == lcat),
        "_suffix": F.coalesce(F.endswith(lsub, lcat) & (F.length(sub) > F.length(cat)), F.lit(False)),
        "_lead": F.btrim(F.left(sub, F.length(sub) - F.length(cat)), F.lit(" ,")),
        "_hit": hit,
    }


def repair_taxonomy_cols(cat: Column, sub: Column, rules: Rules | None = None) -> dict[str, Column]:
    """sub_category, channel and sub_category_normalized from the staged `taxonomy_matches` columns."""
    same, suffix, lead, hit = F.col("_same"), F.col("_suffix"), F.col("_lead"), F.col("_hit")
    sub_out = F.when(same | suffix | hit.isNotNull(), cat).otherwise(sub)
    channel = F.when(same, F.lit(None)).when(suffix, lead).otherwise(hit)
    normalized = ~same & (suffix | hit.isNotNull())
    return {"sub_category": sub_out, "channel": channel, "sub_category_normalized": normalized}


TEXT_FIELDS = {
    "url": "url", "title": "title", "description": "description", "category": "category", "sub_raw": "sub_category",
    "brand": "brand", "seller_clean": "seller", "mrp_text": "actual_price", "price_text": "selling_price",
    "disc_text": "discount", "rating_text": "average_rating", "crawl_text": "crawled_at",
}
RAW_PRESENCE = {"mrp_raw": "actual_price", "price_raw": "selling_price", "disc_raw": "discount",
                "rating_raw": "average_rating", "crawl_raw": "crawled_at"}


def listing_frame(accepted: DataFrame, rules: Rules) -> DataFrame:
    """Accepted, parsed records -> listing rows (before brand repair and duplicate flags).

    Three staged projections: (1) pull and clean the text of each field from the
    VARIANT once, (2) parse values and split tokens, (3) derive labels.  Catalyst
    keeps the stages apart rather than re-evaluating an expensive expression in
    every branch that uses it.  Only (1) holds lambdas (images, attributes), which
    have no generated code; (2) and (3) use position and overlap lookups instead,
    so they run as generated code.  Keeps `attrs`, the array of kept attributes, so
    attribute rows, the pivot and previews come from it without re-reading the body.
    """
    v = F.col("v")
    images = as_array(field(v, "images"))
    kept_images = F.transform(
        F.filter(images, lambda x: clean_text(as_string(x)).isNotNull()),
        lambda x: F.variant_get(x, "$", "string"),
    )
    keys = ["src_file", "line_no", "src_index"]
    flags = ["title_missing", "crawled_at_missing", "images_not_list", "out_of_stock_not_bool"]
    stage1 = accepted.withColumn("_maps", item_maps(field(v, "product_details"))).select(
        *keys, *flags,
        as_string(field(v, "_id")).alias("listing_id"),
        as_string(field(v, "pid")).alias("product_id"),
        *[text_field(src).alias(name) for name, src in TEXT_FIELDS.items()],
        *[is_present(field(v, src)).alias(name + "_present") for name, src in RAW_PRESENCE.items()],
        truthy(field(v, "out_of_stock")).alias("is_out_of_stock"),
        kept_images.alias("images"),
        kept_attributes(pairs_in_page_order(F.col("_maps"), F.col("body")), rules).alias("attrs"),
    )
    ideal_for = first_value(F.col("attrs"), "Ideal For")
    stage2 = stage1.select(
        *keys, *flags, "listing_id", "product_id", "url", "title", "description", "category", "sub_raw", "brand",
        *[name + "_present" for name in RAW_PRESENCE], "is_out_of_stock", "attrs",
        clean_seller(F.col("seller_clean")).alias("seller"),
        parse_price(F.col("mrp_text")).alias("mrp"),
        parse_price(F.col("price_text")).alias("selling_price"),
        parse_discount(F.col("disc_text")).alias("discount_pct"),
        parse_rating(F.col("rating_text")).alias("avg_rating"),
        parse_crawl_time(F.col("crawl_text")).alias("crawled_at"),
        F.coalesce(F.size("images"), F.lit(0)).alias("image_count"),
        F.try_element_at("images", F.lit(1)).alias("primary_image"),
        ideal_for.alias("ideal_for"),
        word_tokens(ideal_for).alias("_t_ideal"),
        word_tokens(F.col("title")).alias("_t_title"),
        F.regexp_extract(first_value(F.col("attrs"), "Pack of"), "[0-9]+", 0).alias("_pack"),
        *[c.alias(n) for n, c in taxonomy_matches(F.col("category"), F.col("sub_raw"), rules).items()],
    )
    by_ideal = gender_of_tokens(F.col("_t_ideal"), rules)
    by_title = gender_of_tokens(F.col("_t_title"), rules)
    tax = repair_taxonomy_cols(F.col("category"), F.col("sub_raw"))
    return stage2.select(
        *keys, "listing_id", "product_id", "url", "title", "description", "category",
        tax["sub_category"].alias("sub_category"),
        tax["channel"].alias("channel"),
        tax["sub_category_normalized"].alias("sub_category_normalized"),
        (F.col("category") == "Toys").alias("is_category_anomaly"),
        "brand", "seller", "mrp", "selling_price", "discount_pct",
        labels.effective_discount(F.col("mrp"), F.col("selling_price")).alias("effective_discount_pct"),
        "avg_rating",
        F.col("avg_rating").isNotNull().alias("has_rating"),
        labels.price_band(F.col("selling_price")).alias("price_band"),
        labels.rating_bucket(F.col("avg_rating")).alias("rating_bucket"),
        "is_out_of_stock", "crawled_at",
        F.to_date(F.col("crawled_at")).alias("snapshot_date"),
        "image_count", "primary_image",
        F.size("attrs").alias("n_attributes"),
        F.when(F.col("_pack") != "", F.col("_pack").try_cast("int")).alias("pack_of"),
        "ideal_for",
        F.coalesce(by_ideal, by_title, F.lit("Unknown")).alias("gender"),
        F.when(by_ideal.isNotNull(), "ideal_for").when(by_title.isNotNull(), "title").otherwise("none").alias("gender_source"),
        *flags,
        (F.col("mrp_raw_present") & F.col("mrp").isNull()).alias("has_invalid_mrp"),
        (F.col("price_raw_present") & F.col("selling_price").isNull()).alias("has_invalid_selling_price"),
        (F.col("rating_raw_present") & F.col("avg_rating").isNull()).alias("has_invalid_rating"),
        (F.col("disc_raw_present") & F.col("discount_pct").isNull()).alias("has_malformed_discount"),
        (F.col("crawl_raw_present") & F.col("crawled_at").isNull()).alias("has_invalid_crawled_at"),
        F.col("description").isNull().alias("has_no_description"),
        "attrs",
    )


def attribute_rows(listings: DataFrame) -> DataFrame:
    """One row per kept attribute: (src_file, line_no, attr_pos, listing_id, product_id, key, original, value, len)."""
    return listings.select(
        "src_file", "line_no", "src_index", "listing_id", "product_id",
        F.posexplode("attrs").alias("_p", "a"),
    ).select(
        "src_file", "line_no",
        (F.col("_p") + 1).cast("int").alias("attr_pos"),
        "listing_id", "product_id",
        F.col("a.attr_key").alias("attr_key"),
        F.col("a.attr_key_original").alias("attr_key_original"),
        F.col("a.attr_value").alias("attr_value"),
        F.length("a.attr_value").alias("attr_value_len"),
        "src_index",
    )


def attribute_key_mapping(accepted: DataFrame, rules: Rules) -> DataFrame:
    """Occurrences per (original key, canonical key), counted before empty values are dropped."""
    # The outer form spares a test whether a record has pairs at all, for which its text would be parsed again.
    pairs = accepted.select(F.explode_outer(detail_pairs_of(field("v", "product_details"))).alias("p")).filter(F.col("p").isNotNull())
    return (
        pairs.select(
            F.col("p.key").alias("attr_key_original"),
            canonical_attr_key(F.col("p.key"), rules).alias("attr_key"),
        )
        .groupBy("attr_key_original", "attr_key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
