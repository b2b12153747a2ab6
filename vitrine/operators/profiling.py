"""Profiles of the raw crawl, for the data-quality review.

They read object records (rejected ones included) through the parsed VARIANT,
so JSON types are reported as delivered, and use looser parsing than cleaning:
prices only lose commas and may be zero or negative; discounts must read
'NN% off'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.labels import round_half_up
from vitrine.functions.parsing import loose_discount, loose_number, loose_price
from vitrine.functions.ranking import rank_all, top_k, top_k_per_group, values_at_ranks
from vitrine.functions.text import is_blank, strip_ws
from vitrine.functions.variant import as_array, as_string, as_text, field, is_array, is_present, json_type, vtype

# The seventeen fields of a listing, in page order.
LISTING_FIELDS = [
    "_id", "pid", "url", "title", "description", "category", "sub_category", "brand", "seller",
    "actual_price", "selling_price", "discount", "average_rating", "out_of_stock", "crawled_at", "images",
    "product_details",
]


def raw_fields(objects: DataFrame) -> DataFrame:
    """Object records with one VARIANT column per listing field (SQL NULL when absent).

    Written once, this lets every profile read just the fields it needs instead
    of the whole body.
    """
    return objects.select("src_file", "line_no", "src_index", *[field(F.col("v"), f).alias(f) for f in LISTING_FIELDS])


def _fld(name: str) -> Column:
    return F.col(f"`{name}`")


def _fields_long(objects: DataFrame) -> DataFrame:
    return objects.select(
        "src_index",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), _fld(f).alias("fv")) for f in LISTING_FIELDS])).alias("x"),
    ).select("src_index", "x.field", "x.fv")


def profile_fields(objects: DataFrame) -> DataFrame:
    t = json_type(F.col("fv"))
    empty = (
        ((t == "string") & (as_string(F.col("fv")) == ""))
        | ((t == "array") & (F.size(as_array(F.col("fv"))) == 0))
        | ((t == "object") & (F.to_json(F.col("fv")) == "{}"))
    )
    g = _fields_long(objects).groupBy("field").agg(
        F.count_if(F.col("fv").isNotNull()).alias("present"),
        F.count_if(F.col("fv").isNull() | (t == "null")).alias("missing"),
        F.count_if(t == "null").alias("explicit_null"),
        F.count_if(empty).alias("empty"),
        *[F.count_if(t == k).alias(f"n_{k}") for k in ["string", "number", "boolean", "array", "object"]],
    )
    return g


def profile_uniqueness(records: DataFrame) -> DataFrame:
    v = F.col("v")
    is_obj = F.col("json_type") == "object"
    base = records.select(
        is_obj.alias("obj"),
        F.when(is_obj, F.sha2(F.to_json(v), 256)).alias("h"),
        F.when(is_obj, as_string(field(v, "_id"))).alias("id"),
        F.when(is_obj, as_string(field(v, "pid"))).alias("pid"),
        F.when(is_obj, as_string(field(v, "url"))).alias("url"),
    )
    totals = base.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(~F.col("obj")).alias("malformed"),
        F.count_distinct("h").alias("distinct_records"),
        F.count_if("obj").alias("_objects"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct("pid").alias("distinct_pids"),
        F.count_distinct("url").alias("distinct_urls"),
    )
    pids = base.groupBy("pid").agg(F.count("pid").alias("n")).filter(F.col("n") >= 2).agg(
        F.count(F.lit(1)).alias("repeated_pids"), F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("surplus_rows"))
    return totals.crossJoin(pids).select(  # two single-row aggregates
        "total_records", "malformed", "distinct_records",
        (F.col("_objects") - F.col("distinct_records")).alias("duplicate_records"),
        "distinct_ids", "distinct_pids", "distinct_urls", F.col("repeated_pids").cast("long"),
        F.col("surplus_rows").cast("long"))


def profile_text_lengths(objects: DataFrame) -> DataFrame:
    long = objects.select(F.explode(F.array(
        F.struct(F.lit("title").alias("field"), as_string(_fld("title")).alias("s")),
        F.struct(F.lit("description").alias("field"), as_string(_fld("description")).alias("s")),
    )).alias("x")).select("x.*").filter(F.col("s").isNotNull())
    return long.groupBy("field").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.length("s")).cast("long").alias("min_len"),
        F.max(F.length("s")).cast("long").alias("max_len"), F.avg(F.length("s")).alias("mean_len"))


def _numeric_long(objects: DataFrame) -> DataFrame:
    specs = [
        ("actual_price", lambda s: loose_price(s)),
        ("selling_price", lambda s: loose_price(s)),
        ("average_rating", lambda s: loose_number(s)),
        ("discount", lambda s: loose_discount(s)),
    ]
    return objects.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), as_string(_fld(name)).alias("s"), fn(as_string(_fld(name))).alias("x"))
        for name, fn in specs
    ])).alias("r")).select("r.*")


def profile_numeric(objects: DataFrame) -> DataFrame:
    """Counts, range, mean, deviation and exact ranks of the numeric fields, from the count of each distinct value."""
    values = _numeric_long(objects).groupBy("field", F.col("x").alias("value")).agg(F.count(F.lit(1)).alias("n"), F.count("s").alias("strings"))
    x, n = F.col("value"), F.when(F.col("value").isNotNull(), F.col("n"))
    # The deviation of weighted values: sums around a fixed point would lose digits, so the mean comes first.
    stats = values.groupBy("field").agg(
        F.sum(F.when(F.col("field") == "discount", F.coalesce(n, F.lit(0))).otherwise(F.col("strings"))).alias("n"),
        F.coalesce(F.sum(n), F.lit(0)).alias("valid"), F.min(x).alias("min"), F.max(x).alias("max"), F.try_divide(F.sum(x * n), F.sum(n)).alias("mean"))
    spread = values.join(stats.select("field", "mean", "valid"), "field").groupBy("field").agg(
        F.when(F.max("valid") > 1, F.sqrt(F.sum(n * (x - F.col("mean")) ** 2) / (F.max("valid") - 1))).otherwise(F.lit(0.0)).alias("stddev"))
    v = F.col("valid")
    ranks = stats.filter(v > 0).select("field", F.inline(F.array(*(F.struct(F.lit(name).alias("name"), rank.cast("long").alias("rank")) for name, rank in (
        ("low", F.floor((v + 1) / 2)), ("high", F.ceil((v + 1) / 2)), ("p1", F.greatest(F.lit(1), F.floor(0.01 * v))), ("p99", F.greatest(F.lit(1), F.floor(0.99 * v))))))))
    at = values_at_ranks(values.filter(x.isNotNull()).select("field", "value", "n"), ranks, "field").groupBy("field").pivot("name", ["low", "high", "p1", "p99"]).agg(F.first("value"))
    fields = objects.sparkSession.createDataFrame([(f,) for f in ["actual_price", "selling_price", "average_rating", "discount"]], "field string")
    return fields.join(stats, "field", "left").join(spread, "field", "left").join(at, "field", "left").select(
        "field", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.coalesce("valid", F.lit(0)).cast("long").alias("valid"), "min", "max", "mean",
        ((F.col("low") + F.col("high")) / 2).alias("median"), F.when(v > 0, F.col("stddev")).alias("stddev"), "p1", "p99")


def profile_invalid_values(objects: DataFrame) -> DataFrame:
    rows = []
    for name in ["actual_price", "selling_price"]:
        s = as_string(_fld(name))
        rows.append(F.struct(F.lit(name).alias("field"), F.when(s.isNotNull() & loose_price(s).isNull(), "unparseable").alias("issue")))
    rs = as_string(_fld("average_rating"))
    r = loose_number(rs)
    rows.append(F.struct(F.lit("average_rating").alias("field"), F.when(rs.isNotNull() & r.isNull(), "unparseable").when(
        r == 0, "zero").when((r < 0) | (r > 5), "out_of_range").alias("issue")))
    d = _fld("discount")
    ds = as_string(d)
    dx = loose_discount(ds)
    missing = d.isNull() | (vtype(d) == "VOID") | (ds == "")
    rows.append(F.struct(F.lit("discount").alias("field"), F.when(missing, "missing").when(dx.isNull(), "malformed").when(
        dx > 100, "out_of_range").alias("issue")))
    long = objects.select(F.explode(F.array(*rows)).alias("r")).select("r.*").filter(F.col("issue").isNotNull())
    return long.groupBy("field", "issue").agg(F.count(F.lit(1)).alias("n"))


def profile_discount_consistency(objects: DataFrame) -> DataFrame:
    mrp = loose_price(as_string(_fld("actual_price")))
    sp = loose_price(as_string(_fld("selling_price")))
    d = loose_discount(as_string(_fld("discount")))
    base = objects.select(mrp.alias("mrp"), sp.alias("sp"), d.alias("d"))
    expected = round_half_up(F.col("mrp") * (F.lit(1.0) - F.col("d") / 100.0), 2)
    status = F.when(F.col("mrp").isNull() | F.col("sp").isNull() | F.col("d").isNull(), "unverifiable").when(
        F.abs(expected - F.col("sp")) > 1.0, "mismatch").otherwise("consistent")
    agg = base.agg(*[F.count_if(status == s).alias(s) for s in ["consistent", "mismatch", "unverifiable"]],
                   F.count_if((F.col("mrp") <= 0) | (F.col("sp") <= 0)).alias("non_positive_price"))
    return agg.selectExpr("stack(4, 'consistent', consistent, 'mismatch', mismatch, 'unverifiable', unverifiable, "
                          "'non_positive_price', non_positive_price) as (status, n)").select("status", F.col("n").cast("long"))


def profile_stock_flag(objects: DataFrame) -> DataFrame:
    fv = _fld("out_of_stock")
    t = json_type(fv)
    value = F.when(fv.isNull() | (t == "null"), "missing").when(
        t == "boolean", F.when(F.variant_get(fv, "$", "boolean"), "true").otherwise("false")).otherwise(F.concat(F.lit("type:"), t))
    return objects.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))


def profile_crawl_months(objects: DataFrame) -> DataFrame:
    s = as_string(_fld("crawled_at"))
    month = F.concat(F.substring(s, 7, 4), F.lit("-"), F.substring(s, 4, 2))
    return objects.filter(~is_blank(s)).groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("n"))


def profile_arrays(objects: DataFrame) -> DataFrame:
    base = objects.select(
        F.size(as_array(_fld("images"))).alias("img"),
        is_array(_fld("images")).alias("img_arr"),
        F.size(as_array(_fld("product_details"))).alias("pd"),
        is_array(_fld("product_details")).alias("pd_arr"),
    )

    def stats(col: str, arr: str, name: str) -> list[Column]:
        x = F.when(F.col(arr), F.col(col))
        return [F.struct(F.lit(name).alias("field"), F.lit(s).alias("stat"), e.cast("double").alias("value"))
                for s, e in (("min_len", F.min(x)), ("max_len", F.max(x)), ("mean_len", F.avg(x)))]

    one = base.agg(F.array(
        *stats("img", "img_arr", "images"),
        F.struct(F.lit("images").alias("field"), F.lit("non_array").alias("stat"), F.count_if(~F.col("img_arr")).cast("double").alias("value")),
        *stats("pd", "pd_arr", "product_details"),
        F.struct(F.lit("product_details").alias("field"), F.lit("records_with_any").alias("stat"),
                 F.count_if(F.col("pd_arr") & (F.col("pd") > 0)).cast("double").alias("value")),
    ).alias("a")).select(F.inline("a"))
    counts = base.filter("img_arr").groupBy("img").agg(F.count(F.lit(1)).alias("n"))
    top = top_k(counts, [F.col("n").desc(), F.col("img").asc()], 10).select(
        F.lit("images").alias("field"), F.concat(F.lit("count="), F.col("img").cast("string")).alias("stat"),
        F.col("n").cast("double").alias("value"))
    return one.unionByName(top)


def raw_detail_pairs(objects: DataFrame) -> DataFrame:
    """(src_file, line_no, item, key, value) for every pair of object items of product_details."""
    from vitrine.operators.clean import detail_pairs_of

    return objects.select("src_file", "line_no", "src_index", F.explode(detail_pairs_of(_fld("product_details"))).alias("p")).select(
        "src_file", "line_no", "src_index", "p.item", "p.key", "p.value")


def profile_attribute_keys(objects: DataFrame) -> DataFrame:
    pairs = raw_detail_pairs(objects)
    s = as_string(F.col("value"))
    return pairs.groupBy(F.col("key").alias("raw_key")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct(as_text(F.col("value"))).alias("distinct_values"),
        F.min(F.length(s)).cast("long").alias("min_len"),
        F.max(F.length(s)).cast("long").alias("max_len"),
    )


def profile_categoricals(objects: DataFrame, k: int = 50) -> DataFrame:

    def nb(name: str) -> Column:
        s = as_string(_fld(name))
        return F.when(~is_blank(s), s)

    cat, sub = nb("category"), nb("sub_category")
    long = objects.select(F.explode(F.array(
        *[F.struct(F.lit(f).alias("field"), nb(f).alias("value")) for f in ["category", "sub_category", "brand", "seller"]],
        F.struct(F.lit("category_x_sub").alias("field"), F.concat(cat, F.lit(" | "), sub).alias("value")),
    )).alias("x")).select("x.*").filter(F.col("value").isNotNull())
    counts = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    card = counts.groupBy("field").agg(F.count(F.lit(1)).alias("cardinality"))
    order = [F.col("n").desc(), F.col("value").asc()]
    pairs = F.col("field") == "category_x_sub"
    ranked = top_k_per_group(counts.filter(~pairs), ["field"], order, k).unionByName(rank_all(counts.filter(pairs), order, ["n"]))
    return ranked.join(card, "field").select("field", "rank", "value", "n", "cardinality")


def profile_examples(objects: DataFrame, k: int = 5) -> DataFrame:
    """The first k values of each field: their places are found first, then only those records are read for their values."""
    present = F.array_compact(F.array(*(F.when(is_present(_fld(f)), F.lit(f)) for f in LISTING_FIELDS)))
    places = top_k_per_group(objects.select("src_index", F.explode(present).alias("field")), ["field"], [F.col("src_index").asc()], k, "ordinal").collect()
    found = objects.sparkSession.createDataFrame(places, "src_index long, field string, ordinal int")  # k for each field
    values = _fields_long(objects.filter(F.col("src_index").isin([r["src_index"] for r in places])))
    width = F.when(F.col("field").isin("title", "description"), 160).otherwise(120)
    return values.join(F.broadcast(found), ["src_index", "field"]).select("field", "ordinal", F.left(as_text(F.col("fv")), width).alias("example"))


def duplicate_evidence(objects: DataFrame, n_pids: int = 4, rows: int = 8) -> DataFrame:
    base = objects.select("src_index", as_string(_fld("pid")).alias("pid"), "title", "actual_price", "selling_price", "brand",
                          "product_details").filter(F.col("pid").isNotNull())
    repeated = base.groupBy("pid").agg(F.count(F.lit(1)).alias("n"), F.min("src_index").alias("first")).filter(F.col("n") >= 2)
    chosen = top_k(repeated, [F.col("first").asc()], n_pids, "_r").select("pid")
    picked = base.join(F.broadcast(chosen), "pid", "left_semi")
    top = top_k_per_group(picked, ["pid"], [F.col("src_index").asc()], rows, "ordinal")
    from vitrine.operators.clean import detail_pairs_of

    pairs = detail_pairs_of(_fld("product_details"))

    def joined(key: str) -> Column:
        vals = F.transform(F.filter(pairs, lambda p: p["key"] == F.lit(key)), lambda p: as_text(p["value"]))
        return F.nullif(F.array_join(vals, ", "), F.lit(""))

    return top.select("pid", "ordinal", as_text(_fld("title")).alias("title"),
                      as_text(_fld("actual_price")).alias("actual_price"),
                      as_text(_fld("selling_price")).alias("selling_price"), as_text(_fld("brand")).alias("brand"),
                      joined("Size").alias("sizes"), joined("Color").alias("colors"))


def brand_seller_evidence(objects: DataFrame, overrides: DataFrame) -> DataFrame:
    base = objects.select(strip_ws(as_string(_fld("brand"))).alias("brand"), as_string(_fld("seller")).alias("seller"))
    chosen = overrides.select(F.col("raw_brand").alias("brand")).distinct()
    return base.join(F.broadcast(chosen), "brand", "left_semi").groupBy("brand", "seller").agg(F.count(F.lit(1)).alias("n"))


def anomaly_evidence(objects: DataFrame) -> DataFrame:
    toys = objects.filter(as_string(_fld("category")) == "Toys").select(
        F.lit("toys").alias("kind"), "src_file", "line_no", F.lit(0).alias("item"), as_string(_fld("title")).alias("value"))
    blank = raw_detail_pairs(objects).filter(strip_ws(F.col("key")) == "").select(
        F.lit("blank_key").alias("kind"), "src_file", "line_no", F.col("item").cast("int").alias("item"), as_text(F.col("value")).alias("value"))
    empty = objects.filter(as_string(_fld("average_rating")) == "").select(
        F.lit("empty_rating").alias("kind"), "src_file", "line_no", F.lit(0).alias("item"), F.lit(None).cast("string").alias("value"))
    return toys.unionByName(blank).unionByName(empty)


def approx_distinct_keys(objects: DataFrame, rsd: float = 0.01) -> DataFrame:
    names = ["_id", "pid", "url", "brand", "seller"]

    def nb(name: str) -> Column:
        s = as_string(_fld(name))
        return F.when(~is_blank(s), s)

    one = objects.agg(*[F.approx_count_distinct(nb(n), rsd).alias(n) for n in names])
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return one.selectExpr(f"stack({len(names)}, {stack}) as (field, approx_distinct)").select(
        "field", F.col("approx_distinct").cast("long"))


# Expected-result SQL (DuckDB) for the profiles that plain SQL can state; tables are views named as in the data folder.
_OBJECTS_SQL = """
WITH r AS (SELECT DISTINCT src_file, line_no, body FROM crawl_records),
o AS (SELECT * FROM r WHERE CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' ELSE false END)
"""

PROFILE_STOCK_FLAG_SQL = _OBJECTS_SQL + """
SELECT CASE WHEN x IS NULL OR json_type(x) = 'NULL' THEN 'missing'
            WHEN json_type(x) = 'BOOLEAN' THEN CAST(x AS VARCHAR)
            WHEN json_type(x) = 'VARCHAR' THEN 'type:string'
            WHEN json_type(x) = 'ARRAY' THEN 'type:array'
            WHEN json_type(x) = 'OBJECT' THEN 'type:object'
            ELSE 'type:number' END AS value,
       COUNT(*)::BIGINT AS n
FROM (SELECT json_extract(body, '$.out_of_stock') AS x FROM o) GROUP BY 1
"""

PROFILE_CRAWL_MONTHS_SQL = _OBJECTS_SQL + """
SELECT substr(s, 7, 4) || '-' || substr(s, 4, 2) AS month, COUNT(*)::BIGINT AS n
FROM (SELECT json_extract_string(body, '$.crawled_at') AS s, json_type(json_extract(body, '$.crawled_at')) AS t FROM o)
WHERE t = 'VARCHAR'
  AND length(regexp_replace(s, '[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{0085}]', '', 'g')) > 0
GROUP BY 1
"""

PROFILE_TEXT_LENGTHS_SQL = _OBJECTS_SQL + """
SELECT f AS field, COUNT(*)::BIGINT AS n, MIN(length(s))::BIGINT AS min_len, MAX(length(s))::BIGINT AS max_len,
       AVG(length(s)) AS mean_len
FROM (SELECT 'title' AS f, json_extract_string(body, '$.title') AS s, json_type(json_extract(body, '$.title')) AS t FROM o
      UNION ALL
      SELECT 'description', json_extract_string(body, '$.description'), json_type(json_extract(body, '$.description')) FROM o)
WHERE t = 'VARCHAR' GROUP BY f
"""

_FIELDS_SQL = ", ".join(f"('{f}')" for f in LISTING_FIELDS)

PROFILE_FIELDS_SQL = _OBJECTS_SQL + f""",
f(field) AS (VALUES {_FIELDS_SQL}),
x AS (SELECT f.field, json_extract(o.body, '$.' || f.field) AS val FROM o CROSS JOIN f)
SELECT field,
       COUNT(val)::BIGINT AS present,
       COUNT(*) FILTER (WHERE val IS NULL OR json_type(val) = 'NULL')::BIGINT AS missing,
       COUNT(*) FILTER (WHERE json_type(val) = 'NULL')::BIGINT AS explicit_null,
       COUNT(*) FILTER (WHERE (json_type(val) = 'VARCHAR' AND json_extract_string(val, '$') = '')
                         OR (json_type(val) = 'ARRAY' AND json_array_length(val) = 0)
                         OR (json_type(val) = 'OBJECT' AND val::VARCHAR = '{{}}'))::BIGINT AS empty,
       COUNT(*) FILTER (WHERE json_type(val) = 'VARCHAR')::BIGINT AS n_string,
       COUNT(*) FILTER (WHERE json_type(val) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))::BIGINT AS n_number,
       COUNT(*) FILTER (WHERE json_type(val) = 'BOOLEAN')::BIGINT AS n_boolean,
       COUNT(*) FILTER (WHERE json_type(val) = 'ARRAY')::BIGINT AS n_array,
       COUNT(*) FILTER (WHERE json_type(val) = 'OBJECT')::BIGINT AS n_object
FROM x GROUP BY field
"""

PROFILE_CATEGORICALS_SQL = _OBJECTS_SQL + """,
nb AS (
  SELECT CASE WHEN json_type(json_extract(body, '$.category')) = 'VARCHAR'
               AND length(regexp_replace(json_extract_string(body, '$.category'), '[\\s\\x{00A0}]', '', 'g')) > 0
              THEN json_extract_string(body, '$.category') END AS category,
         CASE WHEN json_type(json_extract(body, '$.sub_category')) = 'VARCHAR'
               AND length(regexp_replace(json_extract_string(body, '$.sub_category'), '[\\s\\x{00A0}]', '', 'g')) > 0
              THEN json_extract_string(body, '$.sub_category') END AS sub_category,
         CASE WHEN json_type(json_extract(body, '$.brand')) = 'VARCHAR'
               AND length(regexp_replace(json_extract_string(body, '$.brand'), '[\\s\\x{00A0}]', '', 'g')) > 0
              THEN json_extract_string(body, '$.brand') END AS brand,
         CASE WHEN json_type(json_extract(body, '$.seller')) = 'VARCHAR'
               AND length(regexp_replace(json_extract_string(body, '$.seller'), '[\\s\\x{00A0}]', '', 'g')) > 0
              THEN json_extract_string(body, '$.seller') END AS seller
  FROM o),
long AS (
  SELECT 'category' AS field, category AS value FROM nb UNION ALL
  SELECT 'sub_category', sub_category FROM nb UNION ALL
  SELECT 'brand', brand FROM nb UNION ALL
  SELECT 'seller', seller FROM nb UNION ALL
  SELECT 'category_x_sub', category || ' | ' || sub_category FROM nb),
counts AS (SELECT field, value, COUNT(*)::BIGINT AS n FROM long WHERE value IS NOT NULL GROUP BY field, value),
ranked AS (SELECT *, (row_number() OVER (PARTITION BY field ORDER BY n DESC, value))::INTEGER AS rank,
                  (COUNT(*) OVER (PARTITION BY field))::BIGINT AS cardinality FROM counts)
SELECT field, rank, value, n, cardinality FROM ranked WHERE field = 'category_x_sub' OR rank <= 50
"""

_WS = "[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{0085}]"
_NUMBER_SQL = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _finite_sql(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '{_NUMBER_SQL}') AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END"


def _str_sql(field: str) -> str:
    x = f"json_extract(body, '$.{field}')"
    return f"CASE WHEN json_type({x}) = 'VARCHAR' THEN json_extract_string(body, '$.{field}') END"


_LOOSE_SQL = _OBJECTS_SQL + f""",
s AS (SELECT {_str_sql('actual_price')} AS mrp_s, {_str_sql('selling_price')} AS sp_s,
             {_str_sql('average_rating')} AS r_s, {_str_sql('discount')} AS d_s,
             json_extract(body, '$.discount') AS d_j FROM o),
x AS (SELECT *, {_finite_sql(_strip_sql("replace(" + _strip_sql("mrp_s") + ", ',', '')"))} AS mrp,
                {_finite_sql(_strip_sql("replace(" + _strip_sql("sp_s") + ", ',', '')"))} AS sp,
                {_finite_sql(_strip_sql("r_s"))} AS r,
                TRY_CAST(nullif(regexp_extract(d_s, '^{_WS}*([0-9]+){_WS}*% off{_WS}*$', 1), '') AS DOUBLE) AS d
      FROM s)
"""

PROFILE_INVALID_VALUES_SQL = _LOOSE_SQL + """
SELECT field, issue, COUNT(*)::BIGINT AS n FROM (
  SELECT 'actual_price' AS field, CASE WHEN mrp_s IS NOT NULL AND mrp IS NULL THEN 'unparseable' END AS issue FROM x
  UNION ALL SELECT 'selling_price', CASE WHEN sp_s IS NOT NULL AND sp IS NULL THEN 'unparseable' END FROM x
  UNION ALL SELECT 'average_rating', CASE WHEN r_s IS NOT NULL AND r IS NULL THEN 'unparseable' WHEN r = 0 THEN 'zero'
                                          WHEN r < 0 OR r > 5 THEN 'out_of_range' END FROM x
  UNION ALL SELECT 'discount', CASE WHEN d_j IS NULL OR json_type(d_j) = 'NULL' OR d_s = '' THEN 'missing'
                                    WHEN d IS NULL THEN 'malformed' WHEN d > 100 THEN 'out_of_range' END FROM x
) WHERE issue IS NOT NULL GROUP BY field, issue
"""

PROFILE_DISCOUNT_CONSISTENCY_SQL = _LOOSE_SQL + """,
st AS (SELECT CASE WHEN mrp IS NULL OR sp IS NULL OR d IS NULL THEN 'unverifiable'
                   WHEN abs(round(CAST(mrp * (1 - d / 100.0) AS DECIMAL(38, 10)), 2) - sp) > 1.0 THEN 'mismatch'
                   ELSE 'consistent' END AS status,
              (mrp <= 0 OR sp <= 0) AS nonpos FROM x)
SELECT 'consistent' AS status, COUNT(*) FILTER (WHERE status = 'consistent')::BIGINT AS n FROM st
UNION ALL SELECT 'mismatch', COUNT(*) FILTER (WHERE status = 'mismatch')::BIGINT FROM st
UNION ALL SELECT 'unverifiable', COUNT(*) FILTER (WHERE status = 'unverifiable')::BIGINT FROM st
UNION ALL SELECT 'non_positive_price', COUNT(*) FILTER (WHERE nonpos)::BIGINT FROM st
"""

BRAND_SELLER_EVIDENCE_SQL = _OBJECTS_SQL + f""",
b AS (SELECT {_strip_sql(_str_sql('brand'))} AS brand, {_str_sql('seller')} AS seller FROM o)
SELECT brand, seller, COUNT(*)::BIGINT AS n FROM b
WHERE brand IN (SELECT raw_brand FROM brand_overrides) GROUP BY brand, seller
"""
