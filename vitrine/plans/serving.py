"""Dashboard jobs: saved-filter reports, serving marts and the product explorer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.ranking import top_k
from vitrine.functions.text import is_blank, strip_ws
from vitrine.operators import explorer as ex
from vitrine.operators import search_index
from vitrine.operators import selection as sel_ops
from vitrine.operators import serving as sv
from vitrine.plans.catalog import catalog
from vitrine.sources import landing, lookup, sinks

TOP_BRANDS = 15  # in the overview document


# -- saved catalog filters ------------------------------------------------------

def _filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).table("dashboard_filters")


def _selection(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    return sel_ops.selection(c.view, _filters(spark, data_dir))


def saved_filter_kpis(spark, data_dir):
    return sel_ops.saved_filter_kpis(_selection(spark, data_dir), _filters(spark, data_dir))


def saved_filter_breakdowns(spark, data_dir):
    return sel_ops.saved_filter_breakdowns(_selection(spark, data_dir), _filters(spark, data_dir))


def saved_filter_attribute_keys(spark, data_dir):
    return sel_ops.saved_filter_attribute_keys(_selection(spark, data_dir), catalog(spark, data_dir).product_attributes)


def saved_filter_histograms(spark, data_dir):
    return sel_ops.saved_filter_histograms(_selection(spark, data_dir))


def saved_filter_brand_scorecard(spark, data_dir):
    return sel_ops.saved_filter_brand_scorecard(_selection(spark, data_dir))


def price_band_patterns(spark, data_dir):
    return sel_ops.price_band_patterns(_selection(spark, data_dir), _filters(spark, data_dir))


def stockout_by_department(spark, data_dir):
    return sel_ops.stockout_by_department(_selection(spark, data_dir))


def premium_brand_crosstab(spark, data_dir):
    return sel_ops.premium_brand_crosstab(_selection(spark, data_dir))


def saved_filter_top_products(spark, data_dir):
    return sel_ops.saved_filter_top_products(_selection(spark, data_dir))


def discount_rating_sample(spark, data_dir):
    return sel_ops.discount_rating_sample(_selection(spark, data_dir))


# -- serving marts ------------------------------------------------------------------

def _p(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).products


def product_cards(spark, data_dir): return catalog(spark, data_dir).cards
def overview_kpis(spark, data_dir): return sv.overview_kpis(_p(spark, data_dir))
def segment_summary(spark, data_dir): return sv.segment_summary(_p(spark, data_dir))
def price_histogram(spark, data_dir): return sv.price_histogram(_p(spark, data_dir))
def rating_histogram(spark, data_dir): return sv.rating_histogram(_p(spark, data_dir))
def product_distributions(spark, data_dir): return sv.product_distributions(_p(spark, data_dir))
def brand_profiles(spark, data_dir): return sv.brand_profiles(_p(spark, data_dir))
def segment_profiles(spark, data_dir): return sv.segment_profiles(_p(spark, data_dir))
def dense_brand_matrix(spark, data_dir): return sv.dense_brand_matrix(_p(spark, data_dir))
def catalog_insights(spark, data_dir): return sv.catalog_insights(_p(spark, data_dir))
def brand_kpis(spark, data_dir): return sv.brand_kpis(sv.brand_profiles(_p(spark, data_dir)))
def segment_kpis(spark, data_dir): return sv.segment_kpis(sv.segment_profiles(_p(spark, data_dir)))


def write_serving_marts(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Writes the six serving documents as nested JSON and returns (document, rows)."""
    c = catalog(spark, data_dir)
    p = c.products
    docs = {
        "meta": spark.range(1).select(F.current_timestamp().alias("generated_at"), F.lit(c.data_dir).alias("source")),
        "overview": sv.overview_kpis(p).crossJoin(  # one-row documents assembled side by side
            sv.rating_histogram(p).agg(F.sort_array(F.collect_list(F.struct("bin_no", "bin", "n"))).alias("rating_histogram"))
        ).crossJoin(
            sv.product_distributions(p).agg(F.collect_list(F.struct("dimension", "value", "n")).alias("distributions"))
        ).crossJoin(sv.catalog_insights(p).agg(F.sort_array(F.collect_list(F.struct("ordinal", "measure", "subject", "value", "limit"))).alias("insights"))
        ).crossJoin(sv.segment_summary(p).agg(F.sort_array(F.collect_list(F.struct("*"))).alias("segment_summary"))
        ).crossJoin(sv.price_histogram(p).filter("scope = 'all'").agg(F.sort_array(F.collect_list(F.struct("bin_no", "bin", "n"))).alias("price_histogram"))
        ).crossJoin(top_k(sv.brand_profiles(p).select("brand", "products", "avg_price", "avg_rating"), [F.col("products").desc(), F.col("brand").asc()], TOP_BRANDS).agg(
            F.sort_array(F.collect_list(F.struct("rank", "brand", "products", "avg_price", "avg_rating"))).alias("top_brands"))),
        "products": c.cards,
        "brands": sv.brand_profiles(p),
        "categories": sv.segment_profiles(p).join(
            sv.price_histogram(p).groupBy(F.col("scope").alias("segment")).agg(
                F.sort_array(F.collect_list(F.struct("bin_no", "bin", "n"))).alias("price_histogram")), "segment", "left"),
        "quality": _quality_doc(spark, data_dir),
    }
    for name, df in docs.items():
        sinks.write_json_lines(df, f"{out_dir}/{name}")
    return spark.createDataFrame([(n, spark.read.json(f"{out_dir}/{n}").count()) for n in docs], "document string, rows long")


def _quality_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    from vitrine.plans import quality as q

    gate = q.gate_rows(spark, data_dir)
    return q.health_score(spark, data_dir).crossJoin(
        q.quality_overview(spark, data_dir).agg(F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias("totals"))).crossJoin(  # one-row score and totals with the check list
        gate.agg(F.collect_list(F.struct("check_id", "category", "status", "metric")).alias("checks")))


def export_serving_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    return write_serving_marts(spark, data_dir, c.stash.path("out/marts"))


# -- explorer ---------------------------------------------------------------------------

def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).table("explorer_queries")


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(_term, product_id): products that may hold each saved search term, read from the text index."""
    c = catalog(spark, data_dir)
    if "text_index" not in c.__dict__:
        path = c.stash.path("lookup/grams")
        lookup.write_lookup(search_index.gram_lists(c.cards), "gram", path)
        sizes = c.stash.put("gram_sizes", spark.read.parquet(path).groupBy("gram").agg(F.count(F.lit(1)).alias("n")))
        c.__dict__["text_index"] = path, sizes
    path, sizes = c.__dict__["text_index"]
    terms = _requests(spark, data_dir).select(ex.search_term(F.col("search_text")).alias("term")).distinct()
    rarest = search_index.rarest_grams(terms, sizes)
    return lookup.find(spark, path, "gram", rarest.select("gram")).join(rarest, "gram").select(F.col("term").alias("_term"), "product_id")


def explorer_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card that each saved request selects."""
    return ex.explorer_selection(catalog(spark, data_dir).cards, _requests(spark, data_dir), _candidates(spark, data_dir))


def explorer_results(spark, data_dir):
    return ex.explorer_results(explorer_cards(spark, data_dir), _requests(spark, data_dir))


def export_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's whole sorted selection with its ordinal; one CSV folder per request."""
    c = catalog(spark, data_dir)
    sel = explorer_cards(spark, data_dir)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col("query_id").asc()] + ex.sort_order()
    cols = ["query_id", "sort_key", "sort_desc", "product_id", "title", "brand", "segment", "gender", "selling_price", "mrp",
            "avg_rating", "available"]
    tagged = c.stash.put("export_sorted", landing.range_sorted(sel.select(*cols), keys, n))
    ordered = landing.attach_group_ordinal(tagged, ["query_id"]).select(
        "query_id", "ordinal", "product_id", "title", "brand", "segment", "gender", F.col("selling_price").alias("price"),
        "mrp", F.col("avg_rating").alias("rating"), "available")
    path = c.stash.path("out/export_selection")
    ordered.write.mode("overwrite").partitionBy("query_id").option("header", True).option("nullValue", "").csv(path)
    # a request that selects nothing still gets its folder, with a header row only
    empty = _requests(spark, data_dir).select("query_id").distinct().join(ordered.select("query_id").distinct(), "query_id", "left_anti")
    header = F.lit(",".join(c for c in ordered.columns if c != "query_id")).alias("header")
    empty.select("query_id", header).coalesce(1).write.mode("append").partitionBy("query_id").text(path)
    return ordered


def _lookup_tables(spark: SparkSession, data_dir: str) -> dict[str, tuple[str, str]]:
    """Kind of entity -> (folder, key) of its lookup table, each written once per build."""
    c = catalog(spark, data_dir)
    if "lookup_tables" not in c.__dict__:
        price, rating = F.col("selling_price").alias("avg_price"), "avg_rating"
        tables = {
            "product": (c.products.select("product_id", F.lit(1).cast("long").alias("products"), price, rating), "product_id"),
            "brand": (sv.brand_profiles(c.products).select("brand", "products", "avg_price", rating), "brand"),
            "segment": (sv.segment_profiles(c.products).select("segment", "products", "avg_price", rating), "segment"),
        }
        for kind, (df, key) in tables.items():
            lookup.write_lookup(df, key, c.stash.path(f"lookup/{kind}"))
        c.__dict__["lookup_tables"] = {kind: (c.stash.path(f"lookup/{kind}"), key) for kind, (_, key) in tables.items()}
    return c.__dict__["lookup_tables"]


def lookup_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product, brand and segment that each saved request names: query_id, kind, name, found, products, avg_price, avg_rating."""
    requests = _requests(spark, data_dir)
    named = {"product": strip_ws(F.col("search_text")), "brand": F.col("brand"), "segment": F.col("sub_category")}
    answers = []
    for kind, (path, key) in _lookup_tables(spark, data_dir).items():
        asked = requests.select("query_id", F.lit(kind).alias("kind"), named[kind].alias("name")).filter(~is_blank(F.col("name")))
        rows = lookup.find(spark, path, key, asked.select("name")).withColumnRenamed(key, "name").withColumn("found", F.lit(True))
        answers.append(asked.join(rows, "name", "left").select(
            "query_id", "kind", "name", F.coalesce("found", F.lit(False)).alias("found"), F.col("products").cast("long").alias("products"), "avg_price", "avg_rating"))
    return reduce(DataFrame.unionByName, answers)


def explorer_rating_histogram(spark, data_dir):
    return ex.explorer_rating_histogram(explorer_cards(spark, data_dir), _requests(spark, data_dir))


def price_five_number(spark, data_dir): return ex.price_five_number(catalog(spark, data_dir).cards)
def facet_counts(spark, data_dir): return ex.facet_counts(catalog(spark, data_dir).cards)
def product_positioning(spark, data_dir): return ex.product_positioning(catalog(spark, data_dir).cards)
def approx_segment_price_quantiles(spark, data_dir): return ex.approx_segment_price_quantiles(catalog(spark, data_dir).cards)


def catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    return ex.catalog_search(c.cards, sv.brand_profiles(c.products), _requests(spark, data_dir), _candidates(spark, data_dir))


def price_rating_sample(spark: SparkSession, data_dir: str, target: int = 1500) -> DataFrame:
    """Every step-th eligible card in product_id order, step = max(1, floor(n / target))."""
    c = catalog(spark, data_dir)
    eligible = c.cards.filter(F.col("selling_price").isNotNull() & F.col("avg_rating").isNotNull()).select(
        "product_id", "selling_price", "avg_rating", "title", F.lit(0).alias("_g"))
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = c.stash.put("price_rating_sorted", landing.range_sorted(eligible, [F.col("product_id").asc()], n_parts))
    numbered = landing.attach_group_ordinal(tagged, ["_g"])
    step = tagged.agg(F.greatest(F.lit(1), F.floor(F.count(F.lit(1)) / target)).alias("_step"))  # one row
    return numbered.crossJoin(step).filter(F.pmod(F.col("ordinal") - 1, F.col("_step")) == 0).select(
        "product_id", "selling_price", "avg_rating", ex.title_label(F.col("title")).alias("label"))
