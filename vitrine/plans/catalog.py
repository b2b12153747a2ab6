"""The catalog build: every processed layer, computed once per input and written.

`catalog(spark, data_dir)` returns a `CatalogBuild` whose layers (records,
listings, attributes, products, star tables, view, cards) are computed on first
use, written as Parquet under the session's checkpoint folder and read back.
Later jobs of the same session read the written layers: this is the ETL's
processed zone, and it cuts lineage so a lost executor only repeats the last
stage.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.operators import brands as brand_ops
from vitrine.operators import clean as clean_ops
from vitrine.operators import products as product_ops
from vitrine.operators import star as star_ops
from vitrine.operators import validate as validate_ops
from vitrine.operators.views import register_views
from vitrine.rules import Rules, load_rules
from vitrine.session import Stash, configure
from vitrine.sources import landing

LISTING_COLUMNS = [
    "src_file", "line_no", "src_index", "listing_id", "product_id", "url", "title", "description", "category",
    "sub_category", "channel", "sub_category_normalized", "is_category_anomaly", "brand", "brand_canonical",
    "brand_corrected", "brand_suspected_truncated", "seller", "mrp", "selling_price", "discount_pct",
    "effective_discount_pct", "avg_rating", "has_rating", "price_band", "rating_bucket", "is_out_of_stock",
    "crawled_at", "snapshot_date", "image_count", "primary_image", "n_attributes", "pack_of", "gender",
    "gender_source", "title_missing", "crawled_at_missing", "images_not_list", "out_of_stock_not_bool",
    "has_invalid_mrp", "has_invalid_selling_price", "has_invalid_rating", "has_malformed_discount",
    "has_invalid_crawled_at", "has_no_description", "is_duplicate_product",
]


class CatalogBuild:
    _in_views: CatalogBuild | None = None  # the build that the SQL views show

    def __init__(self, spark: SparkSession, data_dir: str, stash: Stash | None = None):
        self.spark = configure(spark)
        self.data_dir = data_dir.rstrip("/")
        self.stash = stash or Stash(spark, compression="zstd")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    @cached_property
    def rules(self) -> Rules:
        return load_rules(self.spark, self.data_dir)

    # -- raw ----------------------------------------------------------------
    def landing_lines(self) -> DataFrame:
        return landing.read_landing(self.spark, f"{self.data_dir}/crawl_records.parquet")

    @cached_property
    def validated(self) -> DataFrame:
        """Distinct records in file order with src_index, the parsed body, its JSON type and the result of validation.

        The parsed body is as large as the text, so only the text is stored; each reader parses it once more.
        """
        n = max(1, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        parsed = landing.parse_bodies(landing.range_sorted(self.landing_lines(), landing.FILE_ORDER, n, distinct=True))
        tagged = self.stash.put("records", validate_ops.add_validation(parsed).drop("v"))
        return landing.parse_checked(landing.attach_dense_index(tagged, offsets=landing.partition_offsets(tagged)))

    @property
    def records(self) -> DataFrame:
        return self.validated.drop(*validate_ops.VALIDATION_COLUMNS)

    def objects(self) -> DataFrame:
        return self.records.filter(F.col("json_type") == "object")

    @cached_property
    def raw_fields(self) -> DataFrame:
        """Object records with one VARIANT column per listing field, for the raw profiles."""
        from vitrine.operators.profiling import raw_fields

        return self.stash.put("raw_fields", raw_fields(self.objects()))

    # -- brand repair ---------------------------------------------------------
    @cached_property
    def vocabulary(self) -> DataFrame:
        return self.stash.put("brand_seller_vocabulary", brand_ops.brand_seller_vocabulary(self.objects()))

    @cached_property
    def brand_map(self) -> DataFrame:
        return self.stash.put("brand_map", brand_ops.build_brand_map(self.vocabulary, self.rules.brand_overrides))

    # -- listings and products ------------------------------------------------
    @cached_property
    def listings_core(self) -> DataFrame:
        acc = self.validated.filter(F.col("accepted"))
        core = clean_ops.listing_frame(acc, self.rules)
        return self.stash.put("listings_core", brand_ops.apply_brand_map(core, self.brand_map))

    @cached_property
    def attribute_key_map(self) -> DataFrame:
        """Occurrences per (original, canonical) attribute key over accepted records."""
        acc = self.validated.filter(F.col("accepted"))
        return self.stash.put("attribute_key_map", clean_ops.attribute_key_mapping(acc, self.rules))

    @cached_property
    def product_ranks(self) -> DataFrame:
        return self.stash.put("product_ranks", product_ops.product_ranks(self.listings_core))

    @cached_property
    def listings_wide(self) -> DataFrame:
        """Listings with duplicate flags, the wide attribute columns and, on representatives, the product's `rollup`."""
        wide = self.listings_core.select("*", *product_ops.pivot_columns(F.col("attrs"), self.rules)).drop("attrs")
        marked = product_ops.mark_listings(wide, self.product_ranks)
        return self.stash.put("listings", marked.select(*LISTING_COLUMNS, "ideal_for", *self.attribute_column_names, "rollup"))

    @property
    def listings(self) -> DataFrame:
        return self.listings_wide.select(*LISTING_COLUMNS)

    @cached_property
    def attributes(self) -> DataFrame:
        return self.stash.put("listing_attributes", clean_ops.attribute_rows(self.listings_core))

    @cached_property
    def _products(self) -> DataFrame:
        return product_ops.products_of_marked(self.listings_wide, self.attribute_column_names)

    @property
    def product_schema(self) -> StructType:
        """The schema that the products table is written with."""
        return self._products.schema

    @cached_property
    def products(self) -> DataFrame:
        return self.stash.put("products", self._products)

    @property
    def attribute_column_names(self) -> list[str]:
        return [c for _, c in self.rules.attribute_columns]

    # -- star -----------------------------------------------------------------
    @cached_property
    def product_attributes(self) -> DataFrame:
        return self.stash.put("product_attributes", product_ops.distinct_product_attributes(self.attributes))

    @cached_property
    def raw_brand(self) -> DataFrame:
        return product_ops.representative_raw_brand(self.products)

    @cached_property
    def dims(self) -> dict[str, DataFrame]:
        """The four lookups, each written as a table of its own name."""
        built = star_ops.build_dimensions(self.products, self.raw_brand, self.stash)
        return {name: self.stash.put(name, df) for name, df in built.items()}

    @cached_property
    def keyed_products(self) -> DataFrame:
        return star_ops.resolve_keys(self.products, self.dims)

    @cached_property
    def dim_product(self) -> DataFrame:
        return self.stash.put("dim_product", star_ops.build_dim_product(self.keyed_products, self.attribute_column_names))

    @cached_property
    def fact(self) -> DataFrame:
        fact = star_ops.build_fact_products(self.keyed_products)
        stored = self.stash.put("fact_products", fact, partition_by=["snapshot_date"])
        return stored.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in fact.schema.fields))

    @cached_property
    def _view(self) -> DataFrame:
        return self.stash.put("vw_product", star_ops.product_view(self.fact, self.dim_product, self.dims))

    @property
    def view(self) -> DataFrame:
        """The base view; SQL on the views answers from the build that was asked last."""
        if CatalogBuild._in_views is not self:
            register_views(self._view)
            CatalogBuild._in_views = self
        return self._view

    @cached_property
    def cards(self) -> DataFrame:
        from vitrine.operators.serving import product_cards

        preview = product_ops.attribute_preview(self.attributes)
        return self.stash.put("product_cards", product_cards(self.products, preview))


_BUILDS: dict[tuple[str, ...], CatalogBuild] = {}
_LOCK = threading.Lock()


def catalog(spark: SparkSession, data_dir: str) -> CatalogBuild:
    """The session's build for `data_dir`, created on first use and again when landing files were added or removed."""
    files = sorted(spark.read.parquet(f"{data_dir}/crawl_records.parquet").inputFiles())
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), *files)
    with _LOCK:
        if key not in _BUILDS:
            _BUILDS[key] = CatalogBuild(spark, data_dir)
        return _BUILDS[key]
