"""The warehouse's SQL views.

Each is a definition over the base view, computed when it is queried. The lists and ratings of
the reports hold all their rows here; a query adds its own limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitrine.operators import warehouse as wh

BASE_VIEW = "vw_product"
VIEWS = {
    "vw_catalog_summary": wh.catalog_summary,
    "vw_products_by_category": wh.products_by_category,
    "vw_products_by_brand": wh.products_by_brand,
    "vw_products_by_gender": wh.products_by_gender,
    "vw_price_by_category": wh.price_by_category,
    "vw_price_by_brand": wh.price_by_brand,
    "vw_rating_by_category": wh.rating_by_category,
    "vw_rating_by_brand": lambda v: wh.rating_by_brand(v, min_rated=0),
    "vw_top_rated_products": lambda v: wh.top_rated_products(v, k=None),
    "vw_most_expensive_products": lambda v: wh.most_expensive_products(v, k=None),
    "vw_most_discounted_products": lambda v: wh.most_discounted_products(v, k=None),
    "vw_brand_category_matrix": wh.brand_category_matrix,
    "vw_out_of_stock_by_brand": wh.out_of_stock_by_brand,
    "vw_out_of_stock_by_category": wh.out_of_stock_by_category,
}


def register_views(base: DataFrame) -> list[str]:
    """Make the base view and all that build on it answer SQL; earlier ones of the same names are replaced."""
    base.createOrReplaceTempView(BASE_VIEW)
    for name, define in VIEWS.items():
        define(base).createOrReplaceTempView(name)
    return [BASE_VIEW, *VIEWS]
