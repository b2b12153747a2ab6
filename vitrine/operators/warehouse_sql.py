"""Expected results of the warehouse reports as SQL over the base view `vw_product` and `product_attributes`, for the tests.

Each query is named like the report in `warehouse` that it states and lists the same columns. The tiny
amount added before rounding settles halves upwards, where the sum of doubles may fall just short of them.
"""


def _mean(column: str, places: int = 2) -> str:
    return f"round(avg({column}::DOUBLE) + 1e-9, {places})"


def _share(part: str, whole: str = "count(*)") -> str:
    return f"round(100.0 * {part} / {whole} + 1e-9, 2)"


def _top(order: str, columns: str, source: str, k: int = 10) -> str:
    return f"SELECT * FROM (SELECT row_number() OVER (ORDER BY {order}) AS rank, {columns} FROM {source}) WHERE rank <= {k}"


_PRICES = (f"count(*) AS n_products, {_mean('selling_price')} AS avg_selling_price, round(median(selling_price::DOUBLE) + 1e-9, 2) AS median_selling_price, "
           f"min(selling_price)::DOUBLE AS min_price, max(selling_price)::DOUBLE AS max_price, {_mean('mrp')} AS avg_mrp, {_mean('effective_discount_pct', 1)} AS avg_effective_discount_pct")
_RATED = f"count(*) FILTER (has_rating) AS rated_products, round(avg(avg_rating::DOUBLE) FILTER (has_rating) + 1e-9, 2) AS avg_rating"
_STOCK = f"count(*) AS n_products, count(*) FILTER (is_out_of_stock) AS out_of_stock, {_share('count(*) FILTER (is_out_of_stock)')} AS out_of_stock_pct"
_CATEGORY, _BRAND = "category_id, category, sub_category", "brand_id, brand_name"
_LARGEST = "(SELECT {0}, count(*) AS n_products FROM {1} GROUP BY ALL)"
_NAMED = "vw_product WHERE brand_id <> 0"


def _counted(keys: str) -> str:
    return f"SELECT {keys}, count(*) AS n_products, {_share('count(*)', '(SELECT count(*) FROM vw_product)')} AS pct FROM vw_product GROUP BY ALL"


def _leading(group: str) -> str:
    return (f"SELECT {group}, brand_name, n_products FROM (SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY n_products DESC, brand_name) AS r "
            f"FROM {_LARGEST.format(group + ', brand_name', _NAMED)}) WHERE r = 1")


REPORTS = {
    "price_by_category": f"SELECT {_CATEGORY}, {_PRICES} FROM vw_product GROUP BY {_CATEGORY}",
    "price_by_brand": f"SELECT {_BRAND}, {_PRICES} FROM vw_product GROUP BY {_BRAND}",
    "rating_by_category": f"SELECT {_CATEGORY}, {_RATED}, {_mean('avg_rating')} AS avg_rating_incl_unrated FROM vw_product GROUP BY {_CATEGORY}",
    "rating_by_brand": f"SELECT {_BRAND}, {_RATED} FROM vw_product GROUP BY {_BRAND} HAVING count(*) FILTER (has_rating) >= 10",
    "brand_category_matrix": f"SELECT {_BRAND}, category, sub_category, count(*) AS n_products FROM {_NAMED} GROUP BY ALL",
    "out_of_stock_by_brand": f"SELECT {_BRAND}, {_STOCK} FROM {_NAMED} GROUP BY {_BRAND}",
    "out_of_stock_by_category": f"SELECT {_CATEGORY}, {_STOCK} FROM vw_product GROUP BY {_CATEGORY}",
    "products_by_category": _counted(_CATEGORY),
    "products_by_brand": _counted(_BRAND),
    "products_by_gender": _counted("gender_id, gender"),
    "department_share": _counted("category"),
    "top_rated_products": _top("avg_rating DESC, selling_price DESC NULLS FIRST, product_id", "product_id, title, brand_name, category, sub_category, gender, avg_rating::DOUBLE AS avg_rating, "
                               "selling_price::DOUBLE AS selling_price, rating_bucket", "vw_product WHERE has_rating"),
    "most_expensive_products": _top("selling_price DESC NULLS LAST, product_id", "product_id, title, brand_name, category, sub_category, gender, selling_price::DOUBLE AS selling_price, "
                                    "mrp::DOUBLE AS mrp, effective_discount_pct", "vw_product"),
    "most_discounted_products": _top("effective_discount_pct DESC, product_id", "product_id, title, brand_name, category, sub_category, effective_discount_pct, discount_pct, "
                                     "selling_price::DOUBLE AS selling_price, mrp::DOUBLE AS mrp", "vw_product WHERE effective_discount_pct IS NOT NULL"),
    "best_rated_products": _top("avg_rating DESC, selling_price DESC NULLS FIRST, product_id", "product_id, title, brand_name, avg_rating::DOUBLE AS avg_rating, selling_price::DOUBLE AS selling_price",
                                "vw_product WHERE has_rating"),
    "largest_brands": _top("n_products DESC, brand_name", "brand_name, n_products", _LARGEST.format("brand_name", _NAMED)),
    "largest_categories": _top("n_products DESC, category, sub_category", "category, sub_category, n_products", _LARGEST.format("category, sub_category", "vw_product")),
    "largest_sellers": _top("n_products DESC, seller_name", "seller_name, n_products", _LARGEST.format("seller_name", "vw_product WHERE seller_id <> 0")),
    "common_attributes": _top("n_products DESC, attr_key", "attr_key, n_products", _LARGEST.format("attr_key", "product_attributes")),
    "average_prices": f"SELECT {_mean('selling_price')} AS avg_selling, {_mean('mrp')} AS avg_mrp, {_mean('effective_discount_pct', 1)} AS avg_effective_discount FROM vw_product",
    "average_price_by_department": f"SELECT category, count(*) AS n, {_mean('selling_price')} AS avg_selling FROM vw_product GROUP BY category",
    "priciest_brands": _top("avg_selling DESC NULLS FIRST, brand_name", "brand_name, n, avg_selling",
                            f"(SELECT brand_name, count(*) AS n, {_mean('selling_price')} AS avg_selling FROM {_NAMED} GROUP BY brand_name HAVING count(*) >= 10)"),
    "best_rated_categories": "SELECT category, sub_category, round(avg(avg_rating::DOUBLE) FILTER (has_rating) + 1e-9, 2) AS avg_rating, count(*) FILTER (has_rating) AS rated_products FROM vw_product GROUP BY category, sub_category",
    "leading_brand_by_department": _leading("category"),
    "leading_brand_by_category": _leading("category, sub_category"),
    "discounted_share": f"SELECT {_share('count(discount_pct)')} AS pct_with_discount, {_share('count(*) FILTER (effective_discount_pct > 0)')} AS pct_effectively_discounted FROM vw_product",
    "price_range_by_department": "SELECT category, min(selling_price)::DOUBLE AS min_price, max(selling_price)::DOUBLE AS max_price, max_price - min_price AS range_inr FROM vw_product GROUP BY category",
    "worst_stockout_brands": _top("out_of_stock_pct DESC, brand_name", "brand_name, n_products AS n, out_of_stock_pct", f"(SELECT brand_name, {_STOCK} FROM {_NAMED} GROUP BY brand_name HAVING count(*) >= 20)"),
}
