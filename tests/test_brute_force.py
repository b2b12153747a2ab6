"""The Spark listings, products, brand map and vocabulary equal a row-at-a-time reading of the rules."""

from __future__ import annotations

import pytest

from tests.brute_force import expected_layers
from vitrine.plans import etl


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_layers_match_brute_force(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    listings, products, brand_map, vocab = expected_layers(d)
    got = {(r["src_file"], r["line_no"]): r.asDict() for r in etl.build_listings(spark, d).collect()}
    assert set(got) == set(listings)
    diffs = [(k, col, want[col], got[k][col]) for k, want in listings.items() for col in want
             if col != "attrs" and want[col] != got[k][col]]
    assert diffs == []
    gotp = {r["product_id"]: r.asDict() for r in etl.build_products(spark, d).collect()}
    assert set(gotp) == set(products)
    pdiffs = [(pid, col) for pid, want in products.items() for col in want if want[col] != gotp[pid][col]]
    assert pdiffs == []
    gotb = {r["brand"]: (r["brand_canonical"], r["brand_corrected"], r["brand_suspected_truncated"])
            for r in etl.build_brand_map(spark, d).collect()}
    assert gotb == brand_map
    gotv = {(r["kind"], r["name"]): (r["n"], r["first_src_index"]) for r in etl.brand_seller_vocabulary(spark, d).collect()}
    assert gotv == vocab
