"""Cleaning rules on hand-made records (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import DROP, listing, make_data_dir
from vitrine.plans.catalog import CatalogBuild


@pytest.fixture(scope="module")
def listings(spark, tmp_path_factory, data_root):
    tmp = tmp_path_factory.mktemp("cleaning")
    recs = [
        listing(1, actual_price="1,850", selling_price="740", discount="60% off", average_rating="3.7", crawled_at="02/10/2021, 07:45:30",
                product_details=[{"Ideal For": "Men"}]),
        listing(2, pid="P2", actual_price="", selling_price="₹640",
                        discount="off", average_rating="7.0", crawled_at="31/09/2025, 10:00:00", title="  Women  Kurta  Set ",
                        product_details=[{"Pack Of": "Pack of 3"}, {" ": "note"}, {"Colour": None}, "stray text"],
                        seller="Shop244.5Seller changed recently", out_of_stock="false", images="one.jpg"),
        listing(3, pid="P3", actual_price="1,000", selling_price="875",
                        discount="120% off", average_rating="n/a", crawled_at="garbage", seller="Kora Mart(New Sell",
                        title="Plain Tee", product_details=[{"Ideal For": "Men, Women"}], sub_category="Urban Loft Footwear",
                        category="Footwear"),
        listing(4, pid="P4", actual_price="1000", selling_price="499.5",
                        discount="55 % off", average_rating="4", crawled_at="02/10/2021,20:11:51", title=None,
                        product_details=[{"Ideal For": "Men's"}], seller="Juniper and Sons(Not Enough Ratings)Seller changed",
                        category="Clothing and Accessories", sub_category="clothing and accessories", out_of_stock=0),
        listing(5, pid="P5", actual_price="1000", selling_price="700",
                        description="", product_details=[{"Ideal For": "Boys"}], sub_category=DROP, category="Toys",
                        average_rating=""),
    ]
    c = CatalogBuild(spark, make_data_dir(spark, tmp, data_root, recs))
    return {r["listing_id"][-1]: r for r in c.listings.collect()}, c


def test_prices_discounts_and_ratings(listings):
    rows, _ = listings
    assert rows["1"]["mrp"] == 1850.0 and rows["1"]["selling_price"] == 740.0 and rows["1"]["discount_pct"] == 60
    assert rows["1"]["avg_rating"] == 3.7 and rows["1"]["has_rating"]
    assert rows["2"]["mrp"] is None and rows["2"]["has_invalid_mrp"]
    assert rows["2"]["selling_price"] == 640.0
    assert rows["2"]["discount_pct"] is None and rows["2"]["has_malformed_discount"]
    assert rows["2"]["avg_rating"] is None and rows["2"]["has_invalid_rating"]
    assert rows["3"]["discount_pct"] is None and rows["3"]["avg_rating"] is None
    assert rows["4"]["discount_pct"] == 55 and rows["4"]["avg_rating"] == 4.0
    assert rows["5"]["avg_rating"] is None and rows["5"]["has_invalid_rating"]


def test_derived_values(listings):
    rows, _ = listings
    assert rows["5"]["effective_discount_pct"] == 30 and rows["5"]["price_band"] == "mid"
    assert rows["3"]["effective_discount_pct"] == 12  # 12.5 rounds half to even
    assert rows["4"]["price_band"] is None  # 499.5 falls between bands
    assert rows["1"]["rating_bucket"] == "mid" and rows["4"]["rating_bucket"] == "high"


def test_crawl_times(listings):
    rows, _ = listings
    assert rows["1"]["crawled_at"] == dt.datetime(2021, 10, 2, 7, 45, 30)
    assert rows["1"]["snapshot_date"] == dt.date(2021, 10, 2)
    assert rows["4"]["crawled_at"] == dt.datetime(2021, 10, 2, 20, 11, 51)
    assert rows["2"]["crawled_at"] is None and rows["2"]["has_invalid_crawled_at"]
    assert rows["3"]["crawled_at"] is None and rows["3"]["has_invalid_crawled_at"]


def test_text_sellers_and_flags(listings):
    rows, _ = listings
    assert rows["2"]["title"] == "Women Kurta Set"
    assert rows["2"]["seller"] == "Shop2"
    assert rows["3"]["seller"] == "Kora Mart"
    assert rows["4"]["seller"] == "Juniper and Sons"
    assert rows["4"]["title"] is None and rows["4"]["title_missing"]
    assert rows["2"]["is_out_of_stock"] and rows["2"]["out_of_stock_not_bool"]  # the string "false" is truthy
    assert not rows["4"]["is_out_of_stock"] and rows["4"]["out_of_stock_not_bool"]
    assert rows["2"]["images_not_list"] and rows["2"]["image_count"] == 0 and rows["2"]["primary_image"] is None
    assert rows["5"]["description"] is None and rows["5"]["has_no_description"]


def test_gender(listings):
    rows, _ = listings
    assert (rows["1"]["gender"], rows["1"]["gender_source"]) == ("Men", "ideal_for")
    assert (rows["2"]["gender"], rows["2"]["gender_source"]) == ("Women", "title")
    assert rows["3"]["gender"] == "Mixed"
    assert (rows["4"]["gender"], rows["4"]["gender_source"]) == ("Unknown", "none")
    assert rows["5"]["gender"] == "Kids"


def test_taxonomy(listings):
    rows, _ = listings
    assert (rows["3"]["sub_category"], rows["3"]["channel"], rows["3"]["sub_category_normalized"]) == ("Footwear", "Urban Loft", True)
    assert (rows["4"]["sub_category"], rows["4"]["sub_category_normalized"]) == ("Clothing and Accessories", False)
    assert rows["5"]["sub_category"] == "Toys" and rows["5"]["is_category_anomaly"]


def test_attributes(listings):
    rows, c = listings
    attrs = [r.asDict() for r in c.attributes.filter("listing_id like '%2'").orderBy("attr_pos").collect()]
    assert [(a["attr_key"], a["attr_value"]) for a in attrs] == [("Pack of", "Pack of 3"), ("Other Attribute", "note")]
    assert rows["2"]["n_attributes"] == 2 and rows["2"]["pack_of"] == 3
