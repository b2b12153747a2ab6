"""Shared fixtures: a local Spark session and small landing tables written per test."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import SparkSession

from vitrine.session import DEFAULT_CONF, configure

RULE_TABLES = ["brand_overrides", "attr_key_synonyms", "channel_prefixes", "gender_tokens", "attribute_columns",
               "dashboard_filters", "explorer_queries"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    ckpt = tmp_path_factory.mktemp("checkpoints")
    b = SparkSession.builder.master("local[2]").appName("vitrine-tests")
    for k, v in DEFAULT_CONF.items():
        b = b.config(k, v)
    s = (b.config("spark.sql.shuffle.partitions", "8").config("spark.checkpoint.dir", str(ckpt))
         .config("spark.ui.showConsoleProgress", "false").getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    return configure(s)


_DROP = object()
DROP = _DROP


def listing_id(n: int) -> str:
    return f"{n:08x}-0000-0000-0000-{n:012x}"


def listing(n: int = 1, **changes) -> dict:
    """The n-th made-up listing, complete and clean; `changes` replace fields, DROP removes one.

    Price, discount and rating follow from n: a list price of 1000 n, sold at 1 % off for each n, rated 1.0 to 4.9.
    """
    full, off = 1000 * n, n % 50
    rec = {
        "_id": listing_id(n), "pid": f"ITEM{n:012d}", "url": f"https://market.example/item/{n}", "title": f"Linen Apron No {n}",
        "description": f"Apron number {n}", "category": "Kitchen", "sub_category": "Aprons", "brand": "Quillfern", "seller": "Quillfern",
        "actual_price": f"{full:,}", "selling_price": f"{full * (100 - off) // 100:,}", "discount": f"{off}% off", "average_rating": str(1 + n % 40 / 10),
        "out_of_stock": n % 2 == 0, "crawled_at": f"{1 + n % 28:02d}/09/2025, 06:00:{n % 60:02d}", "images": [f"https://img.example/{n}/{k}.jpg" for k in range(n % 3)],
        "product_details": [{"Weave": "Plain"}, {"Ideal For": ["Women", "Men", "Girls"][n % 3]}],
    }
    rec |= changes
    return {k: v for k, v in rec.items() if v is not DROP}


def make_data_dir(spark: SparkSession, tmp_path, data_root: str, bodies: list, files: list[str] | None = None) -> str:
    """Write a landing table of the given bodies (dicts become JSON, strings stay raw) plus the rule tables."""
    d = tmp_path / "data"
    d.mkdir(exist_ok=True)
    rows = []
    for i, b in enumerate(bodies):
        text = b if isinstance(b, str) else json.dumps(b, ensure_ascii=False)
        f = files[i] if files else "landing/dt=2025-09-30/crawler-000-000.jsonl"
        rows.append((f, i + 1, text))
    df = spark.createDataFrame(rows, "src_file string, line_no long, body string").selectExpr(
        "src_file", "line_no", "timestamp_ntz'2025-10-01 02:00:00' as landed_at", "body")
    df.coalesce(1).write.mode("overwrite").parquet(str(d / "crawl_records.parquet"))
    for t in RULE_TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet").write.mode("overwrite").parquet(str(d / f"{t}.parquet"))
    return str(d)
