"""Rule and parameter tables that steer cleaning.

They are configuration kept by hand, read once and turned into literal lookup
expressions; every row takes effect.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Rules:
    """attr_synonyms: raw key -> canonical key (exact, after trimming).
    channel_prefixes: shop names polluting sub-categories, in priority order.
    gender_tokens: lower-case word -> gender label.
    attribute_columns: (attr_key, column_name) of the wide product columns, in order.
    brand_overrides: DataFrame (raw_brand, canonical_brand) of forced repairs.
    """

    attr_synonyms: dict
    channel_prefixes: list
    gender_tokens: dict
    attribute_columns: list
    brand_overrides: DataFrame


def load_rules(spark: SparkSession, data_dir: str) -> Rules:
    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{data_dir}/{name}.parquet")

    syn = {r["raw_key"]: r["canonical_key"] for r in read("attr_key_synonyms").collect()}
    pre = [r["prefix"] for r in sorted(read("channel_prefixes").collect(), key=lambda r: r["priority"])]
    gen = {r["token"]: r["gender"] for r in read("gender_tokens").collect()}
    cols = [
        (r["attr_key"], r["column_name"])
        for r in sorted(read("attribute_columns").collect(), key=lambda r: r["position"])
    ]
    overrides = read("brand_overrides").select("raw_brand", "canonical_brand")
    return Rules(syn, pre, gen, cols, overrides)
