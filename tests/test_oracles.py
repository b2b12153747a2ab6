"""Queries with expected-result SQL give the same rows in Spark and in DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from vitrine.oracles import oracle_sql
from vitrine.plans import etl, profiling

JOBS = {
    "source_manifest": etl.source_manifest,
    "profile_stock_flag": profiling.profile_stock_flag,
    "profile_crawl_months": profiling.profile_crawl_months,
    "profile_text_lengths": profiling.profile_text_lengths,
    "profile_fields": profiling.profile_fields,
    "profile_categoricals": profiling.profile_categoricals,
    "profile_invalid_values": profiling.profile_invalid_values,
    "profile_discount_consistency": profiling.profile_discount_consistency,
    "brand_seller_evidence": profiling.brand_seller_evidence,
    "validate_records": etl.validate_records,
    "quarantine_rejects": etl.quarantine_rejects,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    return v


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_sql()))
def test_matches_sql(spark, data_root, name, folder_name):
    folder = f"{data_root}/{folder_name}"
    con = duckdb.connect()
    for t in ["crawl_records", "brand_overrides"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = sorted(tuple(_norm(x) for x in row) for row in con.execute(oracle_sql()[name]).fetchall())
    got = sorted(tuple(_norm(x) for x in row) for row in JOBS[name](spark, folder).collect())
    assert got == expected
