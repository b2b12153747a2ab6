"""Per-day product merges and the streaming ingest equal the batch build (made-up multi-day records)."""

from __future__ import annotations

import os

import pytest

from tests.conftest import listing, make_data_dir
from vitrine.plans import etl, streaming_jobs
from vitrine.plans.catalog import CatalogBuild
from vitrine.streaming import ingest, upsert


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, data_root):
    tmp = tmp_path_factory.mktemp("incremental")
    recs, files = [], []
    # day 1: the truncated brand has too little seller evidence to be repaired
    for i in range(3):
        recs.append(listing(1 + i, pid=f"A{i}", brand="Velvet Harb", seller="Velvet Harbor"))
        files.append("landing/dt=2021-10-01/crawler-000-000.jsonl")
    # day 2: re-crawls of A0 with a better listing, a new product, and a rejected line
    recs.append(listing(10, pid="A0", description="", images=[]))
    recs.append(listing(11, pid="B1", out_of_stock=True, selling_price="1,200"))
    recs.append("not json at all")
    files += ["landing/dt=2021-10-02/crawler-000-000.jsonl"] * 3
    # day 3: enough seller evidence arrives, so day-1 products get their brand repaired
    for i in range(10):
        recs.append(listing(21 + i, pid=f"C{i}", brand="Nordvik", seller="Velvet Harbor"))
        files.append("landing/dt=2021-10-03/crawler-001-000.jsonl")
    return make_data_dir(spark, tmp, data_root, recs, files)


def _rows(df, cols):
    return sorted(tuple(r[c] if not isinstance(r[c], list) else tuple(r[c]) for c in cols) for r in df.collect())


def test_merges_equal_batch_products(spark, folder, tmp_path):
    c = CatalogBuild(spark, folder)
    state = str(tmp_path / "state")
    got = upsert.merge_all(spark, f"{folder}/crawl_records.parquet", state, c.rules)
    want = c.products
    cols = [x for x in want.columns if x != "attrs"]
    assert _rows(got.select(cols), cols) == _rows(want.select(cols), cols)
    repaired = {r["product_id"]: r["brand_canonical"] for r in got.filter("product_id like 'A%'").collect()}
    assert set(repaired.values()) == {"Velvet Harbor"}
    assert [r["day"] for r in upsert.merge_log(spark, state)] == ["2021-10-01", "2021-10-02", "2021-10-03"]
    again = upsert.merge_all(spark, f"{folder}/crawl_records.parquet", state, c.rules)  # replay changes nothing
    assert _rows(again.select(cols), cols) == _rows(want.select(cols), cols)


def test_late_lines_of_a_merged_day_arrive(spark, folder, tmp_path):
    c = CatalogBuild(spark, folder)
    state, lines = str(tmp_path / "state"), spark.read.parquet(f"{folder}/crawl_records.parquet")
    late = lines.filter("line_no % 2 = 0")
    lines.subtract(late).write.parquet(str(tmp_path / "early"))
    lines.write.parquet(str(tmp_path / "all"))
    first = upsert.merge_all(spark, str(tmp_path / "early"), state, c.rules)
    assert first.count() < c.products.count()
    got = upsert.merge_all(spark, str(tmp_path / "all"), state, c.rules)
    cols = [x for x in c.products.columns if x != "attrs"]
    assert _rows(got.select(cols), cols) == _rows(c.products.select(cols), cols)


def test_days_leave_larger_parts_of_the_state_alone(spark, tmp_path, data_root):
    days = [f"2021-11-{d:02d}" for d in range(1, 17)]
    recs = [listing(100 * i + j, pid=f"P{(i + j) % 20}") for i in range(16) for j in range(4)]
    files = [f"landing/dt={d}/crawler-000-000.jsonl" for d in days for _ in range(4)]
    folder, state = make_data_dir(spark, tmp_path, data_root, recs, files), str(tmp_path / "state")
    c = CatalogBuild(spark, folder)
    got = upsert.merge_all(spark, f"{folder}/crawl_records.parquet", state, c.rules)
    cols = ["product_id", "n_listings", "listing_ids", "title"]
    assert _rows(got.select(cols), cols) == _rows(c.products.select(cols), cols)
    written = [r["parts"][-1]["n_lines"] for r in upsert.merge_log(spark, state)]
    assert len(written) == 16 and sum(written) <= 64 * 5  # rewriting the whole state for each day would take 544


def test_stream_equals_batch_listings(spark, folder, tmp_path):
    c = CatalogBuild(spark, folder)
    out = str(tmp_path / "stream")
    streamed = streaming_jobs.ingest_stream(spark, folder, out)
    cols = c.listings.columns
    assert _rows(streamed.select(cols), cols) == _rows(c.listings, cols)
    q = ingest.quarantine(spark, out)
    assert _rows(q, ["src_file", "line_no", "reason", "record"]) == _rows(
        etl.validate_ops.rejects(c.validated), ["src_file", "line_no", "reason", "record"])
    # a second run resumes from the checkpoint: nothing new, nothing written twice
    again = streaming_jobs.ingest_stream(spark, folder, out)
    assert again.count() == c.listings.count()


def test_small_landing_files_share_a_batch(spark, folder, tmp_path):
    c, lines, out = CatalogBuild(spark, folder), str(tmp_path / "lines"), str(tmp_path / "stream")
    spark.read.parquet(f"{folder}/crawl_records.parquet").repartition(5, "line_no").write.parquet(lines)
    ingest.run_stream(spark, lines, out, c.rules)
    assert [d for d in os.listdir(f"{out}/staged_raw") if d.startswith("batch=")] == ["batch=0"]
    cols = c.listings.columns
    assert _rows(ingest.settle(spark, out, c.rules, 4, c.stash).select(cols), cols) == _rows(c.listings, cols)
