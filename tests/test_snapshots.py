"""The history grows landing day by landing day to the same table as if built at once. All records are made up."""

from __future__ import annotations

import os

from tests.conftest import listing, make_data_dir
from vitrine.plans import streaming_jobs
from vitrine.plans.catalog import catalog
from vitrine.streaming import snapshots


def rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def test_history_grows_by_landing_day(spark, tmp_path, data_root):
    crawls = [("05/09/2025, 10:00:00", 6), ("05/09/2025, 12:00:00", 6), ("06/09/2025, 09:00:00", 7), ("05/09/2025, 08:00:00", 8), ("", 8), ("07/09/2025, 08:00:00", 8)]  # (crawled, landed on)
    records = [listing(i, pid=f"P{i % 2}", crawled_at=at, selling_price=str(100 * i + 0.125), images=["x"] * (i % 3)) for i, (at, _) in enumerate(crawls, 1)]
    files = [f"landing/dt=2025-09-{day:02d}/crawler-000-000.jsonl" for _, day in crawls]
    listings = catalog(spark, make_data_dir(spark, tmp_path, data_root, records, files)).listings
    at_once = rows(snapshots.snapshot_facts(listings.filter("snapshot_date is not null")))
    folder = str(tmp_path / "facts")
    early = listings.filter("src_file < 'landing/dt=2025-09-08'")
    assert rows(snapshots.add_landing_days(spark, early, folder)) == rows(snapshots.snapshot_facts(early))
    untouched = {f: os.path.getmtime(f"{folder}/facts/snapshot_date=2025-09-06/{f}") for f in os.listdir(f"{folder}/facts/snapshot_date=2025-09-06")}
    assert rows(snapshots.add_landing_days(spark, listings, folder)) == at_once
    assert untouched == {f: os.path.getmtime(f"{folder}/facts/snapshot_date=2025-09-06/{f}") for f in os.listdir(f"{folder}/facts/snapshot_date=2025-09-06")}
    assert rows(snapshots.add_landing_days(spark, listings, folder)) == at_once and snapshots.added_days(spark, folder) == {"2025-09-06": 2, "2025-09-07": 1, "2025-09-08": 2}
    day = {r[0]: r for r in at_once if str(r[1]) == "2025-09-05"}
    assert {p: r[14] for p, r in day.items()} == {"P0": 2, "P1": 1} and sum(r[14] for r in at_once) == 5
    assert snapshots.add_landing_days(spark, listings.limit(0), str(tmp_path / "none")).count() == 0


def test_history_stores_no_texts(spark, tmp_path, data_root):
    folder = make_data_dir(spark, tmp_path, data_root, [listing(1), listing(2, pid="P1")])
    assert streaming_jobs.build_snapshot_facts(spark, folder).count() == 2
    stored = spark.read.parquet(catalog(spark, folder).stash.path("listings_by_day")).columns
    assert not {"description", "title", "url"} & set(stored)
