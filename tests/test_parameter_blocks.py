"""Parameter tables of any size, and written files, with small made-up rows."""

from __future__ import annotations
from vitrine.sources.sinks import write_csv


def test_csv_keeps_outer_white_space(spark, tmp_path):
    rows = [(" ", 1), (" Fabric ", 2), ("Size", 3)]
    write_csv(spark.createDataFrame(rows, "k string, n long"), str(tmp_path / "out"))
    back = spark.read.schema("k string, n long").option("header", True).option("escape", '"').csv(str(tmp_path / "out"))
    assert sorted((r["k"], r["n"]) for r in back.collect()) == sorted(rows)
