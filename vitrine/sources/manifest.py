"""Input lineage: one row per landing file with its line count, byte size and SHA-256.

SHA-256 is sequential within a file, so each file's lines are streamed through
an incremental hash in line order inside one task (memory stays bounded by one
Arrow batch); different files hash in parallel.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship the hashing function by value so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MANIFEST_SCHEMA = "src_file string, lines long, bytes long, sha256 string"


def _hash_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, h, lines, size = None, None, 0, 0
    out = []
    for pdf in batches:
        for f, body in zip(pdf["src_file"], pdf["body"]):
            if f != current:
                if current is not None:
                    out.append((current, lines, size, h.hexdigest()))
                current, h, lines, size = f, hashlib.sha256(), 0, 0
            data = (body if body is not None else "").encode("utf-8") + b"\n"
            h.update(data)
            lines += 1
            size += len(data)
        if out:
            yield pd.DataFrame(out, columns=["src_file", "lines", "bytes", "sha256"])
            out = []
    if current is not None:
        yield pd.DataFrame([(current, lines, size, h.hexdigest())], columns=["src_file", "lines", "bytes", "sha256"])


def source_manifest(records: DataFrame, n_parts: int) -> DataFrame:
    """records: distinct (src_file, line_no, landed_at, body)."""
    ordered = records.select("src_file", "line_no", "body").repartition(n_parts, "src_file").sortWithinPartitions(
        "src_file", "line_no")
    hashed = ordered.select("src_file", "body").mapInPandas(_hash_files, MANIFEST_SCHEMA)
    landed = records.groupBy("src_file").agg(F.min("landed_at").alias("first_landed_at"))
    return hashed.join(landed, "src_file")


# Expected-result SQL (DuckDB): the same lineage computed by concatenating each file's lines in order.
SOURCE_MANIFEST_SQL = """
WITH r AS (SELECT DISTINCT src_file, line_no, landed_at, body FROM crawl_records)
SELECT src_file, COUNT(*)::BIGINT AS lines, SUM(strlen(body) + 1)::BIGINT AS bytes,
       sha256(string_agg(body || chr(10), '' ORDER BY line_no)) AS sha256, MIN(landed_at) AS first_landed_at
FROM r GROUP BY src_file
"""
