"""Raw-data profiles equal a plain-Python reading of the crawl (json.loads per line)."""

from __future__ import annotations

import json
import math
import re
import statistics
from collections import Counter, defaultdict

import duckdb
import pytest

from tests.brute_force import NUM
from vitrine.plans import profiling


def compact(v) -> str:
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.01"])
def world(request, data_root):
    d = f"{data_root}/{request.param}"
    rows = duckdb.sql(f"select distinct src_file, line_no, body from '{d}/crawl_records.parquet' order by src_file, line_no").fetchall()
    recs = []
    for f, line, body in rows:
        try:
            o = json.loads(body)
        except ValueError:
            o = None
        recs.append((f, line, o))
    return d, recs, [r for r in recs if isinstance(r[2], dict)]


def finite(s):
    if s is None:
        return None
    s = s.strip()
    if not NUM.match(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def test_numeric(spark, world):
    d, _, objs = world
    got = {r["field"]: r.asDict() for r in profiling.profile_numeric(spark, d).collect()}
    for field in ["actual_price", "selling_price", "average_rating", "discount"]:
        strings = [o.get(field) for _, _, o in objs if isinstance(o.get(field), str)]
        if field == "discount":
            m = [re.fullmatch(r"\s*([0-9]+)\s*% off\s*", s) for s in strings]
            vals = [float(x.group(1)) for x in m if x]
            n = len(vals)
        else:
            vals = [v for v in (finite(s.strip().replace(",", "")) if field != "average_rating" else finite(s) for s in strings)
                    if v is not None]
            n = len(strings)
        g = got[field]
        assert (g["n"], g["valid"]) == (n, len(vals))
        xs = sorted(vals)
        assert g["min"] == xs[0] and g["max"] == xs[-1]
        assert abs(g["mean"] - statistics.fmean(xs)) < 1e-6 and abs(g["median"] - statistics.median(xs)) < 1e-9
        sd = statistics.stdev(xs) if len(xs) > 1 else 0.0
        assert abs(g["stddev"] - sd) < 1e-6
        assert g["p1"] == xs[max(1, math.floor(0.01 * len(xs))) - 1]
        assert g["p99"] == xs[max(1, math.floor(0.99 * len(xs))) - 1]


def test_arrays_and_keys(spark, world):
    d, _, objs = world
    got = {(r["field"], r["stat"]): r["value"] for r in profiling.profile_arrays(spark, d).collect()}
    imgs = [len(o["images"]) for _, _, o in objs if isinstance(o.get("images"), list)]
    pds = [len(o["product_details"]) for _, _, o in objs if isinstance(o.get("product_details"), list)]
    assert got[("images", "min_len")] == min(imgs) and got[("images", "max_len")] == max(imgs)
    assert abs(got[("images", "mean_len")] - statistics.fmean(imgs)) < 1e-9
    assert got[("images", "non_array")] == sum(not isinstance(o.get("images"), list) for _, _, o in objs)
    top = sorted(Counter(imgs).items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert {k[1]: v for k, v in got.items() if k[1].startswith("count=")} == {f"count={k}": float(n) for k, n in top}
    assert got[("product_details", "records_with_any")] == sum(n > 0 for n in pds)
    keys = defaultdict(list)
    for _, _, o in objs:
        if isinstance(o.get("product_details"), list):
            for item in o["product_details"]:
                if isinstance(item, dict):
                    for k, v in item.items():
                        keys[k].append(v)
    gotk = {r["raw_key"]: r.asDict() for r in profiling.profile_attribute_keys(spark, d).collect()}
    assert set(gotk) == set(keys)
    for k, vals in keys.items():
        g = gotk[k]
        strs = [len(v) for v in vals if isinstance(v, str)]
        assert g["occurrences"] == len(vals)
        assert g["distinct_values"] == len({compact(v) for v in vals if v is not None})
        assert (g["min_len"], g["max_len"]) == ((min(strs), max(strs)) if strs else (None, None))


def test_uniqueness_and_evidence(spark, world):
    d, recs, objs = world
    g = profiling.profile_uniqueness(spark, d).first().asDict()
    distinct = len({json.dumps(o, sort_keys=True) for _, _, o in objs})
    pids = Counter(o["pid"] for _, _, o in objs if isinstance(o.get("pid"), str))
    assert g["total_records"] == len(recs) and g["malformed"] == len(recs) - len(objs)
    assert g["distinct_records"] == distinct and g["duplicate_records"] == len(objs) - distinct
    assert g["distinct_pids"] == len(pids)
    assert g["repeated_pids"] == sum(n >= 2 for n in pids.values())
    assert g["surplus_rows"] == sum(n - 1 for n in pids.values() if n >= 2)
    ev = profiling.duplicate_evidence(spark, d).collect()
    first_seen = {}
    for i, (_, _, o) in enumerate(objs):
        if isinstance(o.get("pid"), str):
            first_seen.setdefault(o["pid"], i)
    chosen = sorted((p for p, n in pids.items() if n >= 2), key=lambda p: first_seen[p])[:4]
    assert sorted({r["pid"] for r in ev}) == sorted(chosen)
    for p in chosen:
        mine = [o for _, _, o in objs if o.get("pid") == p][:8]
        rows = sorted((r for r in ev if r["pid"] == p), key=lambda r: r["ordinal"])
        assert [r["title"] for r in rows] == [compact(o["title"]) if o.get("title") is not None else None for o in mine]
        sizes = [", ".join(compact(v) for it in o["product_details"] if isinstance(it, dict) for k, v in it.items() if k == "Size")
                 or None for o in mine]
        assert [r["sizes"] for r in rows] == sizes
    an = Counter(r["kind"] for r in profiling.anomaly_evidence(spark, d).collect())
    assert an["toys"] == sum(o.get("category") == "Toys" for _, _, o in objs)
    assert an["empty_rating"] == sum(o.get("average_rating") == "" for _, _, o in objs)
