"""A row-at-a-time reading of the listing, brand and product rules, used to check the Spark jobs.

Plain Python over json.loads: slow, but written straight from the rules, so it
is an independent check of the DataFrame implementation on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import duckdb

NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
CRAWL = re.compile(r"^(\d{2})/(\d{2})/(\d{4}),\s*(\d{2}):(\d{2}):(\d{2})$")


def clean(x):
    if not isinstance(x, str):
        return None
    s = re.sub(r"\s+", " ", x).strip()
    return s or None


def blank(x) -> bool:
    return clean(x) is None


def number(s):
    if s is None or not NUM.match(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def price(x):
    s = clean(x)
    if s is None:
        return None
    v = number(s.replace(",", "").replace("₹", "").strip())
    return v if v is not None and v > 0 else None


def discount(x):
    s = clean(x)
    m = re.match(r"^(\d{1,3})\s*%", s) if s else None
    if not m:
        return None
    p = int(m.group(1))
    return p if 0 <= p <= 100 else None


def rating(x):
    s = clean(x)
    v = number(s) if s else None
    return v if v is not None and 0 <= v <= 5 else None


def crawl_time(x):
    s = clean(x)
    m = CRAWL.match(s) if s else None
    if not m:
        return None
    try:
        return dt.datetime(int(m[3]), int(m[2]), int(m[1]), int(m[4]), int(m[5]), int(m[6]))
    except ValueError:
        return None


def seller(x):
    s = clean(x)
    if s is None:
        return None
    s = re.sub(r"(\d{1,2}\.\d+\s*)?Seller changed.*$", "", s, flags=re.I)
    s = re.sub(r"\s*\(\s*(?:New Sell|Not Enough Rating)[^)]*\)?\s*$", "", s, flags=re.I).strip()
    return s or None


def band(p):
    if p is None:
        return None
    for label, lo, hi in (("budget", 0, 499), ("mid", 500, 1499), ("premium", 1500, 3999)):
        if lo <= p <= hi:
            return label
    return "luxury" if p >= 4000 else None


def bucket(r):
    if r is None:
        return None
    for label, lo, hi in (("low", 0, 3), ("mid", 3, 4), ("high", 4, 5.01)):
        if lo <= r < hi:
            return label
    return None


def key_norm(x: str) -> str:
    return re.sub(r"[\s_]+", "", x).lower()


def expected_layers(folder: str):
    """(listings by (src_file, line_no), products by id, brand map, vocabulary) for a data folder."""
    q = lambda sql: duckdb.sql(sql).fetchall()
    rows = q(f"select distinct src_file, line_no, body from '{folder}/crawl_records.parquet' order by src_file, line_no")
    syn = dict(q(f"select raw_key, canonical_key from '{folder}/attr_key_synonyms.parquet'"))
    prefixes = [r[0] for r in q(f"select prefix from '{folder}/channel_prefixes.parquet' order by priority")]
    tokens = dict(q(f"select token, gender from '{folder}/gender_tokens.parquet'"))
    overrides = dict(q(f"select raw_brand, canonical_brand from '{folder}/brand_overrides.parquet'"))
    attr_cols = q(f"select attr_key, column_name from '{folder}/attribute_columns.parquet' order by position")

    def gender_of(text):
        if not text:
            return None
        found = {tokens[t.lower()] for t in re.split(r"[,\s]+", text) if t and t.lower() in tokens}
        if not found:
            return None
        if "Men" in found and "Women" in found:
            return "Mixed"
        return next((g for g in ("Men", "Women", "Kids", "Mixed") if g in found), None)

    recs = []
    for i, (f, line, body) in enumerate(rows):
        try:
            obj = json.loads(body)
        except ValueError:
            obj = None
        recs.append((i, f, line, obj if isinstance(obj, dict) else None))

    vocab = {}
    for i, _, _, o in recs:
        if o is None:
            continue
        for kind, name in (("brand", clean(o.get("brand"))), ("seller", seller(o.get("seller")))):
            if name is not None:
                n, first = vocab.get((kind, name), (0, i))
                vocab[(kind, name)] = (n + 1, min(first, i))
    sellers = {}
    for (kind, name), (n, first) in vocab.items():
        if kind == "seller":
            k = key_norm(name)
            if k not in sellers or (n, -first) > (sellers[k][1], -sellers[k][2]):
                sellers[k] = (name, n, first)
    brand_map = {}
    for (kind, name) in vocab:
        if kind != "brand":
            continue
        bk = key_norm(name)
        cands = [(sk, v) for sk, v in sellers.items() if len(sk) > len(bk) and sk.startswith(bk)]
        strong = [c for c in cands if c[1][1] >= 10]
        pick = min(strong, key=lambda c: (-len(c[0]), -c[1][1], c[1][2])) if strong else None
        if name in overrides:
            can = overrides[name]
        elif len(bk) >= 3 and pick and len(pick[0]) >= len(bk) + 2:
            can = pick[1][0]
        else:
            can = name
        brand_map[name] = (can, can != name, can != name or (3 <= len(bk) <= 10 and bool(cands)))

    listings = {}
    for i, f, line, o in recs:
        if o is None or any(blank(o.get(k)) for k in ("_id", "pid", "category")) or not isinstance(o.get("product_details"), list):
            continue
        attrs = []
        for item in o["product_details"]:
            if isinstance(item, dict):
                for k, v in item.items():
                    cv = clean(v)
                    if cv is not None:
                        t = k.strip()
                        attrs.append((syn[t] if t in syn else re.sub(r"\s+", " ", t), k, cv))
        imgs = [u for u in o["images"] if isinstance(u, str) and u.strip()] if isinstance(o.get("images"), list) else []
        cat, sub = clean(o.get("category")), clean(o.get("sub_category"))
        if sub is None or sub.lower() == cat.lower():
            tax = (cat, None, False)
        elif sub.lower().endswith(cat.lower()) and len(sub) > len(cat):
            tax = (cat, sub[: -len(cat)].strip(" ,"), True)
        else:
            hit = next((p for p in prefixes if sub.lower().startswith(p.lower())), None)
            tax = (cat, hit, True) if hit else (sub, None, False)
        br = clean(o.get("brand"))
        can, corr, susp = brand_map.get(br, (None, False, False)) if br else (None, False, False)
        mrp, sp = price(o.get("actual_price")), price(o.get("selling_price"))
        r, c = rating(o.get("average_rating")), crawl_time(o.get("crawled_at"))
        ideal = next((a[2] for a in attrs if a[0] == "Ideal For"), None)
        title = clean(o.get("title"))
        g1, g2 = gender_of(ideal), gender_of(title)
        pack = next((a[2] for a in attrs if a[0] == "Pack of"), None)
        digits = re.search(r"[0-9]+", pack) if pack else None
        present = lambda k: k in o and o[k] is not None
        listings[(f, line)] = dict(
            src_index=i, listing_id=o["_id"], product_id=o["pid"], url=clean(o.get("url")), title=title,
            description=clean(o.get("description")), category=cat, sub_category=tax[0], channel=tax[1],
            sub_category_normalized=tax[2], is_category_anomaly=cat == "Toys", brand=br, brand_canonical=can,
            brand_corrected=corr, brand_suspected_truncated=susp, seller=seller(o.get("seller")), mrp=mrp, selling_price=sp,
            discount_pct=discount(o.get("discount")),
            effective_discount_pct=round((1 - sp / mrp) * 100) if mrp and sp and sp <= mrp else None,
            avg_rating=r, has_rating=r is not None, price_band=band(sp), rating_bucket=bucket(r),
            is_out_of_stock=bool(o.get("out_of_stock")), crawled_at=c, snapshot_date=c.date() if c else None,
            image_count=len(imgs), primary_image=imgs[0] if imgs else None, n_attributes=len(attrs),
            pack_of=int(digits.group(0)) if digits else None, gender=g1 or g2 or "Unknown",
            gender_source="ideal_for" if g1 else ("title" if g2 else "none"),
            title_missing=blank(o.get("title")), crawled_at_missing=blank(o.get("crawled_at")),
            images_not_list=not isinstance(o.get("images"), list),
            out_of_stock_not_bool=not isinstance(o.get("out_of_stock"), bool),
            has_invalid_mrp=present("actual_price") and mrp is None,
            has_invalid_selling_price=present("selling_price") and sp is None,
            has_invalid_rating=present("average_rating") and r is None,
            has_malformed_discount=present("discount") and discount(o.get("discount")) is None,
            has_invalid_crawled_at=present("crawled_at") and c is None,
            has_no_description=clean(o.get("description")) is None, attrs=attrs)
    first = {}
    for k in sorted(listings):
        first.setdefault(listings[k]["product_id"], k)
    for k, v in listings.items():
        v["is_duplicate_product"] = first[v["product_id"]] != k

    by_product = {}
    for k, v in listings.items():
        by_product.setdefault(v["product_id"], []).append((k, v))
    products = {}
    for pid, ls in by_product.items():
        def score(v):
            return v["n_attributes"] + v["image_count"] + int(v["has_rating"]) + int(v["description"] is not None)

        _, w = min(ls, key=lambda kv: (-score(kv[1]), kv[1]["crawled_at"] is None, kv[1]["crawled_at"] or dt.datetime.min, kv[0]))
        prices = [v["selling_price"] for _, v in ls if v["selling_price"] is not None]
        p = dict(n_listings=len(ls), listing_ids=sorted(v["listing_id"] for _, v in ls),
                 any_out_of_stock=any(v["is_out_of_stock"] for _, v in ls),
                 min_selling_price=min(prices, default=None), max_selling_price=max(prices, default=None),
                 title=w["title"], brand_canonical=w["brand_canonical"], selling_price=w["selling_price"],
                 is_duplicate_product=w["is_duplicate_product"])
        for key, col in attr_cols:
            vals = list(dict.fromkeys(a[2] for a in w["attrs"] if a[0] == key))
            p[col] = ", ".join(vals) if vals else None
        products[pid] = p
    return listings, products, brand_map, vocab
