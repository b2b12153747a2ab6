"""Judge every web capture by the block list as it stood when the page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """Lower-case host of a URL without user, port and trailing dot; null if it has none."""
    found = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+?)\.?(?::[0-9]*)?(?:[/?#]|$)", 1)
    return F.when(found != "", found)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list entries (domain, listed boolean, changed_at) into intervals: domain, valid_from, valid_to.

    An entry holds from its time until the next entry of its domain, exclusive; the last
    one has no end. Repeated entries change nothing, and of two at the same time the
    listing one wins. Entries without a domain, state or time are ignored.
    """
    known = (entries.select(F.lower(F.trim("domain")).alias("domain"), "listed", "changed_at").dropna()
             .groupBy("domain", "changed_at").agg(F.max("listed").alias("listed")))
    by_domain = Window.partitionBy("domain").orderBy("changed_at")
    changes = known.withColumn("before", F.lag("listed").over(by_domain)).filter("before is null or before != listed")
    return (changes.withColumn("valid_to", F.lead("changed_at").over(by_domain)).filter("listed")
            .select("domain", F.col("changed_at").alias("valid_from"), "valid_to"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per capture (page_id, url, fetched_at) with host, blocked, domain and listed_since.

    A capture is blocked if its host or a parent domain was on the list at `fetched_at`;
    the longest such domain is named. Without a host or time it is not blocked. Hosts are
    judged once per fetch time, so a host with very many captures is not judged for each.
    """
    pages = captures.select("page_id", "url", "fetched_at", host(F.col("url")).alias("host"))
    labels = F.split("host", r"\.")
    asked = (pages.select("host", "fetched_at").dropna().distinct()
             .select("host", "fetched_at", F.posexplode(labels).alias("skipped", "label"))
             .select("host", "fetched_at", "skipped", F.array_join(F.slice(labels, F.col("skipped") + 1, F.size(labels)), ".").alias("domain")))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = (asked.join(validity_intervals(entries), "domain").filter(active)
            .groupBy("host", "fetched_at").agg(F.min(F.struct("skipped", "domain", "valid_from")).alias("hit")))
    return pages.join(hits, ["host", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", "host", F.col("hit").isNotNull().alias("blocked"), F.col("hit.domain").alias("domain"), F.col("hit.valid_from").alias("listed_since"))
