"""Prepare a training corpus: keep documents in a known language, one of each group of
near-duplicates, none with benchmark items; redact personal data; pack what remains.

`run(spark, data_dir)` applies the stages to the table `documents`. Each stage takes all
that the one before kept, is written as Parquet and read back by the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import decontamination, jaccard_join, language, packing, personal_data
from vitrine.llm.tokens import tokenizer_file
from vitrine.session import Stash

LEAST_LANGUAGE_SCORE = 0.5


def _by_text(docs: DataFrame) -> DataFrame:
    """doc_id and text, with a doc_id of its own for each text: equal rows share one, a reused doc_id is told apart."""
    return docs.select(_key().alias("doc_id"), "text")


def _key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("string"), F.col("text").cast("string"))


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents whose key is not among the doc_ids of `found`, which is written out first."""
    keys = Stash(docs.sparkSession).put("found", found.select(F.col("doc_id").alias("found")).distinct())
    return docs.join(keys, _key() == keys["found"], "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, those whose language stays unclear and those in a language that no label names."""
    model = language.fit(docs, tokenizer_file("piece_bpe_32k.model"))
    found = Stash(spark).put("languages", language.identify(_by_text(docs), model))
    unclear = (F.col("lang_pred") == language.UNDETERMINED) | (F.col("score") < LEAST_LANGUAGE_SCORE)
    labelled = docs.select(_key().alias("doc_id"), "lang")
    return _without(docs, found.filter(unclear).select("doc_id").union(language.foreign(found, labelled).select("doc_id")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of similar ones, and one of equal rows."""
    found = Stash(spark).put("similar", jaccard_join.similar_documents(_by_text(docs)))
    ids = docs.select(_key().alias("doc_id"), F.col("doc_id").alias("own"))
    first = found.join(ids, "doc_id").groupBy("component_id").agg(F.min(F.struct("own", "doc_id")).alias("m")).select("m.doc_id")
    kept = _without(docs, found.join(first, "doc_id", "left_anti"))
    repeated = found.groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("repeated"))
    if repeated.isEmpty():
        return kept
    same = _key() == repeated["repeated"]
    once = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same, "left_anti").unionByName(once)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the table `benchmark`."""
    return _without(docs, decontamination.find_items(_by_text(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind in angle brackets; n_chars follows the new text."""
    cleaned = personal_data.redact(docs, personal_data.find_spans(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the remaining documents in sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("near-duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`; returns the packed pieces."""
    stash, docs = Stash(spark), spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stash.put(name.replace(" ", "-"), stage(spark, docs, data_dir))
    return docs
