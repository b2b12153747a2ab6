"""Jobs over a folder of tables (documents, labels, benchmark, embeddings), with production parameters.

Each takes (spark, data_dir) and returns its whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (centroid_clusters, decontamination, embedding_forest, fill_in_middle, jaccard_join, language, license_scan, packing,
                         personal_data, text_probability, token_counts, toxicity)
from vitrine.llm.tokens import tokenizer_file


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(n: int) -> Column:
    """Stable fold 0 to n-1 of a document."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; fold 1 of 3 is held out from learning."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit(docs, labels.filter(_fold(3) != 1))
    scores = toxicity.score(docs, *model)
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "n_marked")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontamination.find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token count of every document, and how much of it fits in 2048 tokens."""
    return token_counts.token_budget(_table(spark, data_dir, "documents"), tokenizer_file())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; fold 0 of 5 is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit(docs.filter(_fold(5) != 0), tokenizer_file("piece_bpe_32k.model"))
    return language.identify(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with a shingle Jaccard similarity of 0.8 or more."""
    return jaccard_join.similar_documents(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of at most 4096 tokens from all documents."""
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer_file())


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return embedding_forest.near_duplicates(_table(spark, data_dir, "embeddings"))


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents state."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, digest and spans."""
    docs = _table(spark, data_dir, "documents")
    return personal_data.summarize(docs, personal_data.find_spans(docs))


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle: its form, and digests of the output and of the text rebuilt from it."""
    found = fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    restored = fill_in_middle.original_text(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; fold 0 of 10 is held out from learning."""
    found = text_probability.text_probability(_table(spark, data_dir, "documents"), _fold(10) != 0, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return found.select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings around eight centroids that move ten times."""
    return centroid_clusters.cluster_vectors(_table(spark, data_dir, "embeddings"))
