"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    crc32,
    lit,
    sha2,
    xxhash64,
)

from scanledger.llm.corpus import read_corpus_table
from scanledger.llm.decontamination import find_contamination
from scanledger.llm.embedding_dedup import find_near_duplicate_vectors
from scanledger.llm.language_id import identify_languages, train_language_model
from scanledger.llm.line_dedup import remove_duplicate_lines
from scanledger.llm.minhash_dedup import MinHashConfig, find_near_duplicates
from scanledger.llm.mixing import tempered_mix
from scanledger.llm.sentence_dedup import remove_repeated_spans
from scanledger.llm.sharding import assign_shards, document_size
from scanledger.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from scanledger.storage.workspace import materialize

SHARDS = 40

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing shards by byte size."""
    digests = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        document_size().alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    sharded = assign_shards(
        materialize(digests), num_shards, group="text_hash", size="size"
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that occur earlier in the corpus and report what was removed from each document."""
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, links: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's trust and distrust scores."""
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES, links
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set used to evaluate the language models."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and the proportion of each language it contains."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "languages"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram and hash the ids of the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at a cosine similarity threshold of 0.95."""
    clustered = find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines in the corpus and report the removals per document."""
    return remove_duplicate_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard similarity threshold of 0.8 on two-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_near_duplicates(docs, MinHashConfig(shingle_words=2)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix that downweights large sources to the square root of their size."""
    return tempered_mix(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    )
