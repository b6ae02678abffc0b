"""Corpus pipeline from raw documents to training shards: language ID, deduplication, decontamination, mixing, sharding.

Each stage takes the Spark session, the previous stage's output and the corpus table directory. All stages except the
last return a subset of their input rows with the same schema. Every stage accepts texts of any length, nulls in any
column and extra columns with any name, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanledger.llm.corpus import read_corpus_table
from scanledger.llm.decontamination import drop_contaminated
from scanledger.llm.language_id import filter_by_language_score, train_language_model
from scanledger.llm.minhash_dedup import drop_near_duplicates
from scanledger.llm.mixing import tempered_mix
from scanledger.llm.queries import SHARDS, is_held_out
from scanledger.llm.rows import prefix_columns, restore_columns
from scanledger.llm.sharding import assign_shards
from scanledger.storage.workspace import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labeled documents and keep documents written mostly in one known language.

    Null and empty texts and texts without letters are dropped. If no text is labeled, all rows are dropped. Unlabeled
    rows are scored on their text like any other row, and duplicate rows are all kept or all dropped.
    """
    return filter_by_language_score(
        docs, train_language_model(docs.filter(~is_held_out()))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Clusters are connected components of documents that share at least 80% of their five-word shingles. Texts without
    words are not clustered and are kept. Duplicate rows are reduced to one, and null ids rank last.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the whole item if it is shorter.

    Null and empty texts are kept, and duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, weighting each by the square root of its size, and return rows in interleaved order.

    Null is treated as a separate source, very small sources share a weight, and duplicate rows are counted separately.
    """
    mix_df = tempered_mix(prefix_columns(docs, doc_id="doc_id", source="source"))
    return restore_columns(mix_df.filter("in_mix").orderBy("slot", "position"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``size``, ``shard`` and ``slot`` within the shard, overwriting any columns with those names.

    Identical texts, including nulls, are assigned to the same shard, and each duplicate row gets its own slot.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
