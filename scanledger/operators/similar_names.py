"""Fuzzy matching of names within edit distance 1, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    left,
    lit,
    right,
    sequence,
    sha2,
    shiftright,
    substr,
    when,
    xxhash64,
)

from scanledger.operators.joins import lookup_join
from scanledger.settings import SHUFFLE_PARTITIONS
from scanledger.storage.workspace import materialize

_MAX_PLAIN_PATTERN_LENGTH = 64


def link_similar_names(
    records: DataFrame, key: str, block: str, name: str
) -> DataFrame:
    """Return edges (``key`` pairs) connecting records in the same ``block`` whose names are within edit distance 1.

    Each set of mutually similar records is linked only to its smallest key. This gives the same connected
    components as linking every pair, but the edge count stays linear when thousands share a block or a name.
    """
    df = records.select(key, block, name).toDF("id", "block", "name")
    name_counts = materialize(
        df.groupBy("block", "name").agg(
            F.min("id").alias("first_id"), count("*").alias("records")
        )
    )
    exact_matches = lookup_join(
        df, name_counts.filter(col("records") > 1), "block", "name"
    ).select("id", "first_id")
    distinct_names = name_counts.select(col("first_id").alias("id"), "block", "name")
    return exact_matches.union(
        _link_names_within_one_edit(_filter_candidate_names(distinct_names))
    )


def _filter_candidate_names(names: DataFrame) -> DataFrame:
    """Prune names that cannot match: two names one edit apart must share one half of the shorter name."""
    name = col("name")
    length = F.length("name")
    shorter_length = col("shorter")
    prefix_length = shiftright(shorter_length, 1)
    half_hashes = array(
        xxhash64("block", shorter_length, left(name, prefix_length), lit("head")),
        xxhash64(
            "block",
            shorter_length,
            right(name, shorter_length - prefix_length),
            lit("tail"),
        ),
    )
    keyed = names.withColumn("shorter", explode(array(length - 1, length))).withColumn(
        "half", explode(half_hashes)
    )
    shared_hashes = keyed.groupBy("half").count().filter(col("count") > 1)
    candidates = lookup_join(keyed, shared_hashes, "half", how="left_semi").select(
        *names.columns
    )
    # Repartition explicitly: each candidate explodes into dozens of patterns, so input size understates the work.
    return candidates.repartition(
        SHUFFLE_PARTITIONS.of(names.sparkSession), "id"
    ).distinct()


def _link_names_within_one_edit(names: DataFrame) -> DataFrame:
    """Link distinct names that match the same pattern: a prefix, at most one wildcard character, and a suffix.

    Two names are one edit apart if and only if they share such a pattern. The number of names per pattern is at
    most the alphabet size plus one, so the window partitions stay small regardless of block size.
    """
    name = col("name")
    prefix_length = col("cut")
    wildcard_length = col("free")
    remainder = col("rest")
    patterns = (
        names.withColumn("free", explode(lit([0, 1])))
        .withColumn("cut", explode(sequence(lit(0), F.length(name) - wildcard_length)))
        .withColumn(
            "rest",
            concat(
                left(name, prefix_length),
                substr(name, prefix_length + wildcard_length + 1),
            ),
        )
        .withColumn(
            "rest",
            when(F.length(remainder) < _MAX_PLAIN_PATTERN_LENGTH, remainder).otherwise(
                sha2(remainder, 256)
            ),
        )
    )
    first_id = F.min("id").over(Window.partitionBy("block", "cut", "rest"))
    return patterns.select("id", first_id.alias("first_id")).filter(
        col("id") != col("first_id")
    )
