"""Connected components and pointer jumping over id chains of any length.

Both need a number of passes logarithmic in the longest chain. They checkpoint to the shared directory after each
pass, so losing an executor costs at most one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from scanledger.operators.joins import lookup_join
from scanledger.operators.skew import HotKeys
from scanledger.settings import SHUFFLE_PARTITIONS
from scanledger.storage.workspace import materialize

_MIN_HOT_DEGREE = 100
# Leaf pruning costs about one pass, so it is not worthwhile for fewer leaves than this.
_MIN_LEAVES = 1000


@dataclass(frozen=True)
class _GraphStats:
    """A graph's edge count, leaf count and hot keys. A leaf is a node whose only edge leads to a smaller id."""

    links: int
    leaves: int
    hot_low: HotKeys
    hot_high: HotKeys


def connected_components(links: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``id`` linked to another and the smallest id in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). They never increase the edge count and need only each node's smallest neighbour, not an adjacency
    list. Leaves are pruned from later passes, so a few long chains do not cause other components to be reprocessed.
    """
    endpoints = links.select(
        greatest(*links.columns).alias("high"), least(*links.columns).alias("low")
    )
    edges = _contract_to_stars(
        materialize(endpoints.filter(col("high") != col("low")).distinct())
    )
    roots = edges.select("low").distinct().select(col("low").alias("high"), "low")
    return edges.unionByName(roots).toDF("id", "component")


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Relink materialized ``edges`` until each node points only to the smallest id in its component."""
    while stats := _graph_stats_if_unconverged(edges):
        if stats.leaves > max(stats.links / 2, _MIN_LEAVES):
            return _contract_with_leaf_pruning(edges, stats)
        edges = materialize(
            _small_star(_large_star(edges, stats.hot_low), stats.hot_high)
        )
    return edges


def _contract_with_leaf_pruning(edges: DataFrame, stats: _GraphStats) -> DataFrame:
    """Contract the graph without its leaves, then attach each leaf to its neighbour's component.

    This is safe because a leaf connects no other nodes and is never the smallest id in its component.
    """
    inner_nodes = (
        _degrees(edges).filter("inner").select(col("node").alias("high"), "inner")
    )
    flagged_edges = materialize(
        lookup_join(edges, inner_nodes, "high", how="left", hot=stats.hot_high)
    )
    stars = _contract_to_stars(flagged_edges.filter("inner").select("high", "low"))
    leaves = flagged_edges.filter(col("inner").isNull())
    resolved_leaves = lookup_join(
        leaves, stars.toDF("low", "centre"), "low", how="left", hot=stats.hot_low
    )
    return materialize(
        stars.union(resolved_leaves.select("high", coalesce("centre", "low")))
    )


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )
    relinked = lookup_join(
        edges,
        min_neighbours.withColumnRenamed("node", "low"),
        "low",
        how="left",
        hot=hot_keys,
    )
    return relinked.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    relinked = lookup_join(edges, min_neighbours, "high", hot=hot_keys)
    return relinked.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _degrees(edges: DataFrame) -> DataFrame:
    """Count how often each ``node`` is a ``low`` and a ``high`` endpoint. ``inner`` flags non-leaf high endpoints."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.sum(1 - col("is_high")).alias("low"), F.sum("is_high").alias("high")
    )
    return degrees.withColumn(
        "inner", (col("high") > 0) & (col("high") + col("low") > 1)
    )


def _graph_stats_if_unconverged(edges: DataFrame) -> _GraphStats | None:
    """Return graph statistics, or ``None`` if the graph has converged (every high endpoint is a leaf)."""
    num_edges = edges.count()
    # The collected lists are bounded: fewer nodes than there are partitions can exceed the average partition size.
    degree_threshold = max(
        num_edges / SHUFFLE_PARTITIONS.of(edges.sparkSession), _MIN_HOT_DEGREE
    )
    hot_key_aggs = [
        collect_list(
            when(col(endpoint) > degree_threshold, struct(xxhash64("node"), endpoint))
        )
        for endpoint in ("low", "high")
    ]
    num_leaves, hot_low, hot_high = (
        _degrees(edges)
        .agg(count_if((col("high") > 0) & ~col("inner")), *hot_key_aggs)
        .first()
    )
    if num_leaves == num_edges:
        return None
    return _GraphStats(
        num_edges,
        num_leaves,
        HotKeys(["low"], dict(hot_low)),
        HotKeys(["high"], dict(hot_high)),
    )


def resolve_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve each ``id`` to the final ``target`` of its pointer chain, given one (``id``, ``target``) row per id.

    A path that enters a cycle resolves to the cycle's smallest id. Each jump doubles the path length a row covers.
    """
    paths = materialize(
        pointers.select(
            "id", "target", col("target").alias("smallest"), lit(False).alias("ended")
        )
    )
    while True:
        paths = materialize(_jump_pointers(paths))
        if paths.filter(~col("ended")).isEmpty():
            return paths.select("id", "target")


def _jump_pointers(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with its target's path. ``smallest`` tracks the minimum id visited."""
    next_paths = paths.toDF("target", "next_target", "next_smallest", "next_ended")
    is_resolved = col("ended") | col("next_target").isNull()
    # If both segments have the same minimum, that id was visited twice and is the smallest id of a cycle.
    closes_cycle = col("smallest") == col("next_smallest")
    target = (
        when(is_resolved, col("target"))
        .when(closes_cycle, col("smallest"))
        .otherwise(col("next_target"))
    )
    return lookup_join(paths, next_paths, "target", how="left").select(
        "id",
        target.alias("target"),
        least("smallest", "next_smallest").alias("smallest"),
        (is_resolved | closes_cycle | col("next_ended")).alias("ended"),
    )
