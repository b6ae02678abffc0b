"""PageRank and community detection on a weighted edge list (``source``, ``target``, ``weight``) with bigint ids.

Both run iterative passes of joins and aggregations, and checkpoint to the shared directory after each pass.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from scanledger.operators.joins import lookup_join
from scanledger.operators.linking import resolve_pointers
from scanledger.operators.skew import HotKeys, find_hot_keys
from scanledger.settings import HOT_KEY_ROWS
from scanledger.storage.workspace import materialize

# Number of PageRank iterations between checkpoints.
_STEPS_PER_PASS = 6


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the weighted PageRank (``rank``, summing to 1) of every ``node``.

    Each iteration joins ranks to edges and sums the contributions per node. Teleport mass and the rank of dangling
    nodes are redistributed uniformly. Iteration stops when the total rank change over a pass is within
    ``tolerance``. The edges of a hot source are salted, and its rank is replicated for each salt.
    """
    num_salts = ceil(count("*") / max(HOT_KEY_ROWS.of(edges.sparkSession), 1)).alias(
        "parts"
    )
    source_stats = edges.groupBy("source").agg(
        F.sum("weight").alias("outgoing"), num_salts
    )
    damped_weight = damping * col("weight") / col("outgoing")
    salt = pmod(xxhash64("target"), "parts") + 1
    transitions = lookup_join(edges, source_stats, "source").select(
        "source", salt, "target", damped_weight
    )
    transitions = materialize(transitions.toDF("node", "part", "target", "share"))

    rank = col("rank")
    nodes = edges.select(explode(array("source", "target")).alias("source")).distinct()
    ranks = nodes.join(source_stats, "source", "left").select(
        "source", "parts", lit(0.0), lit(1.0)
    )
    while True:
        ranks = materialize(ranks.toDF("node", "parts", "previous", "rank"))
        teleport_mass = when(col("parts") > 0, (1 - damping) * rank).otherwise(rank)
        total, base_rank, delta = ranks.agg(
            F.sum(rank), avg(teleport_mass), F.sum(F.abs(rank - col("previous")))
        ).first()
        if total is None or delta <= tolerance * total:
            return ranks.select("node", (rank / lit(total)).alias("rank"))
        base_ranks = ranks.withColumns({"previous": rank, "rank": lit(base_rank)})
        for _ in range(_STEPS_PER_PASS):
            salted_ranks = ranks.withColumn("part", explode(sequence(lit(1), "parts")))
            contributions = (
                transitions.join(salted_ranks, ["node", "part"])
                .select("target", rank * col("share"))
                .toDF("node", "rank")
            )
            per_node = base_ranks.unionByName(
                contributions, allowMissingColumns=True
            ).groupBy("node")
            ranks = per_node.agg(
                *[
                    F.sum(column).alias(column)
                    for column in ("parts", "previous", "rank")
                ]
            )


def detect_communities(edges: DataFrame) -> DataFrame:
    """Group nodes into connected communities of high modularity. The ``community`` id is its smallest ``node``.

    Edges are treated as undirected. In each pass, every group merges with the neighbour that gives the largest
    modularity gain, until no gain is positive. This is Newman's greedy agglomeration (2004) with parallel merges, so
    the number of groups still merging at least halves in every pass. Ties are broken by id for deterministic results.
    """
    symmetric_edges = edges.select("source", "target", "weight").union(
        edges.select("target", "source", "weight")
    )
    graph = materialize(_sum_edge_weights(symmetric_edges))
    members = graph.select(
        col("source").alias("node"), col("source").alias("group")
    ).distinct()
    while True:
        # The graph is symmetric, so source and target have the same hot keys.
        hot_keys = find_hot_keys(graph, ["source"])
        if (
            merge_targets := materialize(_find_best_merge_targets(graph, hot_keys))
        ).isEmpty():
            break
        id_mapping = resolve_pointers(merge_targets)
        members = materialize(_remap_ids(members, "group", id_mapping))
        source_remapped = _remap_ids(graph, "source", id_mapping, hot_keys)
        graph = materialize(
            _sum_edge_weights(
                _remap_ids(
                    source_remapped,
                    "target",
                    id_mapping,
                    replace(hot_keys, columns=["target"]),
                )
            )
        )

    community_ids = members.groupBy("group").agg(F.min("node").alias("community"))
    return lookup_join(members, community_ids, "group").select("node", "community")


def _find_best_merge_targets(graph: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """For each node (``id``) of a symmetric graph, find the ``target`` with the largest modularity gain, if positive."""
    degrees = materialize(
        graph.groupBy("source").agg(F.sum("weight").cast("double").alias("degree"))
    )
    expected_weight = (
        col("degree") * col("target_degree") / degrees.agg(F.sum("degree")).scalar()
    )
    with_degree = lookup_join(
        graph.filter(col("source") != col("target")), degrees, "source", hot=hot_keys
    )
    target_degrees = degrees.toDF("target", "target_degree")
    return (
        lookup_join(
            with_degree,
            target_degrees,
            "target",
            hot=replace(hot_keys, columns=["target"]),
        )
        .withColumn("gain", col("weight") - expected_weight)
        .filter(col("gain") > 0)
        .groupBy(col("source").alias("id"))
        .agg(max_by("target", struct("gain", "target")).alias("target"))
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _remap_ids(
    df: DataFrame, column: str, id_mapping: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    joined = lookup_join(
        df, id_mapping.toDF(column, "new_id"), column, how="left", hot=hot_keys
    )
    return joined.withColumn(column, coalesce("new_id", column)).select(*df.columns)
