"""Analyze the handoff graph. A handoff is a change of attending physician between a patient's consecutive orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode

from scanledger.operators.graphs import detect_communities, pagerank
from scanledger.operators.ordered import with_lag
from scanledger.operators.registries import with_physician_name
from scanledger.sources import PHYSICIANS, read_table, read_timed_orders
from scanledger.storage.workspace import materialize


def build_handoff_edges(orders: DataFrame) -> DataFrame:
    """Build ``source`` to ``target`` physician edges from timestamped orders, with the handoff count as ``weight``."""
    lagged = with_lag(
        orders.select(
            "patient_id",
            "order_datetime",
            "order_id",
            col("attending_physician_id").alias("target"),
        ),
        by=["patient_id"],
        order=["order_datetime", "order_id"],
        columns={"source": "target"},
        drop_copies=True,
    )
    return (
        lagged.filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def physician_handoff_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each physician's centrality in the handoff graph using weighted PageRank."""
    edges = materialize(build_handoff_edges(read_timed_orders(spark, data_dir)))
    centrality = pagerank(edges).toDF("attending_physician_id", "centrality")
    return (
        _count_handoffs(edges)
        .join(centrality, "attending_physician_id")
        .transform(with_physician_name, read_table(spark, data_dir, PHYSICIANS))
        .select(
            "attending_physician_id",
            "physician_name",
            "handoffs_in",
            "handoffs_out",
            "centrality",
        )
    )


def physician_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of physicians who mostly hand off to each other, labeled by their smallest physician ID."""
    edges = materialize(build_handoff_edges(read_timed_orders(spark, data_dir)))
    communities = detect_communities(edges).toDF(
        "attending_physician_id", "community_id"
    )
    handoffs = (col("handoffs_in") + col("handoffs_out")).alias("handoffs")
    return (
        _count_handoffs(edges)
        .select("attending_physician_id", handoffs)
        .join(communities, "attending_physician_id")
    )


def _count_handoffs(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        posexplode(array("source", "target")).alias(
            "receives", "attending_physician_id"
        ),
        "weight",
    )
    in_weight = col("weight") * col("receives")
    return endpoints.groupBy("attending_physician_id").agg(
        F.sum(in_weight).alias("handoffs_in"),
        F.sum(col("weight") - in_weight).alias("handoffs_out"),
    )
