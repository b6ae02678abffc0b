"""Rule-based URL filtering, with a fallback to link-graph host scores when no rule matches.

Trust propagates along links, as in TrustRank (Gyöngyi, Garcia-Molina and Pedersen, 2004): good hosts rarely link to bad
ones. Distrust propagates backwards, as in Anti-TrustRank (Krishnan and Raj, 2006): linking to a bad host is suspicious.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    stack,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from scanledger.functions.columns import ColumnOrName
from scanledger.llm.rows import prefix_columns, restore_columns
from scanledger.operators.joins import lookup_join, size_aware_lookup_join
from scanledger.settings import HOT_KEY_ROWS
from scanledger.storage.workspace import materialize

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
)
_SIGNALS = ("trust", "distrust")
# Number of power iteration steps chained between materializations to shared storage.
_STEPS_PER_PASS = 5


@dataclass(frozen=True)
class UrlRule:
    """A rule that applies ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """Host and path together, such as ``example.net/en/``."""
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    links: DataFrame | None = None,
    max_net_distrust: float = 0.1,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``rule`` and ``verdict``, and its host's ``trust`` and ``distrust``.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked when its host's
    distrust exceeds its trust by more than ``max_net_distrust``. Each host's scores are seeded with the fractions of
    its pages that rules allow and block, then propagated over ``links`` (default ``extract_hyperlinks(pages)``).

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed. There is no limit on URL or page
    length, and null HTML has no links. Duplicate rows are each counted and get the same result. Other columns pass
    through unless an output column has the same name. Empty input produces empty output.
    """
    path = regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, 2)
    pages_with_rule = prefix_columns(
        pages, host=extract_host("url"), path=path
    ).withColumn("rule", _longest_matching_rule(rules))
    trust, distrust = (
        count_if(col("rule.verdict") == verdict) / count("*")
        for verdict in (ALLOW, BLOCK)
    )
    seeds = pages_with_rule.groupBy("host").agg(
        trust.alias("trust"), distrust.alias("distrust")
    )
    scores = propagate_trust(
        extract_hyperlinks(pages) if links is None else links, seeds
    )

    scored = size_aware_lookup_join(
        pages_with_rule, materialize(scores), "host", "left"
    ).fillna(0.0, list(_SIGNALS))
    link_verdict = when(
        col("distrust") - col("trust") > max_net_distrust, BLOCK
    ).otherwise(ALLOW)
    return restore_columns(
        scored,
        "host",
        "path",
        *_SIGNALS,
        rule="rule.name",
        verdict=coalesce("rule.verdict", link_verdict),
    )


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host after the first ``://``, up to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_hyperlinks(pages: DataFrame) -> DataFrame:
    """Return one (``source``, ``target``) row per page and distinct host linked by an anchor in its ``html``."""
    targets = transform(
        regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1), _ascii_lower
    )
    return pages.select(
        extract_host("url").alias("source"),
        explode(array_distinct(targets)).alias("target"),
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from ``seeds``, which has the same columns.

    Trust is personalised PageRank over ``links`` (``source``, ``target``); distrust uses the reversed links. Each
    signal sums to its total seed weight, so the seeds are returned unchanged if there are no links. Duplicate links
    add weight. Self-links and links with a null or empty host are ignored. Iteration stops when a pass changes the
    ranks by at most ``tolerance`` relative to their sum.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance positive"
        )
    source, target = col("source"), col("target")
    link_counts = (
        links.filter((source != target) & (source != "") & (target != ""))
        .groupBy("source", "target")
        .count()
    )
    directions = stack(
        lit(2), lit("trust"), source, target, lit("distrust"), target, source
    )
    edges = materialize(
        link_counts.select(
            directions.alias("signal", "host", "target"), col("count").alias("weight")
        )
    )
    seed_weights = (
        seeds.unpivot("host", list(_SIGNALS), "signal", "seed")
        .dropna()
        .filter(col("seed") > 0)
    )
    ranks = _personalised_pagerank(edges, seed_weights, damping, tolerance)
    return ranks.groupBy("host").agg(
        *[_sum_for_signal(col("rank"), signal).alias(signal) for signal in _SIGNALS]
    )


def _personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run power iteration for both signals at once. Rank lost to damping or dangling nodes restarts at the seeds."""
    node_key = ["signal", "host"]
    # Salt the edges of high-degree hosts to avoid skew, and replicate each host's rank to all of its salt values.
    num_salts = ceil(count("*") / max(HOT_KEY_ROWS.of(edges.sparkSession), 1)).alias(
        "parts"
    )
    source_stats = edges.groupBy(*node_key).agg(
        F.sum("weight").alias("outgoing"), num_salts
    )
    transition_prob = damping * col("weight") / col("outgoing")
    salt = pmod(xxhash64("target"), "parts") + 1
    transitions = lookup_join(edges, source_stats, *node_key).select(
        *node_key, "target", salt.alias("part"), transition_prob.alias("share")
    )
    transitions = materialize(transitions)

    def sum_by_node(left: DataFrame, right: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in ("seed", "parts", "previous", "rank")
        ]
        return (
            left.unionByName(right, allowMissingColumns=True)
            .groupBy(*node_key)
            .agg(*sums)
        )

    rank = coalesce("rank", lit(0.0))
    seed = col("seed")
    ranks = sum_by_node(
        seeds.withColumns({"rank": seed, "previous": lit(0.0)}), source_stats
    )
    while True:
        ranks = materialize(ranks)
        totals = _totals_by_signal(
            ranks,
            rank=rank,
            seed=seed,
            restarting=when(col("parts") > 0, (1 - damping) * rank).otherwise(rank),
            change=F.abs(rank - coalesce("previous", lit(0.0))),
        )
        if all(
            total["change"] <= tolerance * total["rank"] for total in totals.values()
        ):
            return ranks.filter(rank > 0).select(
                *node_key, (rank * _ratio(totals, "seed", "rank")).alias("rank")
            )
        restarts = ranks.withColumns(
            {"previous": rank, "rank": seed * _ratio(totals, "restarting", "seed")}
        )
        for _ in range(_STEPS_PER_PASS):
            salted_ranks = ranks.filter(rank > 0).withColumn(
                "part", explode(sequence(lit(1), "parts"))
            )
            contributions = transitions.join(salted_ranks, [*node_key, "part"]).select(
                "signal", "target", rank * col("share")
            )
            ranks = sum_by_node(restarts, contributions.toDF(*node_key, "rank"))


def _sum_for_signal(value: Column, signal: str) -> Column:
    return coalesce(F.sum(when(col("signal") == signal, value)), lit(0.0))


def _totals_by_signal(rows: DataFrame, **values: Column) -> dict[str, dict[str, float]]:
    sums = [
        struct(
            *[
                _sum_for_signal(value, signal).alias(name)
                for name, value in values.items()
            ]
        )
        for signal in _SIGNALS
    ]
    return rows.agg(*sums).toDF(*_SIGNALS).first().asDict(recursive=True)


def _ratio(
    totals: dict[str, dict[str, float]], numerator: str, denominator: str
) -> Column:
    """Return the ratio of two totals for each row's signal, or 0 if the signal has no seeds."""
    trust_ratio, distrust_ratio = (
        total[denominator] and total[numerator] / total[denominator]
        for total in totals.values()
    )
    return when(col("signal") == "trust", trust_ratio).otherwise(distrust_ratio)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching a row's ``host`` and ``path``, or null."""
    host = concat(lit("."), "host")
    path = col("path")
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    ):
        is_match = host.endswith(_ascii_lower(lit(f".{rule.host}"))) & path.startswith(
            rule.path
        )
        cases.append(
            when(
                is_match,
                struct(
                    lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
                ),
            )
        )
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))
