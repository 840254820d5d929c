"""Bootstrapping over a bipartite graph of lexical patterns and instances, using only DataFrame operations.

Follows Snowball (Agichtein and Gravano 2000): patterns are scored by the confidence of the instances they match, and
instances matched by a high-confidence pattern are accepted in turn, which can raise the scores of other patterns.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neurotab.llm.lookups import materialize_compacted
from neurotab.operators.joins import with_group_aggregates

# Confidence is stored as a fixed-point integer (millionths) so that sums are independent of aggregation order.
MAX_CONFIDENCE = 1_000_000


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrap settings. A pattern needs `min_support` other accepted instances and `min_confidence` to accept one.

    Pattern confidence is the mean confidence of its other instances, smoothed by `doubt` zero-confidence pseudo-counts.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    min_support: int = 3
    doubt: int = 1


def discover_instances(
    occurrences: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return the non-seed instances accepted by bootstrapping from rows of `pattern`, `instance` and `is_seed`.

    Each result includes its `confidence` and source `pattern`. Occurrences are deduplicated per pattern and instance,
    so duplicate documents add no evidence. An instance never counts towards its own confidence.
    """
    edges = occurrences.groupBy("pattern", "instance").agg(
        F.bool_or("is_seed").alias("seen_as_seed")
    )
    edges = with_group_aggregates(
        edges, ["instance"], "pattern", {"is_seed": F.bool_or("seen_as_seed")}
    )
    edges = materialize_compacted(edges.drop("seen_as_seed"), "pattern-graph")
    # Prune patterns that cannot discover anything: those with too few instances or only seeds.
    pattern_aggs = {"n_instances": F.count("*"), "only_seeds": F.bool_and("is_seed")}
    pattern_filter = f"n_instances > {settings.min_support} AND NOT only_seeds"
    edges = with_group_aggregates(
        edges, ["pattern"], "instance", pattern_aggs, having=pattern_filter
    ).drop("only_seeds")
    initial_state = {
        "trust": F.expr(f"if(is_seed, {MAX_CONFIDENCE}L, 0)"),
        "source": F.col("pattern"),
    }
    edges = materialize_compacted(edges.withColumns(initial_state), "pattern-graph")

    # Trust never decreases, so an unchanged total means the scores have converged.
    total_trust = None
    for _ in range(settings.iterations):
        if total_trust == (total_trust := edges.agg(F.sum("trust")).first()[0]):
            break
        edges = materialize_compacted(
            _run_scoring_iteration(edges, settings), "pattern-graph"
        )
    discovered = edges.filter("trust > 0 AND NOT is_seed AND pattern = source")
    return discovered.select(
        "instance", (F.col("trust") / MAX_CONFIDENCE).alias("confidence"), "pattern"
    )


def _run_scoring_iteration(edges: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """Score patterns by their instances, and then instances by their best pattern."""
    pattern_aggs = {"total": F.sum("trust"), "support": F.count_if(F.col("trust") > 0)}
    confidence = F.expr(
        f"(total - trust) DIV greatest(n_instances - 1 + {settings.doubt}, 1)"
    )
    has_support = F.expr("support - int(trust > 0)") >= settings.min_support
    meets_thresholds = has_support & (
        confidence >= round(settings.min_confidence * MAX_CONFIDENCE)
    )
    edge_score = (
        F.when(F.col("is_seed"), MAX_CONFIDENCE)
        .when(meets_thresholds, confidence)
        .otherwise(0)
    )
    scored_edges = with_group_aggregates(
        edges, ["pattern"], "instance", pattern_aggs
    ).select("pattern", "instance", "is_seed", "n_instances", edge_score.alias("offer"))
    instance_aggs = {
        "trust": F.max("offer"),
        "source": F.max_by("pattern", F.struct("offer", "pattern")),
    }
    return with_group_aggregates(
        scored_edges, ["instance"], "pattern", instance_aggs
    ).drop("offer")
