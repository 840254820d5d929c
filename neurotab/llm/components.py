"""Connected components, computed by alternating per-partition union-find with a pointer-jumping join.

These are the small-star and large-star steps of Kiveris et al. 2014 ("Connected Components in MapReduce and Beyond").
Union-find performs the small-star step and any further merges that a partition's edges allow. No component needs to
fit in memory.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neurotab.llm.lookups import materialize_compacted
from neurotab.operators.joins import with_group_aggregates

MAX_UNION_FIND_NODES = 500_000


def connected_components(
    edges_df: DataFrame, max_nodes: int = MAX_UNION_FIND_NODES
) -> DataFrame:
    """Given integer edges (`id`, `component`), map each non-root `id` to its component's root, the smallest id.

    Each task runs union-find on about `max_nodes` nodes at a time. Every iteration is written to the shared directory.
    """
    edges_df = edges_df.filter("id != component")
    edges_df = edges_df.selectExpr(
        "greatest(id, component) AS id", "least(id, component) AS component"
    )
    while True:
        sorted_df = edges_df.repartition("id").sortWithinPartitions("id")
        merged_df = sorted_df.mapInArrow(
            partial(_union_find_partition, most_nodes=max_nodes),
            "id long, component long",
        )
        edges_df = materialize_compacted(merged_df, "components")
        bidirectional_df = edges_df.selectExpr(
            "stack(2, id, component, component, id) AS (node, neighbour)"
        )
        # The algorithm has converged once every node with a smaller neighbour has no other edge.
        degrees_df = bidirectional_df.groupBy("node").agg(
            F.min("neighbour").alias("lowest"), F.count("*").alias("degree")
        )
        if degrees_df.filter("lowest < node AND degree > 1").isEmpty():
            return edges_df
        edges_df = (
            with_group_aggregates(
                bidirectional_df, ["node"], "neighbour", {"lowest": F.min("neighbour")}
            )
            .filter("neighbour > node")
            .selectExpr("neighbour AS id", "least(node, lowest) AS component")
        )


def _union_find_partition(
    batches: Iterator[pa.RecordBatch], most_nodes: int
) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = grandparent = parents.get(parent, parent)
            node = grandparent
        return node

    def flush_components() -> pa.RecordBatch:
        nodes = list(parents)
        roots = list(map(find, nodes))
        parents.clear()
        return pa.record_batch(
            {
                "id": pa.array(nodes, pa.int64()),
                "component": pa.array(roots, pa.int64()),
            }
        )

    prev_node = None
    for batch in batches:
        for node, neighbour in zip(
            batch["id"].to_numpy().tolist(),
            batch["component"].to_numpy().tolist(),
            strict=True,
        ):
            if len(parents) >= most_nodes and node != prev_node:
                yield flush_components()
            min_root, max_root = sorted((find(node), find(neighbour)))
            if min_root != max_root:
                parents[max_root] = min_root
            prev_node = node
    yield flush_components()
