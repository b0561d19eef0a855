"""Connected components."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import lookup_join
from daybook.sources.scratch import (
    lasting_tables,
    materialize,
    materialize_with_metrics,
    temporary_tables,
)

# Iterations per hash seed. Reusing the ordering lets a hub that has taken its minimum neighbour's
# label absorb its remaining neighbours.
_STEPS_PER_ORDER = 4


@temporary_tables()
def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the minimum node ID) and the component's `size`.

    `edges` has `source` and `target` columns. Uses randomized contraction: each node is labelled
    with the lowest-hashing node among itself and its neighbours, and nodes with the same label are
    merged. Each iteration shrinks the graph by a constant factor, so the iteration count is
    logarithmic in the graph size, even for a single long chain (Boegeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    label_maps: list[DataFrame] = []
    current_edges = materialize(_to_undirected(edges))
    for iteration in count():
        label_map = materialize(
            _assign_labels(current_edges, seed=iteration // _STEPS_PER_ORDER)
        )
        label_maps.append(label_map)
        contracted = _relabel_nodes(
            _relabel_nodes(current_edges, "source", label_map), "target", label_map
        )
        remaining_edges = contracted.filter(F.col("source") != F.col("target"))
        current_edges, metrics = materialize_with_metrics(
            _to_undirected(remaining_edges), links=F.count("*")
        )
        if not metrics["links"]:
            break
    labels = label_maps.pop()
    while label_maps:
        labels = _relabel_nodes(label_maps.pop(), "label", labels)
    with lasting_tables():
        labels = materialize(labels)
    aggregates = F.min("node").alias("component"), F.count("*").alias("size")
    return lookup_join(
        labels, labels.groupBy("label").agg(*aggregates), ["label"]
    ).drop("label")


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = (
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    )
    return edges.selectExpr(*endpoints).distinct()


def _assign_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `label` by following its minimum-hash neighbour (or itself) twice."""
    source, target = F.col("source"), F.col("target")
    source_if_min = F.when(
        F.xxhash64(source, F.lit(seed)) < F.xxhash64(target, F.lit(seed)), source
    )
    candidates = edges.select(
        F.explode(F.array(source, target)).alias("node"),
        source_if_min.otherwise(target).alias("label"),
    )
    min_label = F.min_by("label", F.xxhash64("label", F.lit(seed))).alias("label")
    label_map = candidates.groupBy("node").agg(min_label)
    return _relabel_nodes(label_map, "label", label_map)


def _relabel_nodes(df: DataFrame, col_name: str, label_map: DataFrame) -> DataFrame:
    """Replace node IDs in `col_name` with their labels, leaving unmapped nodes unchanged."""
    joined = lookup_join(
        df, label_map.selectExpr(f"node AS {col_name}", "label AS moved"), [col_name]
    )
    return joined.withColumn(col_name, F.coalesce("moved", col_name)).drop("moved")
