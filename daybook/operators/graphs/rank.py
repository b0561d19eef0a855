"""Weighted PageRank."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.sources.scratch import (
    lasting_tables,
    materialize,
    materialize_with_metrics,
    temporary_tables,
)

# Number of iterations that share one query plan, and therefore one shuffle of the edges.
_ITERATIONS_PER_PLAN = 5
# Nodes with a higher out-degree are sharded so their edges are processed by multiple tasks.
_EDGES_PER_SHARD = 500


@temporary_tables()
def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the weighted PageRank `score` per `node` from edges (`source`, `target`, `weight`).

    Dangling nodes (no outgoing edges) all distribute their scores uniformly, so until the last
    iteration they are lumped into a single null node that links to every node (Ipsen and Selee,
    "PageRank computation, with special attention to dangling nodes", 2007). This avoids waiting on
    a global aggregation in each iteration.
    """
    lumped_edges = materialize(_build_lumped_edges(materialize(edges)))
    is_lumped_source = F.isnull("source")
    damped_score = damping * F.zeroifnull("score") + F.when(
        is_lumped_source, 1 - damping
    ).otherwise(0)
    join_condition = F.expr("source <=> node AND source_piece = piece")

    def sum_contributions(contributions: DataFrame) -> DataFrame:
        by_target = contributions.groupBy(F.col("lumped").alias("node"), "pieces")
        return by_target.agg(F.sum("flow").alias("score"))

    def compute_contributions(scores: DataFrame) -> DataFrame:
        sharded_scores = scores.selectExpr(
            "node", "score", "explode(sequence(0, pieces - 1)) AS piece"
        )
        # Scores are narrow and evenly distributed; a hash join avoids re-sorting the edges.
        joined = lumped_edges.join(
            sharded_scores.hint("shuffle_hash"), join_condition, "left"
        )
        return joined.withColumn("flow", F.col("share") * damped_score)

    contributions = lumped_edges.filter(is_lumped_source).withColumn(
        "flow", F.col("share")
    )
    for iteration in range(iterations):
        scores = sum_contributions(contributions)
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
        contributions = compute_contributions(scores)
    with lasting_tables():
        return materialize(
            contributions.groupBy(F.col("target").alias("node")).agg(
                F.sum("flow").alias("score")
            )
        )


def _build_lumped_edges(edges: DataFrame) -> DataFrame:
    """Return edges with their normalized weight (`share`) and source shard (`source_piece`).

    Edges from the lumped node to every node are included. `lumped` is the edge's target, or null if
    the target is dangling, and `pieces` is the shard count of the `lumped` node.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    num_shards = F.ceil(F.count("weight") / _EDGES_PER_SHARD).alias("pieces")
    nodes, metrics = materialize_with_metrics(
        endpoints.groupBy("node").agg(F.sum("weight").alias("out"), num_shards),
        nodes=F.count("*"),
    )
    num_lumped_shards = ceil(metrics["nodes"] / _EDGES_PER_SHARD)
    targets = nodes.selectExpr(
        "node AS target",
        "if(pieces > 0, node, NULL) AS lumped",
        f"if(pieces > 0, pieces, {num_lumped_shards}) AS pieces",
    )
    normalized_edges = edges.join(
        nodes.withColumnRenamed("node", "source"), "source"
    ).selectExpr(
        "source",
        "target",
        "weight / out AS share",
        "pmod(hash(target), pieces) AS source_piece",
    )
    teleport_edges = targets.selectExpr(
        "*",
        f"try_divide(1, {metrics['nodes']}) AS share",
        f"pmod(hash(target), {num_lumped_shards}) AS source_piece",
    )
    return normalized_edges.join(targets, "target").unionByName(
        teleport_edges, allowMissingColumns=True
    )
