"""Graph traversals over paths of arbitrary length."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import broadcast_if_small, lookup_join
from daybook.sources.scratch import (
    lasting_tables,
    materialize,
    materialize_with_metrics,
    temporary_tables,
)

# Most traversals converge within this many iterations and avoid the cost of building shortcuts.
_STEPS_WITHOUT_SHORTCUTS = 8
# Cap path doubling, which could run forever on a cycle. The traversal still runs to convergence.
_DOUBLINGS = 30


def propagate_minimum(
    start: DataFrame,
    key: Sequence[str],
    value_col: str,
    expand: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the minimum value per key, propagating values from `start` until convergence.

    `expand` maps keys and their values to candidate values for their neighbours. Each iteration
    expands only the keys whose value just decreased, and the loop ends when there are none.
    """

    def relax(state: DataFrame, candidates: DataFrame) -> tuple[DataFrame, int]:
        combined = state.withColumn("held", F.col(value_col)).unionByName(
            candidates, allowMissingColumns=True
        )
        new_state = combined.groupBy(*key).agg(
            F.min(value_col).alias(value_col),
            (~F.min(value_col).eqNullSafe(F.min("held"))).alias("fallen"),
        )
        new_state, metrics = materialize_with_metrics(
            new_state, fallen=F.count_if("fallen")
        )
        return new_state, metrics["fallen"]

    with temporary_tables():
        state, updated_count = relax(start.limit(0), start)
        while updated_count:
            frontier = broadcast_if_small(
                state.filter("fallen").drop("fallen"), updated_count
            )
            state, updated_count = relax(
                state, expand(frontier).select(*key, value_col)
            )
        with lasting_tables():
            return materialize(state.drop("fallen"))


@temporary_tables()
def earliest_arrivals(edges: DataFrame, start: DataFrame) -> DataFrame:
    """Return the earliest arrival time (`reached`) for each `node` reachable from `start`.

    `start` has the same two columns. An edge (`source`, `target`, `time`) can be traversed only if
    its source is reached at or before `time`.
    """
    hops = _iter_hops_with_shortcuts(edges)

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        traversed = next(hops).join(
            frontier, F.expr("source = node AND departs >= reached")
        )
        return traversed.selectExpr("target AS node", "arrives AS reached")

    return propagate_minimum(start, ["node"], "reached", expand_frontier)


def _iter_hops_with_shortcuts(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield the hops for each iteration: the original edges, plus shortcuts in later iterations.

    Shortcuts follow each node's earliest edge and double in length every iteration (path doubling),
    so a linear chain is traversed in a logarithmic number of iterations. Each shortcut represents a
    real path, so results are unaffected.
    """
    hops = edges.selectExpr("source", "time AS departs", "time AS arrives", "target")
    yield from repeat(hops, _STEPS_WITHOUT_SHORTCUTS)
    earliest_hop = F.min(F.struct("departs", "arrives", "target")).alias("first")
    shortcuts = hops.groupBy("source").agg(earliest_hop).select("source", "first.*")
    for _ in range(_DOUBLINGS):
        next_hops = shortcuts.toDF("target", "goes_on", "ends", "end")
        doubled = lookup_join(shortcuts, next_hops, ["target"], "inner").filter(
            "goes_on >= arrives"
        )
        shortcuts, metrics = materialize_with_metrics(
            doubled.select("source", "departs", "ends", "end").toDF(*hops.columns),
            n=F.count("*"),
        )
        if not metrics["n"]:
            break
        hops = hops.unionByName(shortcuts)
        yield hops
    yield from repeat(hops)
