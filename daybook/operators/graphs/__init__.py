"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration uses min or sum aggregations, which are combined map-side before the shuffle, and
joins whose skewed keys Spark can split. Even a node with a third of all edges is therefore never
processed by a single task. Intermediate results are materialized to shared storage, so losing an
executor only requires recomputing one iteration rather than the whole run.
"""
