"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Candidates come from prefix filtering: under any global token ordering, two similar sets share a
token in their prefixes. Only pairs that pass this filter under several orderings are verified (Rong
et al., "Efficient and scalable processing of string similarity join", 2013).

Grouping avoids enumerating all pairs of duplicates. Identical texts are deduplicated into one set.
Each set is first compared with the hub of each of its prefix tokens: the most typical set with that
token in its prefix. This gathers near duplicates into star clusters, after which only sets in
different stars need to be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import all_of
from daybook.llm.census import compute_ngram_stats
from daybook.llm.corpus import (
    DOC_KEY_COLUMNS,
    nest_columns,
    key_columns,
    materialise_step,
    text_bytes,
    unnest_columns,
)
from daybook.llm.shingles import ShingleConfig, build_ordered_sets
from daybook.operators.graphs.components import connected_components
from daybook.operators.joins import lookup_join, salt_for_grid_join
from daybook.sources.scratch import lasting_tables, temporary_tables

_PAIR_COLUMNS = ("doc_id", "other_id", "similarity")


def similarity_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, orders: int = 3
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` (row count) for each row.

    Words are split on ASCII whitespace, with A-Z lower-cased. Each text is represented by its set
    of `width`-word shingles, or a single shingle if it is shorter. Two documents are linked when
    their Jaccard similarity is at least `percent`; `component_id` is the minimum id in the
    connected component. Shingles are compared by 64-bit hash. `orders` affects only performance.

    Null or blank texts have no shingles and no links. Duplicate rows are linked to each other.
    Rows with a null id are linked as usual; a group with only null ids has a null `component_id`.
    """
    members = _assign_groups(docs, ShingleConfig(width, percent, orders))
    aggs = F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    groups = members.filter("n_shingles > 0").groupBy("group").agg(*aggs)
    return lookup_join(members, groups, ["group"]).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, orders: int = 3
) -> DataFrame:
    """Keep the row with the lowest id in each of the `similarity_groups`, preserving all columns.

    Ties are broken by text hash, then arbitrarily among duplicate rows. Blank texts have no links,
    so one row is kept for each of their ids.
    """
    members = _assign_groups(docs, ShingleConfig(width, percent, orders))
    blank_doc_key = F.when(F.col("n_shingles") == 0, F.col("doc_key"))
    min_keys = members.groupBy("group", blank_doc_key).agg(
        F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first")
    )
    return unnest_columns(
        nest_columns(docs)
        .dropDuplicates(DOC_KEY_COLUMNS)
        .join(min_keys.select("first.*"), list(DOC_KEY_COLUMNS))
    )


@temporary_tables()
def similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 80, orders: int = 3
) -> DataFrame:
    """Return `doc_id`, `other_id` and `similarity` for every similar pair of distinct texts.

    Each text is identified by the lowest id among its exact duplicates, or null if none has an id.
    Pairs grow quadratically with near duplicates, so prefer `similarity_groups` if groups suffice.
    """
    shingling = ShingleConfig(width, percent, orders)
    doc_nodes, sets = _prepare_shingle_sets(docs, shingling)
    edges = _find_all_edges(sets, shingling)
    text_ids = materialise_step(
        doc_nodes.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    )
    for endpoint in ("source", "target"):
        edges = lookup_join(
            edges, text_ids.toDF(endpoint, f"{endpoint}_id"), [endpoint]
        )
    sorted_ids = F.array_sort(F.array("source_id", "target_id"))
    with lasting_tables():
        return materialise_step(
            edges.select(sorted_ids[0], sorted_ids[1], "similarity").toDF(
                *_PAIR_COLUMNS
            )
        )


@temporary_tables()
def link_counts(
    docs: DataFrame, width: int = 5, percent: int = 80, orders: int = 3
) -> DataFrame:
    """Return `doc_id`, `text_id` (the text's id in `similar_pairs`) and `n_links` for each row.

    `n_links` is the number of other rows linked to this one, including exact duplicates, which are
    counted without generating pairs. Null or blank texts have no links.
    """
    shingling = ShingleConfig(width, percent, orders)
    doc_nodes, sets = _prepare_shingle_sets(docs, shingling)
    doc_nodes = materialise_step(doc_nodes.select("doc_id", "node", "n_grams"))
    aggs = F.min("doc_id").alias("text_id"), F.count("*").alias("copies")
    node_stats = materialise_step(doc_nodes.groupBy("node").agg(*aggs))
    both_directions = "stack(2, source, target, target, source) AS (node, other)"
    edges = _find_all_edges(sets, shingling).selectExpr(both_directions)
    neighbours = lookup_join(
        edges, node_stats.selectExpr("node AS other", "copies"), ["other"]
    )
    neighbours = neighbours.groupBy("node").agg(F.sum("copies").alias("partners"))
    with_counts = lookup_join(
        doc_nodes, node_stats.join(neighbours, "node", "left"), ["node"]
    )
    n_links = "if(n_grams > 0, copies - 1 + coalesce(partners, 0), 0) AS n_links"
    with lasting_tables():
        return materialise_step(with_counts.selectExpr("doc_id", "text_id", n_links))


def _prepare_shingle_sets(
    docs: DataFrame, shingling: ShingleConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's id, key, `n_grams` and `node` (distinct text id), and each node's set."""
    texts = docs.select(text_bytes()).distinct()
    texts = materialise_step(texts.withColumn("node", F.monotonically_increasing_id()))
    digest = F.unhex(F.sha2(text_bytes(), 256)).alias("digest")
    stats = compute_ngram_stats(
        texts.select("*", digest), shingling.split, shingling.width
    )
    doc_nodes = lookup_join(
        docs.select("doc_id", *key_columns(), digest), stats.rows, ["digest"]
    )
    return doc_nodes, materialise_step(build_ordered_sets(texts, stats, shingling))


@temporary_tables()
def _assign_groups(docs: DataFrame, shingling: ShingleConfig) -> DataFrame:
    """Return each row's id, key, `n_shingles` and `group` (the minimum node in its component)."""
    doc_nodes, sets = _prepare_shingle_sets(docs, shingling)
    members = lookup_join(
        doc_nodes, connected_components(_find_spanning_edges(sets, shingling)), ["node"]
    )
    output_exprs = "n_grams AS n_shingles", "coalesce(component, node) AS group"
    with lasting_tables():
        return materialise_step(
            members.selectExpr("doc_id", *DOC_KEY_COLUMNS, *output_exprs)
        )


def _find_all_edges(sets: DataFrame, shingling: ShingleConfig) -> DataFrame:
    """Return every edge (`source`, `target`) once, by treating each set as its own star cluster."""
    candidates = _pairs_across_stars(
        _prefix_postings(sets, F.col("node").alias("star")), shingling
    )
    return _verify_pairs(candidates, sets, shingling)


def _find_spanning_edges(sets: DataFrame, shingling: ShingleConfig) -> DataFrame:
    """Return enough verified edges (`source`, `target`) to preserve the connected components."""
    hub_edges = _verify_pairs(
        _pairs_with_hubs(_prefix_postings(sets), shingling), sets, shingling
    )
    best_hub = F.max(F.struct("typicality", "target"))["target"].alias("target")
    hub_edges = materialise_step(hub_edges.groupBy("source").agg(best_hub))
    clustered = sets.join(hub_edges.toDF("node", "star"), "node", "left")
    postings = _prefix_postings(clustered, F.coalesce("star", "node").alias("star"))
    cross_edges = _verify_pairs(
        _pairs_across_stars(postings, shingling), sets, shingling
    )
    return hub_edges.unionByName(
        materialise_step(cross_edges.select("source", "target"))
    )


def _prefix_postings(sets: DataFrame, *columns: Column) -> DataFrame:
    """Explode the first ordering's prefixes. `rest` counts a set's tokens from that position on."""
    token = F.posexplode(F.col("prefixes")[0]).alias("place", "token")
    n_shared = F.size("shared").alias("rest")
    with_counts = sets.select(
        "node", "size", "typicality", "prefixes", n_shared, *columns
    )
    postings = with_counts.select("*", token).withColumn("rest", F.expr("rest - place"))
    return postings.drop("place", "prefixes")


def _pairs_with_hubs(postings: DataFrame, shingling: ShingleConfig) -> DataFrame:
    hub = F.max(F.struct("typicality", "node", "size", "rest")).alias("hub")
    pairs = lookup_join(
        postings, postings.groupBy("token").agg(hub), ["token"], "inner"
    )
    can_match = _meets_threshold(
        F.least("rest", "hub.rest"), F.expr("size + hub.size"), shingling
    )
    pairs = pairs.filter(can_match & F.expr("node != hub.node"))
    return pairs.selectExpr("node AS source", "hub.node AS target").distinct()


def _pairs_across_stars(postings: DataFrame, shingling: ShingleConfig) -> DataFrame:
    """Return candidate pairs from different star clusters that share a prefix token.

    Each token's largest cluster is excluded from the probe side of the join.
    """
    aggs = F.max(F.struct("count", "star")).alias("main"), F.sum("count").alias("crowd")
    token_stats = postings.groupBy("token", "star").count().groupBy("token").agg(*aggs)
    shared_tokens = token_stats.filter("crowd > main.count").selectExpr(
        "token", "main.star AS main", "crowd"
    )
    shared_postings = materialise_step(
        lookup_join(postings.drop("typicality"), shared_tokens, ["token"], "inner")
    )
    probe_side, index_side = salt_for_grid_join(
        shared_postings.filter("star != main"), "node", shared_postings, "node"
    )
    can_match = _meets_threshold(
        F.least("a.rest", "b.rest"), F.expr("a.size + b.size"), shingling
    )
    pairs = probe_side.alias("a").join(index_side.alias("b"), ["token", "cell"])
    pairs = pairs.filter(can_match & F.expr("b.star = b.main OR a.star < b.star"))
    endpoints = "least(a.node, b.node) AS source", "greatest(a.node, b.node) AS target"
    return pairs.selectExpr(*endpoints).distinct()


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, shingling: ShingleConfig
) -> DataFrame:
    """Keep pairs that pass the other orderings' prefix filters and meet the Jaccard threshold."""
    pairs = pairs.join(sets.alias("a"), F.expr("source = a.node"))
    pairs = pairs.join(sets.alias("b"), F.expr("target = b.node"))
    prefixes_overlap = all_of(
        F.arrays_overlap(F.col("a.prefixes")[order], F.col("b.prefixes")[order])
        for order in range(1, shingling.orders)
    )
    overlap = F.when(
        prefixes_overlap, F.size(F.array_intersect("a.shared", "b.shared"))
    )
    total_size = F.expr("a.size + b.size")
    similarity = (overlap / (total_size - overlap)).alias("similarity")
    edges = pairs.filter(_meets_threshold(overlap, total_size, shingling))
    return edges.select("source", "target", "b.typicality", similarity)


def _meets_threshold(
    overlap: Column, total_size: Column, shingling: ShingleConfig
) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return (
        overlap.cast("bigint") * (100 + shingling.percent)
        >= total_size * shingling.percent
    )
