"""Iterative graph algorithms built from joins and aggregations. Each runs to convergence, with no iteration limit."""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    col,
    count,
    expr,
    floor,
    inline,
    least,
    lit,
    log2,
    max_by,
    struct,
    xxhash64,
)

from porchlight.operators.filing import Filing
from porchlight.operators.joins import measure_key_distribution, salted_join
from porchlight.sources.scratch import checkpoint, stage

_MAX_UNION_WIDTH = 16


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edges between ``node`` and ``other``.

    Returns ``node`` and ``component``, an arbitrary node of the same component. Nodes with only self-loops are
    omitted. Each iteration contracts every node into the lowest-ranked of itself and its neighbours, using a new random
    ranking. That shrinks the graph by a constant factor, so even a long chain takes a logarithmic number of iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    both_directions = array(
        struct("node", "other"),
        struct(col("other").alias("node"), col("node").alias("other")),
    )
    graph_df = stage(
        edges_df.filter("node != other").select(inline(both_directions)).distinct()
    )
    contractions = []
    while (distribution := measure_key_distribution(graph_df, ["node"])).rows:
        min_rank = F.min(
            least(
                _random_node_rank("node", len(contractions)),
                _random_node_rank("other", len(contractions)),
            )
        )
        parents_df = graph_df.groupBy("node").agg(min_rank["id"].alias("component"))
        contractions.append((parents_df, distribution))
        # Relabel one endpoint and swap, twice. Edges are symmetric, so both joins can use the same key distribution.
        for _ in range(2):
            relabelled_df = salted_join(
                graph_df, parents_df, ["node"], spread=distribution
            )
            graph_df = relabelled_df.selectExpr("other AS node", "component AS other")
        graph_df = stage(graph_df.filter("node != other").distinct())

    labels_df = (
        contractions.pop()[0]
        if contractions
        else graph_df.selectExpr("node", "other AS component")
    )
    for parents_df, distribution in reversed(contractions):
        # Only a high-degree node can have many children, so the key distribution of the edges applies here too.
        final_labels_df = labels_df.selectExpr(
            "node AS component", "component AS final"
        )
        joined_df = salted_join(
            parents_df, final_labels_df, ["component"], "left", distribution
        )
        labels_df = joined_df.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels_df


def _random_node_rank(node: str, seed: int) -> Column:
    return struct(xxhash64(node, lit(seed)).alias("rank"), col(node).alias("id"))


def shortest_hop_counts(sources_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its minimum number of ``hops`` from any source.

    ``sources_df`` has the column ``node``; ``edges_df`` has directed edges from ``node`` to ``other``. Each iteration
    expands the nodes whose distance just improved, reading only the partitions that hold their edges. Along unbranched
    chains it also adds shortcut edges by path doubling, so a chain of n edges takes about log2(n) iterations.
    """
    initial_df = stage(sources_df.select("node").distinct().withColumn("hops", lit(0)))
    # No shortest path leads into a source. Dropping those edges means the loop never has to reread the sources.
    edges_df = stage(
        edges_df.select("node", "other").filter("node != other").distinct()
    )
    edges_df = stage(
        edges_df.join(initial_df.selectExpr("node AS other"), "other", "left_anti")
    )
    partitioner = Filing.sized_for(edges_df, "node")
    weighted_edges_df = partitioner.store(edges_df).selectExpr(
        "node", "other", "1 AS length", "folder"
    )
    shortcuts = _iter_shortcut_edges(edges_df, partitioner)
    frontier_df = initial_df
    visited_dfs = []
    while partition_ids := partitioner.folders_of(frontier_df):
        candidates_df = weighted_edges_df.filter(
            col("folder").isin(partition_ids)
        ).join(frontier_df, "node")
        candidates_df = candidates_df.groupBy(col("other").alias("node")).agg(
            expr("min(hops + length) AS hops")
        )
        if visited_dfs:
            known_df = _union(visited_dfs).selectExpr(
                "node AS known", "hops AS known_hops"
            )
            candidates_df = candidates_df.join(
                known_df, expr("node = known AND known_hops <= hops"), "left_anti"
            )
        frontier_df = stage(candidates_df)
        if len(visited_dfs) == _MAX_UNION_WIDTH:
            visited_dfs = [stage(_min_hops_per_node(visited_dfs))]
        visited_dfs.append(frontier_df)
        weighted_edges_df = _union([weighted_edges_df, *islice(shortcuts, 1)])
    return _min_hops_per_node([initial_df, *visited_dfs])


def _min_hops_per_node(dfs: list[DataFrame]) -> DataFrame:
    return _union(dfs).groupBy("node").agg(F.min("hops").alias("hops"))


def _iter_shortcut_edges(
    edges_df: DataFrame, partitioner: Filing
) -> Iterator[DataFrame]:
    """Yield shortcut edges for increasingly long non-backtracking walks along unbranched chains.

    A walk's first edge goes from ``node`` to ``via`` and its final edge from ``last`` to ``other``. Each edge starts at
    most one walk of a given length, and two walks that overlap in one edge are joined to form the next length.
    """
    out_neighbours = array(F.min("other"), F.max("other")).alias("exits")
    adjacency_df = (
        edges_df.groupBy("node")
        .agg(count("*").alias("degree"), out_neighbours)
        .withColumnRenamed("node", "other")
    )
    walks_df = (
        edges_df.join(stage(adjacency_df.filter("degree <= 2")), "other")
        .withColumn("onward", array_except("exits", array("node")))
        .filter("size(onward) = 1")
        .selectExpr("node", "other AS via", "other AS last", "onward[0] AS other")
    )
    length, previous_count = 2, None
    while walk_count := (walks_df := partitioner.store(walks_df)).count():
        # Only walks around a cycle can be extended forever, and no cycle is longer than the number of walks.
        if walk_count == previous_count and length > walk_count:
            return
        yield walks_df.selectExpr("node", "other", f"{length} AS length", "folder")
        extensions_df = walks_df.selectExpr(
            "node AS last", "via AS other", "last AS new_last", "other AS new_other"
        )
        joined_df = walks_df.join(extensions_df, ["last", "other"])
        walks_df = joined_df.selectExpr(
            "node", "via", "new_last AS last", "new_other AS other"
        )
        length = 2 * length - 1
        previous_count = walk_count


def irredundant_cover(pairs_df: DataFrame) -> DataFrame:
    """Compute a set cover in which each chosen set covers at least one element that no other chosen set does.

    ``pairs_df`` holds distinct rows of ``set_id`` and ``element``. Returns each ``element`` with the ``set_id`` of a
    chosen set that contains it. Each iteration keeps the top-priority set of every uncovered element as a candidate,
    drops the other sets, and chooses those that are an element's only remaining set. The lowest-priority undecided set
    is always either chosen or dropped, so the loop terminates.
    """
    covered_dfs = []
    while (
        element_distribution := measure_key_distribution(pairs_df, ["element"])
    ).rows:
        set_distribution = measure_key_distribution(pairs_df, ["set_id"])
        sizes_df = pairs_df.groupBy("set_id").agg(count("*").alias("size"))
        # Bucket sizes by log2 and break ties randomly: a strict size order could resolve just one set per iteration.
        priority = struct(
            floor(log2("size")), xxhash64("set_id", lit(len(covered_dfs))), "set_id"
        )
        candidates_df = checkpoint(
            salted_join(pairs_df, sizes_df, ["set_id"], spread=set_distribution)
            .groupBy("element")
            .agg(
                max_by("set_id", priority).alias("set_id"),
                (count("*") == 1).alias("alone"),
            )
            .groupBy("set_id")
            .agg(bool_or("alone").alias("chosen"))
        )
        pairs_df = salted_join(
            pairs_df, candidates_df, ["set_id"], spread=set_distribution
        )
        covered_dfs.append(
            checkpoint(
                pairs_df.filter("chosen")
                .groupBy("element")
                .agg(F.min("set_id").alias("set_id"))
            )
        )
        undecided_df = pairs_df.filter("NOT chosen").drop("chosen")
        pairs_df = stage(
            salted_join(
                undecided_df,
                covered_dfs[-1].select("element"),
                ["element"],
                "left_anti",
                element_distribution,
            )
        )
    return _union([pairs_df, *covered_dfs])


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
