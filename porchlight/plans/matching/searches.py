"""Search overlap, premise discovery and changes in search results over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, coalesce, col, count, count_if, explode

from porchlight.kinds import PREMISE
from porchlight.operators.graphs import (
    connected_components,
    shortest_hop_counts,
    irredundant_cover,
)
from porchlight.operators.groups import first_per_group
from porchlight.operators.joins import salted_join
from porchlight.operators.runs import collapse_runs
from porchlight.plans.matching.candidates import get_searchable_addresses
from porchlight.plans.responses.bodies import RESPONSE_ORDER_COLUMNS, parse_bodies
from porchlight.plans.responses.premises import explode_premises
from porchlight.sources.scratch import checkpoint

_PREMISE_SET_EXPR = "sort_array(array_distinct(array_compact(items.pId)))"


def _search_premise_pairs(responses: DataFrame) -> DataFrame:
    """Return the distinct (search address, premise ID) pairs in the responses."""
    return checkpoint(
        responses.selectExpr(
            "search_address", f"explode({_PREMISE_SET_EXPR}) AS premise_id"
        )
    )


def find_overlap_groups(responses: DataFrame) -> DataFrame:
    """Group searches into connected components by shared premises, using the minimum search address as the group ID."""
    pairs = _search_premise_pairs(responses)
    anchors = pairs.groupBy("premise_id").agg(F.min("search_address").alias("anchor"))
    # Linking each search to the premise's minimum search address yields the same components as linking all pairs.
    pairs_with_anchor = salted_join(pairs, anchors, ["premise_id"])
    edges = checkpoint(
        pairs_with_anchor.selectExpr("search_address AS node", "anchor AS other")
    )
    searches = checkpoint(
        edges.groupBy("node")
        .agg(count_if(col("node") == col("other")).alias("anchored"))
        .join(connected_components(edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    groups = searches.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_searches"),
        F.sum("anchored").alias("group_premises"),
    )
    return salted_join(searches, groups, ["component"]).selectExpr(
        "node AS search_address", "group_id", "group_searches", "group_premises"
    )


def find_minimal_search_cover(responses: DataFrame) -> DataFrame:
    """Assign each premise a search that returns it, chosen from a set cover with no redundant searches."""
    pairs = _search_premise_pairs(responses)
    cover = irredundant_cover(
        pairs.selectExpr("search_address AS set_id", "premise_id AS element")
    )
    search_counts = pairs.groupBy("premise_id").agg(count("*").alias("searches"))
    return cover.selectExpr("element AS premise_id", "set_id AS search_address").join(
        search_counts, "premise_id"
    )


def discover_premises_iteratively(
    addresses: DataFrame, responses: DataFrame
) -> DataFrame:
    """Find all premises reachable from the master addresses by recursively searching for the returned addresses.

    ``first_round`` is the minimum number of hops needed, and ``found_by`` is the minimum search address that returns
    the premise in that round.
    """
    search_results = checkpoint(
        explode_premises(responses).selectExpr(
            "upper(search_address) AS node", "upper(address) AS other", "premise_id"
        )
    )
    start_nodes = get_searchable_addresses(addresses).selectExpr(
        "upper(search_address) AS node"
    )
    # Prune edges to addresses with no search results of their own, which is most of the returned addresses.
    nodes_with_results = search_results.selectExpr("node AS other").distinct()
    edges = salted_join(
        search_results.filter("node != other"),
        nodes_with_results,
        ["other"],
        "left_semi",
    ).select("node", "other")
    reachable = salted_join(
        search_results.filter("premise_id IS NOT NULL"),
        shortest_hop_counts(start_nodes, edges),
        ["node"],
    )
    reachable = reachable.selectExpr(
        "premise_id", "hops AS first_round", "node AS found_by"
    )
    return first_per_group(reachable, ["premise_id"], ["first_round", "found_by"])


def compute_premise_churn(log: DataFrame) -> DataFrame:
    """Return the premises ``added`` or ``removed`` between consecutive valid responses to the same search."""
    responses = (
        parse_bodies(log.filter("search_address IS NOT NULL"), PREMISE)
        .filter("accepted")
        .selectExpr(
            "search_address",
            *RESPONSE_ORDER_COLUMNS,
            f"{_PREMISE_SET_EXPR} AS premises",
        )
        .distinct()
    )
    return (
        collapse_runs(responses, ["search_address"], RESPONSE_ORDER_COLUMNS, "premises")
        .filter("run > 1")
        .withColumns(
            {
                "added": array_except("value", "previous"),
                "removed": array_except("previous", "value"),
            }
        )
        .unpivot(
            ["search_address", "first"], ["added", "removed"], "change", "premises"
        )
        .withColumn("premise_id", explode("premises"))
        .select(
            "first.response_id",
            "premise_id",
            "search_address",
            "first.fetched_at",
            "change",
        )
    )
