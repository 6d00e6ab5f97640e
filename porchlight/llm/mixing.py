"""Sample a corpus to target mixture weights using hierarchical token budgets. Uses only Spark SQL.

Documents belong to the leaves of a hierarchy, such as domain, language and source. The token budget is allocated top
down, with each node splitting its budget among its children by weight. A child's shortfall is redistributed to its
siblings first, and only their combined shortfall goes to other branches. Each leaf then samples its documents epoch by
epoch, in a new seeded order each time, until its budget is reached.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    create_map,
    lag,
    least,
    lit,
    posexplode_outer,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from porchlight.operators.joins import broadcast_or_salted_join
from porchlight.sources.scratch import stage


@dataclass(frozen=True)
class MixLevel:
    """One level of the mixture hierarchy.

    Attributes:
        column: The column holding a document's node name. Null is treated as a regular name.
        weights: Weights by node name, relative to sibling nodes. A weight of 0 excludes the node.
        default_weight: The weight of nodes not listed in ``weights``.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default_weight, *self.weights.values()]) < 0:
            raise ValueError("Weights cannot be negative.")

    def weight(self, name: Column) -> Column:
        """Look up a node's weight by name, falling back to ``default_weight``."""
        entries = [
            lit(item)
            for key, weight in self.weights.items()
            for item in (key, float(weight))
        ]
        configured_weight = try_element_at(
            create_map(*entries).cast("map<string, double>"), name
        )
        return coalesce(configured_weight, lit(float(self.default_weight)))


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for a corpus mix.

    Attributes:
        levels: The levels of the hierarchy, from the top down.
        tokens: The total token budget. If None, it is ``share`` times the corpus token count.
        max_epochs: The maximum number of times a document is sampled. The mix is smaller if this cannot fill the budget.
    """

    levels: Sequence[MixLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.tokens or 0, self.share) < 0
        ):
            raise ValueError(
                "A recipe needs a level, at least one epoch and a size of 0 or more."
            )


def mix_corpus(
    docs: DataFrame, recipe: MixRecipe, token_count: Column | None = None
) -> DataFrame:
    """Return one row each time a document is sampled, with its ``n_tokens`` and zero-based ``epoch``.

    Each leaf takes the shortest prefix of its epochs that reaches its budget, so it overshoots by less than one
    document. Sampling depends only on the seed and the rows, not on row order or partitioning.

    Documents with no tokens, such as null or empty texts, are never sampled. Rows in a leaf that share an id, or have
    a null id and share a text, all count and are sampled together. Existing ``n_tokens`` and ``epoch`` columns are
    overwritten. Long documents are never truncated, and empty input returns no rows.

    Args:
        token_count: An expression for a document's length. Defaults to its word count.
    """
    token_count = (
        regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))
        if token_count is None
        else token_count
    ).cast("long")
    keyed_docs = docs.select(
        struct("*").alias("row"),
        array(*(col(level.column).cast("string") for level in recipe.levels)).alias(
            "path"
        ),
        coalesce("doc_id", xxhash64("text")).alias("identity"),
        token_count.alias("tokens"),
    )
    doc_sizes = stage(keyed_docs.drop("row")).filter("tokens > 0")
    leaves = stage(
        doc_sizes.groupBy("path").agg(
            F.sum("tokens").alias("supply"), count("*").alias("documents")
        )
    )
    cutoffs = stage(
        _compute_epoch_cutoffs(doc_sizes, allocate_budgets(leaves, recipe), recipe.seed)
    )

    in_last_epoch = coalesce(_sampling_key(recipe.seed) <= col("last_draw"), lit(False))
    n_epochs = col("full_epochs") + in_last_epoch.cast("long")
    # Explode the token count itself, repeated per epoch, so Spark computes it only once per text.
    return (
        broadcast_or_salted_join(keyed_docs, cutoffs, ["path"])
        .filter(n_epochs > 0)
        .select(
            "row",
            posexplode_outer(array_repeat("tokens", n_epochs.cast("int"))).alias(
                "epoch", "tokens"
            ),
        )
        .filter("tokens > 0")
        .select(
            col("row")
            .withField("n_tokens", col("tokens"))
            .withField("epoch", col("epoch"))
            .alias("row")
        )
        .select("row.*")
    )


def allocate_budgets(leaves: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Add an integer ``budget`` to each leaf, given its ``path`` of node names and its token count, ``supply``.

    The budgets sum to the size of the mix. Leaves under a node with weight 0 are excluded.
    """
    is_included = lit(True)
    for depth, level in enumerate(recipe.levels):
        is_included &= level.weight(col("path")[depth]) > 0
    capacity = F.sum(when(is_included, col("supply") * recipe.max_epochs).otherwise(0))
    target_tokens = (
        F.round(F.sum("supply") * recipe.share)
        if recipe.tokens is None
        else lit(recipe.tokens)
    )

    def get_ancestor_path(depth: int) -> Column:
        return F.slice("path", 1, depth).alias("path")

    nodes = leaves.groupBy(get_ancestor_path(0)).agg(
        least(target_tokens.cast("long"), capacity).alias("budget")
    )
    for depth, level in enumerate(recipe.levels):
        children = (
            leaves.filter(is_included)
            .groupBy(get_ancestor_path(depth + 1))
            .agg(capacity.alias("capacity"))
        )
        children = children.withColumns(
            {
                "parent": get_ancestor_path(depth),
                "weight": level.weight(col("path")[depth]),
            }
        )
        nodes = _allocate_child_budgets(
            children.join(
                nodes.selectExpr("path AS parent", "budget AS available"), "parent"
            )
        )
    return leaves.join(nodes, "path")


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Allocate by water-filling: children saturate in order of capacity per weight; the rest split by weight."""
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(col("capacity") / col("weight"), "path")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    capacity = col("capacity")
    weight = col("weight")
    is_saturated = col("dry")

    remaining_tokens = col("available") - coalesce(
        F.sum(capacity).over(preceding_window), lit(0)
    )
    remaining_weight = F.sum(weight).over(sibling_window) - coalesce(
        F.sum(weight).over(preceding_window), lit(0)
    )
    unsaturated_weight = when(is_saturated, 0.0).otherwise(weight)
    # Round the running total rather than each share to keep the sum exact.
    running_total = F.round(
        col("spare")
        * try_divide("weight_through", F.max("weight_through").over(sibling_window))
    )
    share = col("running") - lag("running", default=0).over(ordered_window)
    return (
        children.withColumn(
            "dry", capacity * remaining_weight <= weight * remaining_tokens
        )
        .withColumn(
            "spare",
            col("available")
            - F.sum(when(is_saturated, capacity).otherwise(0)).over(sibling_window),
        )
        .withColumn("weight_through", F.sum(unsaturated_weight).over(cumulative_window))
        .withColumn("running", running_total.cast("long"))
        .select(
            "path",
            when(is_saturated, capacity)
            .otherwise(least(share, capacity))
            .alias("budget"),
        )
    )


def _sampling_key(seed: int) -> Column:
    """Return a document's pseudo-random sort key in its leaf's partial epoch, between 0 and 2**63."""
    return shiftrightunsigned(xxhash64(lit(seed), "full_epochs", "identity"), 1)


def _compute_epoch_cutoffs(
    doc_sizes: DataFrame, leaves: DataFrame, seed: int
) -> DataFrame:
    """Compute each leaf's ``full_epochs`` and ``last_draw``, the last sampling key in its partial epoch, if any.

    The sampling keys of a leaf with n documents are split into sqrt(n) ranges. Per-range token totals identify the range
    containing the cutoff, and only that range is sorted, so no task processes much more than sqrt(n) rows of a leaf.
    """
    epoch_plans = stage(
        leaves.selectExpr(
            "path",
            "budget div supply AS full_epochs",
            "budget % supply AS wanted",
            f"{2**63 - 1}L div ceil(sqrt(documents)) AS range_width",
        )
    )
    keyed_docs = (
        broadcast_or_salted_join(doc_sizes, epoch_plans.filter("wanted > 0"), ["path"])
        .withColumn("draw", _sampling_key(seed))
        .selectExpr("path", "draw div range_width AS range", "draw", "tokens", "wanted")
    )
    cutoff_ranges = stage(_find_budget_cutoff(keyed_docs, "range"))
    cutoff_keys = _find_budget_cutoff(
        broadcast_or_salted_join(
            keyed_docs.drop("wanted"), cutoff_ranges, ["path", "range"]
        ),
        "draw",
    )
    return epoch_plans.join(cutoff_keys, "path", "left").selectExpr(
        "path", "full_epochs", "draw AS last_draw"
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find each leaf's ``order_col`` value where cumulative ``tokens`` reach ``wanted``, and the budget left for it."""
    cumulative_window = (
        Window.partitionBy("path")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.groupBy("path", "wanted", order_col)
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn(
            "wanted",
            col("wanted") - F.sum("tokens").over(cumulative_window) + col("tokens"),
        )
        .filter("wanted BETWEEN 1 AND tokens")
        .select("path", order_col, "wanted")
    )
