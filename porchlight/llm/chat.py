"""Convert reply trees to training conversations with a loss mask, using only Spark SQL.

Each turn is rendered as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. In message text, a
``<`` followed by zero or more backslashes and a ``|`` is escaped with an extra backslash. This prevents control token
injection, leaves ordinary text unchanged and is reversible. Roles are URL-encoded for the same reasons.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    isnull,
    lag,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from porchlight.llm.spans import extract_span_texts
from porchlight.operators.groups import first_per_group, top_per_group
from porchlight.operators.joins import broadcast_or_salted_join, salted_join
from porchlight.sources.scratch import stage

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LARGE_TREE_THRESHOLD = 1000

_LAST_TURN = 2**63 - 1
_TURN_PATTERN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"


def escape_control_tokens(text: Column) -> Column:
    """Escape all control tokens in a text."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Restore escaped control tokens. Inverse of ``escape_control_tokens``."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of structs with ``role`` and ``text`` fields."""
    roles, texts = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, text: struct(
            url_decode(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask, in order."""
    return transform(extract_span_texts(formatted, loss_spans), unescape)


def format_reply_trees(
    messages: DataFrame,
    branches: int | None = 1,
    trained_role: str = "assistant",
    large_tree: int = LARGE_TREE_THRESHOLD,
) -> DataFrame:
    """Format the top-ranked root-to-leaf paths of each tree, one conversation per path.

    ``messages`` has ``tree_id``, ``message_id`` (unique per tree), ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. Ids and texts are read in separate passes, so it should be a scan or a checkpoint. Paths
    are ranked by highest mean score, then greatest length, then lowest leaf id.

    Returns ``tree_id``, ``leaf_id``, ``rank``, ``score``, ``n_turns``, ``formatted`` and ``loss_spans``, which holds
    the ``start`` and exclusive ``end`` of each ``trained_role`` text as code point offsets into ``formatted``.

    Null roles and texts are treated as empty, and null scores are excluded from the mean. Messages with a null
    ``tree_id`` form one tree. A message with a null or missing parent is a root. Rows with the same id are deduplicated
    by keeping the first ordered by parent, score, role and text. Messages with a null id or a cycle among their
    ancestors belong to no path and are dropped. Texts and paths are never truncated, and empty input returns no rows.

    Args:
        branches: Maximum number of paths per tree, or None for all.
        large_tree: Row count above which a tree is distributed across multiple tasks. Does not affect the result.
    """
    ancestor = (
        col("parent_id").cast(messages.schema["message_id"].dataType).alias("ancestor")
    )
    score = col("score").cast("double").alias("score")
    keyed = messages.filter("message_id IS NOT NULL").select(
        _null_safe_tree_key("tree_id"),
        col("message_id").alias("node"),
        ancestor,
        score,
        "role",
        "text",
    )
    nodes = first_per_group(
        keyed.drop("role", "text"), ["tree", "node"], ["ancestor", "score"]
    )
    texts = keyed.select(
        "tree", "node", struct("ancestor", "score", "role", "text").alias("message")
    )
    return _format_paths(
        texts,
        array(F.min("message")),
        _select_best_paths(nodes, branches),
        trained_role,
        large_tree,
    )


def format_turns(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format linear conversations (``conv_id``, ``turn``, ``role``, ``text``) in the same way as ``format_reply_trees``.

    All rows are rendered, including duplicates. Rows with the same turn are ordered by role and text, with nulls last.
    Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    texts = turns.select(
        _null_safe_tree_key("conv_id"),
        coalesce("turn", lit(_LAST_TURN)).alias("node"),
        struct(
            isnull("role").alias("no_role"),
            "role",
            isnull("text").alias("no_text"),
            "text",
        ).alias("message"),
    )
    prev_node = lag("node").over(Window.partitionBy("tree").orderBy("node"))
    nodes = texts.select(
        "tree", "node", prev_node.alias("ancestor"), lit(0.0).alias("score")
    )
    paths = _select_best_paths(nodes.filter("NOT node <=> ancestor"), 1)
    return _format_paths(
        texts,
        sort_array(collect_list("message")),
        paths,
        trained_role,
        LARGE_TREE_THRESHOLD,
    )


def _null_safe_tree_key(col_name: str) -> Column:
    """Wrap the id in a struct to make a null-safe join key. The struct is never null, so null ids also match."""
    return struct(col(col_name).alias("tree_id")).alias("tree")


def _select_best_paths(nodes: DataFrame, branches: int | None) -> DataFrame:
    """Return one row per ``node`` of each top-ranked path. ``seat`` identifies the path and the node's position on it."""
    path_nodes = _paths(stage(nodes))
    paths = path_nodes.groupBy("tree", "leaf").agg(
        F.round(avg("score"), 9).alias("score"), count("*").alias("length")
    )
    rank_order = [col("score").desc_nulls_last(), col("length").desc(), "leaf"]
    top_paths = stage(
        top_per_group(
            paths, ["tree"], rank_order, 2**31 - 1 if branches is None else branches
        )
    )
    path_position = struct("leaf", "rank", "score", "height").alias("seat")
    return stage(
        path_nodes.drop("score")
        .join(top_paths, ["tree", "leaf"])
        .select("tree", "node", path_position)
    )


def _paths(nodes: DataFrame) -> DataFrame:
    """Return every ``node`` on the path from each ``leaf`` to its root, with its ``score`` and ``height`` above the leaf.

    Uses pointer jumping: ``jumps`` maps each node to its ancestor at the current stride. Joining the paths with it
    doubles their length and self-joining it doubles the stride, so depth d takes log2(d) iterations. A node with no
    ancestor at one stride has none at the next, so shallow trees drop out even while a few deep trees keep iterating.
    """
    parents = nodes.selectExpr("tree", "node AS ancestor", "score AS its_score")
    jumps = stage(nodes.drop("score").join(parents, ["tree", "ancestor"]))
    internal_nodes = jumps.selectExpr("tree", "ancestor AS node").distinct()
    leaves = nodes.join(internal_nodes, ["tree", "node"], "left_anti")
    path_nodes = active_nodes = stage(
        leaves.selectExpr("tree", "node AS leaf", "node", "score", "0L AS height")
    )
    stride, prev_jump_count = 1, None
    while jump_count := jumps.count():
        if jump_count == prev_jump_count:
            # Cycle detected: in a forest the jump count shrinks every iteration. The remaining nodes never reach a root.
            return path_nodes.join(
                jumps.selectExpr("tree", "node AS leaf"), ["tree", "leaf"], "left_anti"
            )
        joined = stage(active_nodes.join(jumps, ["tree", "node"]))
        ancestors = joined.selectExpr(
            "tree", "leaf", "ancestor", "its_score", f"height + {stride}"
        )
        path_nodes, active_nodes = path_nodes.union(ancestors), joined.select(
            path_nodes.columns
        ).union(ancestors)
        next_hops = jumps.selectExpr("tree", "node AS via", "ancestor", "its_score")
        jumps = stage(
            jumps.selectExpr("tree", "node", "ancestor AS via")
            .join(next_hops, ["tree", "via"])
            .drop("via")
        )
        stride, prev_jump_count = 2 * stride, jump_count
    return path_nodes


def _format_paths(
    texts: DataFrame,
    message_agg: Column,
    paths: DataFrame,
    trained_role: str,
    large_tree: int,
) -> DataFrame:
    """Join texts to path nodes and render each path. ``message_agg`` aggregates a node's messages into those to render.

    A regular tree's texts and path rows are co-located in one partition, so the texts are shuffled once. To avoid skew,
    a large tree's texts are shuffled by node, and the selected texts are shuffled again by path.
    """
    skewed_keys = stage(
        texts.groupBy("tree").count().filter(col("count") > large_tree).select("tree")
    )
    colocated = (
        broadcast_or_salted_join(
            texts.unionByName(paths, allowMissingColumns=True),
            skewed_keys,
            ["tree"],
            "left_anti",
        )
        .repartition("tree")
        .groupBy("tree", "node")
        .agg(message_agg.alias("said"), collect_list("seat").alias("seats"))
        .withColumn("seat", explode("seats"))
    )
    regular_result = _render_conversations(colocated, trained_role)
    if skewed_keys.isEmpty():
        return regular_result
    nodes = (
        broadcast_or_salted_join(texts, skewed_keys, ["tree"], "left_semi")
        .groupBy("tree", "node")
        .agg(message_agg.alias("said"))
    )
    return regular_result.unionByName(
        _render_conversations(salted_join(paths, nodes, ["tree", "node"]), trained_role)
    )


def _render_conversations(path_messages: DataFrame, trained_role: str) -> DataFrame:
    turn_window = Window.partitionBy("tree", "leaf").orderBy(desc("height"), "place")
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    role, text = (coalesce(f"message.{name}", lit("")) for name in ("role", "text"))
    rendered_turn = concat(
        lit(TURN_START), url_encode("role"), lit("\n"), "text", lit(TURN_END)
    )
    span = struct((col("end") - length("text")).alias("start"), "end")
    return (
        path_messages.select(
            "tree", "seat.*", posexplode("said").alias("place", "message")
        )
        .withColumns({"role": role, "text": escape_control_tokens(text)})
        .withColumn(
            "end", F.sum(length(rendered_turn)).over(cumulative_window) - len(TURN_END)
        )
        .groupBy("tree", "leaf", "rank", "score")
        .agg(
            sort_array(
                collect_list(struct("end", rendered_turn.alias("written")))
            ).alias("turns"),
            sort_array(collect_list(when(col("role") == trained_role, span))).alias(
                "loss_spans"
            ),
        )
        .selectExpr(
            "tree.tree_id",
            "leaf AS leaf_id",
            "rank",
            "score",
            "bigint(size(turns)) AS n_turns",
            "array_join(turns.written, '') AS formatted",
            "loss_spans",
        )
    )
