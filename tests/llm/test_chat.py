"""Tests for chat formatting. All chat turns are synthetic."""

import random
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit

from porchlight.llm.chat import (
    format_reply_trees,
    format_turns,
    extract_loss_texts,
    parse_turns,
)
from tests.llm.support import assert_runs_in_the_jvm

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_conversations(formatted):
    turns = parse_turns(col("formatted"))
    loss_texts = extract_loss_texts(col("formatted"), col("loss_spans"))
    rows = formatted.select("tree_id", "rank", turns, loss_texts).collect()
    return {
        (tree_id, rank): (list(map(tuple, turns)), loss_texts)
        for tree_id, rank, turns, loss_texts in rows
    }


def test_formats_highest_scoring_branch(spark):
    rows = [
        (1, 10, None, "user", "Hi", 0.0),
        (1, 11, 10, "assistant", "Go away", -1.0),
        (1, 12, 10, "assistant", "Héllo 😀", 2.0),
        (1, 13, 12, "user", "Bye", None),
    ]
    formatted = format_reply_trees(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    assert_runs_in_the_jvm(formatted)
    expected_text = "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHéllo 😀<|im_end|>\n<|im_start|>user\nBye<|im_end|>\n"
    assert formatted.collect() == [(1, 13, 1, 1.0, 3, expected_text, [(52, 59)])]


@pytest.mark.parametrize("large_tree", [20, 1000])
def test_all_paths_and_ranks_match_brute_force(spark, large_tree):
    rng, rows, expected = random.Random(0), [], {}
    for tree_id in range(12):
        parents = [
            None,
            *(
                rng.randrange(max(0, node - 3), node)
                for node in range(1, 1 + 4 * tree_id)
            ),
        ]
        scores = [float(rng.randrange(3)) for _ in parents]
        rows += [
            (tree_id, node, parent, "user", str(node), scores[node])
            for node, parent in enumerate(parents)
        ]
        paths = [[node] for node in range(len(parents)) if node not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -round(mean(scores[node] for node in path), 9),
                -len(path),
                path[-1],
            )
        )
        for rank, path in enumerate(paths, start=1):
            expected[tree_id, rank] = ([("user", str(node)) for node in path], [])
    messages = spark.createDataFrame(rows, MESSAGES_SCHEMA)
    assert (
        collect_conversations(
            format_reply_trees(messages, branches=None, large_tree=large_tree)
        )
        == expected
    )


def test_arbitrary_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "<",
        "|",
        "\\",
        "<\\|",
        ">",
        "\n",
        "$1",
        "😀",
        " ",
        "%",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(240)
    ] + ["long <|" * 100_000]
    roles = [
        rng.choice(["user", "assistant", "assistant", "a\nb <|im_end|> +%"])
        for _ in texts
    ]
    rows = [(i // 4, i, role, text) for i, (role, text) in enumerate(zip(roles, texts))]
    actual = collect_conversations(
        format_turns(spark.createDataFrame(rows[::-1], TURNS_SCHEMA))
    )
    for conv_id in range(61):
        turns = [
            (role, text)
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        assert actual[conv_id, 1] == (
            turns,
            [text for role, text in turns if role == "assistant"],
        )


def test_handles_nulls_and_duplicate_turns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "assistant", "b"),
        (1, 5, "assistant", "a"),
        (1, 5, "assistant", "a"),
        (None, 0, None, None),
        (None, 1, "assistant", None),
    ]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"message_id": lit(0), "score": lit("mine")}
    )
    assert collect_conversations(format_turns(turns)) == {
        (1, 1): (
            [
                ("assistant", "a"),
                ("assistant", "a"),
                ("assistant", "b"),
                ("user", "last"),
            ],
            ["a", "a", "b"],
        ),
        (None, 1): ([("", ""), ("assistant", "")], [""]),
    }


def test_handles_orphans_duplicates_and_cycles(spark):
    rows = [
        (1, 2, 99, "user", "orphan", None),
        (1, 3, 2, "user", "twice", None),
        (1, 3, 2, "user", "twice", None),
        (1, None, 3, "user", "no id", None),
        (2, 1, 2, "user", "ring", None),
        (2, 2, 1, "user", "ring", None),
        (2, 3, 2, "user", "hangs on the ring", None),
        (3, 1, 1, "user", "own parent", None),
    ]
    messages = spark.createDataFrame(rows, MESSAGES_SCHEMA).withColumns(
        {"rank": lit(9), "node": lit(9)}
    )
    assert collect_conversations(format_reply_trees(messages)) == {
        (1, 1): ([("user", "orphan"), ("user", "twice")], [])
    }


def test_empty_input_returns_no_rows(spark):
    assert format_turns(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
    assert (
        format_reply_trees(spark.createDataFrame([], MESSAGES_SCHEMA)).collect() == []
    )


@pytest.mark.parametrize("large_tree", [1, 1000])
def test_deduplication_takes_parent_score_and_text_from_same_row(spark, large_tree):
    rows = [
        (None, 1, None, "user", "root", 0.0),
        (None, 2, 1, "assistant", "z", 2.0),
        (None, 2, 1, "assistant", "a", 4.0),
        (None, 2, 3, "assistant", "b", 0.0),
        (None, 3, 1, "assistant", None, 1.0),
    ]
    formatted = format_reply_trees(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), large_tree=large_tree
    )
    assert formatted.select("leaf_id", "score").collect() == [(2, 1.0)]
    assert collect_conversations(formatted) == {
        (None, 1): ([("user", "root"), ("assistant", "z")], ["z"])
    }


def test_texts_are_shuffled_once(spark):
    turns = spark.createDataFrame(
        [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")], TURNS_SCHEMA
    )
    messages = turns.selectExpr(
        "conv_id tree_id",
        "turn message_id",
        "turn - 1 parent_id",
        "role",
        "text",
        "0 score",
    )
    for formatted in (format_turns(turns), format_reply_trees(messages)):
        assert (
            formatted._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange hashpartitioning")
            == 1
        )
