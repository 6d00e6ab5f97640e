import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, lit

from porchlight.llm import corpus, queries, sql
from porchlight.llm.quality_rules import (
    RULES,
    Rule,
    apply_cascade,
    order_by_rejections_per_cost,
    plan_cascade,
)
from porchlight.llm.text_statistics import TextStatistics
from tests.llm.support import (
    TEXTS_SCHEMA,
    assert_equals_sql,
    collect_by_id,
    generate_text,
    create_texts_df,
)

# Synthetic texts, keyed by the name of the rule each is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(0, 9),
    "repeated_passages": f"{generate_text(1, 20)} {generate_text(1, 20)}",
    "repeated_lines": "\n".join(
        f"{generate_text(seed, 8)}\nhome" for seed in range(10)
    ),
    "small_vocabulary": "spam eggs " * 20,
    "short_words": " ".join("abcdefghijklmnop"),
    "long_words": " ".join(letter * 30 for letter in "abcdefghijklmnop"),
    "symbols": generate_text(2, 30).replace(" ", " | "),
    "few_letters": " ".join(map(str, range(1000, 1030))),
    "capitals": generate_text(3, 30).upper(),
    "exclamations": generate_text(4, 30).replace(" ", "! "),
    "cut_off_lines": "".join(f"{generate_text(seed, 8)}...\n" for seed in range(5)),
    "broken_encoding": generate_text(5, 30).replace("a", "�"),
}
FRAGMENTS = st.sampled_from(["a ", "a ", "a\n", "é\t", " ", "\n", "#"])


@given(st.lists(st.lists(FRAGMENTS, max_size=30).map("".join), min_size=1))
def test_statistics_match_python_reference(texts):
    stats = TextStatistics(pa.array(texts))
    for i, text in enumerate(texts):
        words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
        assert stats.n_repeat_words[i] == len(repeated_positions)
        assert stats.n_dup_lines[i] == len(lines) - len(set(lines))
        assert stats.n_word_chars[i] == len("".join(words))
        assert stats.n_distinct_words[i] == len(set(words))
        assert stats.n_symbols[i] == len(re.findall("#", text))


def test_each_rule_rejects_low_quality_text_and_accepts_clean_text():
    for rule in RULES:
        assert rule.rejects(
            TextStatistics(
                pa.array([LOW_QUALITY_TEXTS[rule.name], generate_text(9, 10)])
            )
        ).tolist() == [True, False]


def test_filter_result_is_independent_of_rule_order(spark):
    docs = create_texts_df(spark, [*LOW_QUALITY_TEXTS.values(), generate_text(9, 200)])
    for rules in (RULES, RULES[::-1], plan_cascade(docs)):
        actual = collect_by_id(apply_cascade(docs, rules))
        assert [doc_id for doc_id, row in actual.items() if row.kept] == [
            len(LOW_QUALITY_TEXTS)
        ]


def test_rule_ordering_ignores_already_rejected_documents():
    rejection_mask_counts = {0b011: 50, 0b100: 10, 0: 40}
    assert order_by_rejections_per_cost(
        [1.0, 2.0, 3.0, 0.5], rejection_mask_counts
    ) == [0, 2, 3, 1]


def test_orders_rules_by_measured_cost_and_selectivity(spark):
    def slow_predicate(stats):
        start_time = time.thread_time()
        while time.thread_time() < start_time + 0.2:
            pass
        return stats.n_words < 60

    rules = [
        Rule("idle", lambda stats: stats.n_words < 0),
        Rule("slow", slow_predicate),
        Rule("quick", lambda stats: stats.n_words < 30),
    ]
    docs = create_texts_df(
        spark, [generate_text(num_words, num_words) for num_words in range(100)]
    )
    assert [rule.name for rule in plan_cascade(docs, rules)] == [
        "quick",
        "slow",
        "idle",
    ]


def test_cascade_short_circuits_rejected_documents(spark):
    def fail_if_already_rejected(stats):
        if stats.n_words.min() < 10:
            raise RuntimeError("A rejected document was judged again.")
        return np.zeros(len(stats.texts), bool)

    docs = create_texts_df(spark, ["short", generate_text(0, 20)], partitions=1)
    actual = collect_by_id(
        apply_cascade(docs, [RULES[0], Rule("watch", fail_if_already_rejected)])
    )
    assert [actual[0].rejected_by, actual[1].rejected_by] == ["too_short", None]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"word{chr(97 + n % 26)}{n}x" for n in range(300_000))
    rows = [
        (None, None),
        (1, ""),
        (2, generate_text(0, 10)),
        (2, generate_text(0, 10)),
        (3, long_text),
        (4, f"{long_text} {'spam ' * 80_000}"),
    ]
    docs = spark.createDataFrame(rows, TEXTS_SCHEMA).withColumns(
        {"kept": lit("mine"), "kind": lit(1)}
    )
    actual = (
        apply_cascade(docs, plan_cascade(docs), report=["n_words"])
        .select("doc_id", "n_words", "kept")
        .collect()
    )
    assert actual[:4] == [(None, 0, False), (1, 0, False), (2, 10, True), (2, 10, True)]
    assert actual[4:] == [(3, 300_000, True), (4, 380_000, False)]


def test_report_matches_sql_and_agrees_with_labels(spark, corpus_dir):
    report = queries.quality_rule_report(spark, corpus_dir)
    assert_equals_sql(report, sql.TEXT_STATISTICS, corpus_dir)
    assert report.filter("base_failed AND kept").isEmpty()
    labelled = report.filter("NOT base_failed").join(
        corpus.read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1
