"""Small test corpora and helpers. All texts are synthetic."""

import random
from pathlib import Path

import duckdb

TEXTS_SCHEMA = "doc_id long, text string"
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï cödé 😀 İSS ß x",
    "\n\na\x00b\n",
    "  two  words  ",
)


def generate_text(seed, num_words, vocab_size=5000):
    """Generate text with a long-tailed word frequency distribution, as in natural language."""
    rng = random.Random(seed)
    return " ".join(
        number_to_pseudoword(int(vocab_size ** rng.random())) for _ in range(num_words)
    )


def number_to_pseudoword(number):
    return "".join(
        "bdfgklmnrs"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(number)
    )


def create_texts_df(spark, texts, partitions=3):
    """Create a repartitioned DataFrame of the texts, with sequential ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), TEXTS_SCHEMA).repartition(
        partitions
    )


def collect_by_id(df):
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def connected_components(num_nodes, edges):
    """Label each node in ``range(num_nodes)`` with the smallest node id in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def run_duckdb_query(query, folder, **tables):
    """Run a DuckDB query over the documents in ``folder`` and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(folder, "documents.parquet"))).create_view(
            "documents"
        )
        for name, table in tables.items():
            connection.register(name, table)
        result = connection.sql(query)
        return result.columns, sorted(result.fetchall())


def assert_equals_sql(df, query, folder):
    columns, expected = run_duckdb_query(query, folder)
    assert sorted(map(tuple, df.select(columns).collect())) == expected


def assert_runs_in_the_jvm(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        name in plan
        for name in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
