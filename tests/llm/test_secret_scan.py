"""All credentials in these tests are fake and grant no access."""

import hashlib
import random
import re

from pyspark.sql.functions import col, lit

from porchlight.llm import queries
from porchlight.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_runs_in_the_jvm,
    collect_by_id,
)

FILES_SCHEMA = "doc_id long, text string, repo string, account string"

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def scan(spark, rows, **extra_columns):
    return scan_secrets(
        spark.createDataFrame(rows, FILES_SCHEMA).withColumns(extra_columns),
        col("repo"),
        col("account"),
    )


def made_up_hex(seed):
    return hashlib.sha1(str(seed).encode()).hexdigest()


def brute_force(text):
    spans = [
        (match.start(), 0, "assign", match.end())
        for match in SECRET_ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    for order, kind, pattern, min_length in (
        (1, "access", "AKIA[A-Z0-9]+", 20),
        (2, "hex", "[0-9a-f]+", 24),
    ):
        spans += [
            (m.start(), order, kind, m.end())
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_length
        ]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))


def test_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "token",
        "API_key",
        "paſſwd",
        "Secret'",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "😀",
        "abc",
    ]
    parts += ["AKIA", "Z9" * 4, "0a" * 6]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefg",
        *("".join(rng.choices(parts, k=60)) for _ in range(500)),
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_by_id(queries.secret_report(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        row, spans = actual[doc_id], brute_force(text or "")
        assert (row.spans, row.base_sha256) == (
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        assert [row.n_assign, row.n_access, row.n_hex] == [
            spans.count(kind) for kind in ("assign", "access", "hex")
        ]
    assert all(
        sum(row[f"n_{kind}"] for row in actual.values()) > 5
        for kind in ("assign", "access", "hex")
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    rows = [
        *(
            (i, f"see {made_up_hex(0)}", f"repo{i % 2}", f"owner{i // 2}")
            for i in range(10)
        ),
        *((20 + i, made_up_hex(1), f"repo{i}", "one owner") for i in range(30)),
        *((60 + i, made_up_hex(2), "repo", f"owner{i}") for i in range(2)),
        *((70 + i, made_up_hex(3), f"repo{i}", None) for i in range(12)),
        (90, "password = your_password_here", "repo", "owner"),
        (91, "0" * 32, None, None),
    ]
    scanned_df = scan(spark, rows)
    assert_runs_in_the_jvm(redact_secrets(scanned_df))
    actual = collect_by_id(
        scanned_df.selectExpr("doc_id", "inline(secrets)").select(
            "doc_id", "verdict", "owners", "repositories"
        )
    )
    assert [actual[doc_id][1:] for doc_id in (0, 20, 60, 70, 90, 91)] == [
        ("example", 5, 10),
        ("live", 1, 30),
        ("shared", 2, 2),
        ("live", 0, 12),
        ("placeholder", 1, 1),
        ("placeholder", 0, 0),
    ]
    assert collect_by_id(redact_secrets(scanned_df))[0].text == rows[0][1]


def test_redaction_masks_only_secret_values(spark):
    key = made_up_hex(4)
    token = "MadeUpForThisTest0" * 2
    cases = {
        f'é token = "{key}" and {key}.': 'é token = "[SECRET]" and [SECRET].',
        f"secret=zz{key}zz": "secret=[SECRET]",
        "https://reader:m4de-up@host.invalid/": "https://reader:[SECRET]@host.invalid/",
        f"use ghp_{token} or Bearer {token}": "use [SECRET] or Bearer [SECRET]",
        f"-----BEGIN PRIVATE KEY-----\n{token}\n{token}-----END": "-----BEGIN PRIVATE KEY-----\n[SECRET]-----END",
        "token: abc, password: changeme": "token: abc, password: changeme",
        None: None,
    }
    actual = collect_by_id(
        redact_secrets(
            scan(
                spark,
                [(doc_id, text, "repo", "owner") for doc_id, text in enumerate(cases)],
            )
        )
    )
    assert [actual[doc_id].text for doc_id in range(len(cases))] == list(cases.values())


def test_handles_null_ids_large_texts_and_column_name_collisions(spark):
    many_secrets = " ".join(map(made_up_hex, range(3000)))
    rows = [(None, made_up_hex("a"), None, None)] * 2
    rows += [
        (1, many_secrets, "r", "o"),
        (2, "z" * 3_000_000 + many_secrets[:40], "r", "o"),
    ]
    scanned_df = scan(
        spark, rows, secrets=lit(1), row=lit(2), row_id=lit(3), owner=lit(None)
    )
    result_df = redact_secrets(scanned_df).selectExpr(
        "coalesce(doc_id, 0)", "size(secrets)", "length(text)", "row", "row_id"
    )
    assert sorted(result_df.collect()) == [
        *[(0, 1, 8, 2, 3)] * 2,
        (1, 3000, 26_999, 2, 3),
        (2, 1, 3_000_008, 2, 3),
    ]
