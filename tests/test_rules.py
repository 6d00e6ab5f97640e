"""Check search text, cleaning, outcome classification and CSV parsing rules against hand-computed results.

The corrupted strings and response bodies are synthetic test data.
"""

import csv
import io
from collections import Counter
from decimal import Decimal
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import lit

from porchlight.functions import text
from porchlight.functions.address import OPTIONAL_PARTS, search_address
from porchlight.functions.status import NO_UPDATE, RETRIEVAL_ERROR
from porchlight.kinds import KINDS, PREMISE, STATUS
from porchlight.operators import joins
from porchlight.plans.addresses.deliveries import parse_lines, split_lines
from porchlight.plans.lookups.dead_letters import LookupDemand, dead_letters
from porchlight.plans.responses.bodies import parse_bodies
from porchlight.plans.responses.premises import get_latest_answers, explode_premises
from porchlight.plans.responses.statuses import get_latest_statuses
from porchlight.schemas import (
    ADDRESS_SCHEMA,
    MASTER_ADDRESSES_SCHEMA,
    FILE_LINES_SCHEMA,
    PREMISE_LOG_SCHEMA,
    STATUS_LOG_SCHEMA,
)
from porchlight.sources.service import CallPolicy, Worker
from tests.awkward import MALFORMED_BODIES, WRONG_SCHEMA_BODIES
from tests.support import (
    address,
    call,
    frame,
    notices_body,
    premise,
    premises_body,
    values,
)

EDGE_CASE_CHARS = "a\",' #\\\t\r\n\0é😀" + chr(0xFEFF) + chr(0xFFFF)


def searches(spark, combinations):
    df = frame(
        spark,
        [address(0, **dict(zip(OPTIONAL_PARTS, parts))) for parts in combinations],
        MASTER_ADDRESSES_SCHEMA,
    )
    search_df = df.select(
        *OPTIONAL_PARTS,
        search_address().alias("strict"),
        search_address(True).alias("null_aware"),
    )
    return {row[:4]: row[4:] for row in values(search_df)}


def test_search_texts(spark):
    expected = {
        ("", "", "", ""): ("12 Oak", "12 Oak"),
        (" ", " ", "ST ", ""): ("12 Oak ST ", "12 Oak ST "),
        ("", "", "ST", "W"): ("12 Oak ST W", "12 Oak ST W"),
        ("HWY", "", "", ""): ("12 Oak HWY", "12 Oak HWY"),
        ("", "N", "ST", ""): ("12 N Oak ST", "12 N Oak ST"),
        ("", "N", "ST", "W"): (None, None),
        ("HWY", "", "ST", ""): (None, None),
        (None, None, "ST", None): (None, "12 Oak ST"),
        (None, None, "", None): (None, "12 Oak "),
        ("", None, "ST", ""): (None, None),
    }
    assert searches(spark, expected) == expected


def test_searchable_combination_counts_in_strict_and_null_aware_modes(spark):
    search_texts = searches(spark, product([None, "", "X"], repeat=4)).values()
    assert [
        sum(pair[mode] is not None for pair in search_texts) for mode in (0, 1)
    ] == [7, 24]


def test_cleaning_and_encoding(spark):
    cleaned_df = spark.range(1).select(
        text.sanitize_address(lit("12-B O'Hara St.\n#4 1/2é")),
        text.clean_notice(lit("a\\" + "u00a0b\xa0c café\x07\t⚡ ")),
        text.request_url("https://example.invalid/?q=", lit("a b&c=*~ñ")),
    )
    expected = (
        "12B OHara St.\n4 12",
        "a bc caf\t ",
        "https://example.invalid/?q=a+b%26c%3D*%7E%C3%B1",
    )
    assert tuple(cleaned_df.first()) == expected


def test_outcome_classification(spark):
    expected = {
        notices_body("a", "b"): ("ok", "b"),
        notices_body(""): ("ok", ""),
        '{"Items":[{"message":1,"message":"last"}]}': ("ok", "last"),
        notices_body(): ("empty", NO_UPDATE),
        notices_body("a", None): ("partial", RETRIEVAL_ERROR),
        notices_body("a", 5, "b"): ("partial", RETRIEVAL_ERROR),
        notices_body(None, "b"): ("error", RETRIEVAL_ERROR),
        notices_body({"text": "a"}): ("error", RETRIEVAL_ERROR),
        '{"items":[]}': ("error", RETRIEVAL_ERROR),
        '{"Items":{}}': ("error", RETRIEVAL_ERROR),
        "<html>": ("error", RETRIEVAL_ERROR),
    }
    log_df = frame(
        spark,
        [call(call_id, body, body) for call_id, body in enumerate(expected)],
        STATUS_LOG_SCHEMA,
    )
    assert {
        row[0]: row[1:]
        for row in values(
            get_latest_statuses(log_df), "premise_id", "outcome", "status"
        )
    } == expected


def test_latest_json_response_is_used_despite_schema_mismatch(spark):
    calls = [
        *(
            call(1, "tie", notices_body("lower id"), 5),
            call(2, "tie", notices_body("higher id"), 5),
        ),
        *(call(3, "tie", notices_body("older"), 4), call(4, "tie", "<html>", 6)),
        *(call(5, "misshapen", notices_body("fine"), 1), call(6, "misshapen", "{}", 2)),
    ]
    statuses = values(
        get_latest_statuses(frame(spark, calls, STATUS_LOG_SCHEMA)),
        "premise_id",
        "status",
    )
    assert set(statuses) == {("tie", "higher id"), ("misshapen", RETRIEVAL_ERROR)}


@pytest.mark.parametrize("broadcast_limit", [2**20, 0])
def test_truncated_json_bodies_are_skipped(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    truncated = notices_body("cut off")[:-2]
    calls = [
        call(1, "once", notices_body("whole")),
        call(2, "once", truncated, 1),
        call(3, "once", "Busy", 2),
    ]
    calls += [
        call(4, "never", truncated),
        call(5, "never", None),
        call(6, "always", notices_body("fine")),
    ]
    log_df = frame(spark, calls, STATUS_LOG_SCHEMA)
    latest_df = get_latest_statuses(log_df)
    statuses = values(latest_df, "premise_id", "status")
    assert statuses == {
        ("once", "whole"): 1,
        ("never", RETRIEVAL_ERROR): 1,
        ("always", "fine"): 1,
    }
    assert values(
        dead_letters([LookupDemand(STATUS, latest_df, latest_df, log_df)]),
        "lookup_key",
        "calls",
    ) == {("never", 2): 1}


def test_non_object_items_keep_their_position(spark):
    body = premises_body(None, "text", premise("007", streetNumber=12, address="12-B"))
    log_df = frame(
        spark,
        [call(1, "12 Oak", body), call(2, "12 Oak", "{}", minute=1)],
        PREMISE_LOG_SCHEMA,
    )
    premises = values(
        explode_premises(get_latest_answers(log_df)),
        "pos",
        "premise_id",
        "street_number",
        "address",
    )
    assert set(premises) == {
        (0, None, None, None),
        (1, None, None, None),
        (2, "007", "12", "12B"),
    }


@pytest.mark.parametrize("kind", KINDS, ids=lambda kind: kind.name)
def test_worker_and_parser_accept_the_same_bodies(spark, kind):
    edge_cases = [
        "NaN",
        "[1,]",
        "1,2",
        "01",
        '{"a":"\t"}',
        "{}{}",
        '{"a":1,"a":2}',
        "\n{}\n",
        "1e999",
        "-",
        "true",
    ]
    bodies = [
        *MALFORMED_BODIES,
        *WRONG_SCHEMA_BODIES,
        *edge_cases,
        premises_body(),
        notices_body(),
    ]
    worker = Worker(kind, CallPolicy(max_attempts=1))
    expected = {
        (body, worker.ask(lambda body=body: body)[2] is None) for body in bodies
    }
    parsed_df = parse_bodies(frame(spark, list(zip(bodies)), "body string"), kind)
    assert set(values(parsed_df, "body", "accepted")) == expected


def test_csv_round_trip_preserves_arbitrary_text(spark):
    rng, lines = Random(4), []
    records = [
        tuple(
            "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(4)))
            for _ in ADDRESS_SCHEMA
        )
        for _ in range(300)
    ]
    for fields in records:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        lines.append((0, "a.csv", buffer.getvalue().removesuffix("\r\n")))
    parsed_df = split_lines(frame(spark, lines, FILE_LINES_SCHEMA)).filter(
        "well_formed"
    )
    assert values(parsed_df, *ADDRESS_SCHEMA.names) == Counter(records)


def test_csv_lines_are_parsed_or_rejected_with_reason(spark):
    def make_line(name="Oak", latitude="1"):
        return f",,{name},ST,,,Alder,QX,00101,12,12 Oak ST,{latitude},2"

    expected = {
        make_line(' 5" Pipe '): (' 5" Pipe ', Decimal(1), None),
        make_line('"Oak, ""Old"""', ""): ('Oak, "Old"', None, None),
        make_line('""', "-0.000000005"): ("", Decimal("-0.00000001"), None),
        make_line(latitude="+090.000"): ("Oak", Decimal(90), None),
        make_line('"Oak'): (None, None, "malformed"),
        make_line('"Oak"s'): (None, None, "malformed"),
        make_line("Oak,Elm"): (None, None, "malformed"),
        make_line('"' + 'x""' * 20_000 + '"', "north"): (None, None, "too_long"),
        make_line(latitude="90." + "0" * 50 + "1"): (None, None, "bad_coordinate"),
        make_line(latitude='"1,5"'): (None, None, "bad_coordinate"),
        None: (None, None, "malformed"),
    }
    lines_df = frame(
        spark,
        [(0, "a.csv", raw) for raw in [*expected, ",".join(ADDRESS_SCHEMA.names)]],
        FILE_LINES_SCHEMA,
    )
    parsed = values(
        parse_lines(lines_df), "line_text", "street_name", "latitude", "reject_reason"
    )
    assert {row[0]: row[1:] for row in parsed} == expected


def test_numeric_literals_in_search_responses_are_preserved(spark):
    numbers = [
        "12",
        "12.50",
        "12.0",
        "1e2",
        "1.5E-3",
        "-0",
        "-7",
        "0.10",
        "9" * 38,
        "9" * 45,
    ]
    expected = {f" {number}\n": number for number in numbers}
    expected |= dict.fromkeys(
        ["01.5", "1.", "1e", "-", "1.5.5", "1.5x", "\x0b1.5"], "malformed"
    )
    expected |= {r'"a\":1.50,"': 'a":1.50,', '":1.50,"': ":1.50,"}
    bodies = [
        (literal, '{"body":{"Items":[{"streetNumber":' + literal + "}]}}")
        for literal in expected
    ]
    parsed_df = parse_bodies(frame(spark, bodies, "sent string, body string"), PREMISE)
    result_df = parsed_df.selectExpr(
        "sent", "IF(is_json, items[0].streetNumber, 'malformed') AS number"
    )
    assert values(result_df) == Counter(expected.items())
