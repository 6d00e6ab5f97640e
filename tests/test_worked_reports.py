"""Report tests on small synthetic inputs with hand-computed results, covering ties, nulls and boundary values."""

import json
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import avg

from porchlight import catalog
from porchlight.functions.status import NO_UPDATE, is_warning
from porchlight.functions.text import clean_notice
from porchlight.plans.defaults import RUN_TIME
from porchlight.sources.dataset import Dataset
from tests.support import (
    START,
    account,
    address,
    call,
    notices_body,
    premise,
    premises_body,
    values,
    write_tables,
)

OAK = "12 Oak ST"
POSTAL_AREAS = [
    {"zip_code": "00101", "city": "Alder", "county": "North"},
    {"zip_code": "00202", "city": "Birch", "county": "North"},
]


@pytest.fixture
def report(spark, tmp_path):
    """Return a helper that runs an entry point on the given tables and checks the selected columns (default: all)."""

    def assert_report_rows(name, expected, columns="", **tables):
        result_df = catalog.entry_points()[name](
            spark, write_tables(tmp_path / name, **tables)
        )
        assert values(result_df, *columns.split()) == Counter(expected)

    return assert_report_rows


def at(offset_minutes):
    return START + timedelta(minutes=offset_minutes)


def make_coordinates(latitude, longitude):
    return {"latitude": Decimal(latitude), "longitude": Decimal(longitude)}


def answer(*candidates, search=OAK, number=1):
    return call(number, search, premises_body(*candidates))


def test_address_quality_issues(report):
    valid_coordinates = make_coordinates(90, -180)
    rows = [
        address(1, city="alder ", unit_number="x" * 10, **valid_coordinates),
        address(2, city=" ", zip_code=None, **valid_coordinates),
        address(3, city=" Alder", **make_coordinates(0, 1)),
        address(4, zip_code="00202", **make_coordinates(0, 0)),
        address(5, number=" ", street_type=None, **make_coordinates("90.00000001", 0)),
        address(6, unit_number="x" * 11, **valid_coordinates),
    ]
    issues_by_id = {
        2: ["blank_city", "unknown_zip"],
        3: ["unknown_city"],
        4: ["zip_of_other_city", "bad_point"],
        5: ["null_component", "no_number_or_name", "bad_point"],
        6: ["too_long"],
    }
    expected = [
        (address_id, issue)
        for address_id, issues in issues_by_id.items()
        for issue in issues
    ]
    report(
        "address_quality_issues", expected, addresses=rows, postal_areas=POSTAL_AREAS
    )


def test_address_shape_coverage_and_null_repair(report):
    null_components = dict.fromkeys(
        ("prefix_type", "prefix_direction", "suffix_direction")
    )
    rows = [
        address(1, city=None),
        address(2, prefix_type=" ", street_number=None),
        address(3, **null_components),
        address(4, prefix_type=None),
        address(5, prefix_type=None, prefix_direction="N", suffix_direction="S"),
    ]
    shapes = [
        ("BBVB", 2, 1, 1),
        ("NNVN", 1, 0, 1),
        ("NBVB", 1, 0, 0),
        ("NVVV", 1, 0, 0),
    ]
    report("address_shape_coverage", shapes, addresses=rows)
    repaired = [
        (1, "", OAK, False),
        (2, " ", None, False),
        (3, "", OAK, True),
        (4, "", OAK, True),
    ]
    repaired.append((5, "", None, False))
    report(
        "address_null_repair",
        repaired,
        "address_id prefix_type search_address recovered",
        addresses=rows,
    )


def test_duplicate_addresses(report):
    rows = [
        address(7),
        address(3, full_address=" 12  OAK st", city=" alder"),
        address(4, full_address="12 Oak ST 1"),
        address(5, city=None, zip_code=""),
        address(6, city=" ", zip_code=None),
        address(8, full_address=None),
        address(9, full_address=" "),
    ]
    report(
        "duplicate_addresses",
        [(3, 3, 2), (7, 3, 2), (5, 5, 2), (6, 5, 2)],
        addresses=rows,
    )


def test_candidate_validation(report):
    candidates = [
        premise("fits", address="!" + "A" * 254, serviceType=""),
        premise("long", address="A" * 255, serviceType=" " * 11),
        premise(None, serviceType="GAS"),
        premise("unlogged"),
    ]
    expected = [
        (OAK, 1, "address", "too_long", 255),
        (OAK, 1, "service_type", "too_long", 11),
        (OAK, 1, "status", "too_long", 1001),
        (OAK, 2, "premise_id", "missing", None),
        (OAK, 3, "service_type", "missing", None),
    ]
    statuses = [
        call(1, "fits", notices_body("é" + "x" * 1000)),
        call(2, "long", notices_body("x" * 1001)),
    ]
    report(
        "candidate_validation",
        expected,
        premise_responses=[answer(*candidates)],
        status_responses=statuses,
    )


def test_unmatched_address_reports(report):
    tables = {
        "addresses": [
            address(1),
            address(2, city="Alder "),
            address(3, city=" ", street_type=None),
            address(4, street_type=None),
            address(5, name="Down"),
            address(6, name="Empty"),
            address(7, zip_code="00999"),
            address(8, name="Unasked"),
            address(9, zip_code=None),
        ],
        "premise_responses": [
            answer(premise("a"), premise("b", city=None)),
            call(2, "12 Down ST", '{"body": {}}'),
            answer(premise("c"), search="12 Empty ST", number=3),
            answer(search="12 Empty ST", number=4),
        ],
    }
    rejected = [(1, 1, None), (2, 0, "ALDER"), (2, 1, None), (7, 1, None), (9, 1, None)]
    report("out_of_scope_candidates", rejected, "address_id pos cand_city", **tables)
    reasons = [
        "other_city",
        "blank_city",
        "no_search_address",
        "no_valid_response",
        "no_candidates",
    ]
    unmatched = [*enumerate(reasons, start=2), (8, "no_valid_response")]
    report("unmatched_addresses", unmatched, "address_id reason", **tables)
    report("match_funnel_by_city", [("ALDER", 8, 7, 5, 4, 3, 1, 3 / 8)], **tables)


def test_discovered_extra_units(report):
    units = [
        premise("gas", address="12 OAK ST 1"),
        premise("electric", address="12 OAK ST 1"),
        premise(None, address="12 OAK ST 2"),
        premise("nameless", address=None),
        premise("next door", address="14 OAK ST", streetNumber="14"),
        premise("namesake", city="BIRCH", address="12 OAK ST 3"),
    ]
    report(
        "discovered_extra_units",
        [("ALDER", OAK, 1, 2, 3, 1)],
        addresses=[address(1), address(2, name="Elm"), address(3, name="Elm")],
        premise_responses=[
            answer(*units),
            answer(*units, search="12 Elm ST", number=2),
        ],
    )


def test_best_premise_match(report):
    candidates = [
        premise(None),
        premise("elsewhere", city="BIRCH"),
        premise("first", zip_code="00202", address="12 OAK ST A"),
        premise("same zip", address="12 OAK ST B"),
        premise("later", address="12 OAK ST C"),
    ]
    rows = [
        address(1),
        address(2, zip_code=None),
        address(3, full_address="12 Oak St #c"),
    ]
    rows.append(address(4, full_address=None))
    expected = [(1, "same zip", 2), (2, "first", 2), (3, "later", 0)]
    tables = {"addresses": rows, "premise_responses": [answer(*candidates)]}
    report("best_premise_match", expected, "address_id premise_id distance", **tables)


def test_account_geocoding(report):
    rows = [
        address(1, **make_coordinates(0, 0)),
        address(2, **make_coordinates(2, 2)),
        address(3, **make_coordinates(3, 3)),
        address(4, number="14", **make_coordinates(-90, 180)),
        address(5, name="Elm"),
    ]
    responses = [
        answer(
            premise("12"),
            premise("14", streetNumber="14"),
            premise("bare", streetNumber=None),
        ),
        answer(premise("14", streetNumber="14"), search="14 Oak ST", number=2),
        answer(premise("lost"), search="12 Elm ST", number=3),
    ]
    expected = [
        ("12", 2, 2, 2, True),
        ("14", 4, -90, 180, True),
        ("bare", 2, 2, 2, False),
        ("lost", *[None] * 4),
    ]
    report("account_geocoding", expected, addresses=rows, premise_responses=responses)


def test_candidate_churn(report):
    log = [
        call(
            4,
            OAK,
            premises_body(premise("b"), premise("c"), premise("c"), premise(None)),
            5,
        ),
        *[call(3, OAK, premises_body(premise("b"), premise("a")), 5)] * 2,
        call(9, OAK, premises_body(premise("a"), premise("b")), 0),
        call(5, OAK, "<html>", 6),
        call(6, OAK, premises_body(), 7),
    ]
    expected = [
        (4, "a", "removed"),
        (4, "c", "added"),
        (6, "b", "removed"),
        (6, "c", "removed"),
    ]
    report(
        "candidate_churn",
        expected,
        "response_id premise_id change",
        premise_responses=log,
    )


def test_duplicate_account_report(report):
    rows = [
        account(2, "agree", city="alder ", status=None),
        account(1, "agree", zip="00101"),
        account(3, "differ", zip="", status="a"),
        account(4, "differ", zip="00101", status="A"),
        account(5, "alone"),
        account(6, None),
        account(7, None),
    ]
    expected = [("agree", 2, 1, 0, 1, 1, 1, False), ("differ", 2, 3, 0, 1, 2, 2, True)]
    report("duplicate_account_report", expected, account_cache=rows)


def test_refresh_changes(report):
    rows = [
        account(1, "tab", status=f"\t{NO_UPDATE}"),
        account(2, "reset", city=None, status=None),
        account(3, "twice", status="new"),
        account(4, "twice"),
        account(5, "failed"),
        account(6, "padded", status="new "),
    ]
    messages = {
        "tab": [],
        "reset": [],
        "twice": ["new"],
        "failed": ["new", None],
        "padded": ["new"],
    }
    log = [
        call(n, key, notices_body(*notices))
        for n, (key, notices) in enumerate(messages.items())
    ]
    expected = [("reset", None, NO_UPDATE), ("padded", "new ", "new")]
    report(
        "refresh_changes",
        expected,
        "premise_id old_status new_status",
        account_cache=rows,
        status_responses=log,
    )


def test_worklist_sync(report):
    worklist_rows = [
        address(10, status="older"),
        address(12, status="tied", changed_at=at(1)),
        address(11, status=None, changed_at=at(1), city="ALDER "),
        address(13, name="Elm", zip_code=None, status="unmatched"),
    ]
    master_rows = [address(1), address(2), address(3, name="Elm", zip_code=None)]
    expected = [(1, "", RUN_TIME, None), (2, None, at(1), 11), (3, None, at(1), 11)]
    columns = "object_id status changed_at previous_object_id"
    report(
        "worklist_sync",
        expected,
        columns,
        addresses=master_rows,
        address_worklist=worklist_rows,
    )


def test_lookup_health_hourly(report):
    log = [
        *[call(1, None, None, latency_ms=10)] * 2,
        call(2, "1", "", attempt=2, latency_ms=21),
        call(3, "1", premises_body()),
        call(4, "1", notices_body(), 59.99, logged_at=at(500), http_status=500),
        call(5, "1", notices_body(), 60),
    ]
    expected = [
        ("status", at(0), 4, 1, 1, 1, 1, 1, 15.5),
        ("status", at(60), 1, 0, 0, 0, 0, 1, None),
    ]
    report("lookup_health_hourly", expected, status_responses=log)


def test_response_shape_drift(report):
    body = json.dumps(
        {
            "Items": [
                {"b": None, "a": 1},
                {"a": {"nested": 1}, "b": 2},
                {"a": 1, "B": 2},
                {},
                None,
                7,
            ]
        }
    )
    log = [*[call(1, None, body, 5)] * 2, call(2, "1", notices_body("x"), 1440)]
    monday = date(2024, 1, 8)
    tuesday = date(2024, 1, 9)
    shapes = [
        (monday, "a,b", 2, at(5)),
        (monday, "B,a", 1, at(5)),
        (monday, "", 1, at(5)),
    ]
    shapes.append((tuesday, "message", 1, at(1440)))
    report(
        "response_shape_drift",
        [("status", *shape) for shape in shapes],
        status_responses=log,
    )


def test_hot_lookup_keys(report):
    keys = [*["hot"] * 4, *map(str, range(1996)), None, None]
    log = [call(n, key, None) for n, key in enumerate(keys)]
    report(
        "approx_hot_lookup_keys",
        [("status", "hot", 4, 2000)],
        status_responses=[*log, *[log[9]] * 9],
    )


def test_daily_premises(report):
    rows = [
        account(1, "a"),
        account(2, "a", city="BIRCH"),
        account(3, "b", city="alder "),
        account(4, "c", city=" "),
    ]
    lookups = [
        ("a", 0),
        ("a", 1439),
        ("b", 1440),
        ("c", 1440),
        ("uncached", 2880),
        ("a", 4320),
    ]
    log = [call(n, key, None, minute) for n, (key, minute) in enumerate(lookups)]
    expected = [
        ("ALDER", date(2024, 1, day), 1, running_total)
        for day, running_total in ((8, 1), (9, 2), (11, 2))
    ]
    report("approx_daily_premises", expected, account_cache=rows, status_responses=log)


def test_status_rollup(report):
    rows = [
        account(1, "off", zip="00101"),
        account(2, "off", city="BIRCH", zip="00202"),
        account(3, "quiet", city="alder ", zip="00101"),
        account(4, "other", city=None),
        account(5, "unlogged", city=None),
    ]
    messages = {"off": ["POWER IS OFF"], "quiet": [], "other": [""]}
    log = [
        call(n, key, notices_body(*notices))
        for n, (key, notices) in enumerate(messages.items())
    ]
    expected = [
        ("zip", "North", "ALDER", "00101", 2, 1, 0, 1, 0),
        ("city", "North", "ALDER", None, 2, 1, 0, 1, 0),
        ("county", "North", None, None, 2, 1, 0, 1, 0),
        *(
            (level, None, None, None, 2, 0, 1, 0, 1)
            for level in ("zip", "city", "county")
        ),
        ("total", None, None, None, 4, 1, 1, 1, 1),
    ]
    report(
        "status_rollup",
        expected,
        account_cache=rows,
        status_responses=log,
        postal_areas=POSTAL_AREAS,
    )


def test_top_notices_by_city(report):
    messages = [["z"], ["z"], ["a"], ["B"], [""], [], [None]]
    rows = [account(n, str(n)) for n in range(len(messages))]
    log = [
        call(n, str(n), notices_body(*notices)) for n, notices in enumerate(messages)
    ]
    expected = [
        ("ALDER", 1, "z", 2, 0.4),
        ("ALDER", 2, "", 1, 0.2),
        ("ALDER", 3, "B", 1, 0.2),
    ]
    report("top_notices_by_city", expected, account_cache=rows, status_responses=log)


def test_only_active_warnings_count_as_advance_notice(report):
    warned = "A shutoff is possible."
    off = "Power is off."
    histories = {
        "restored": [off, "Power has been restored.", off],
        "cancelled": [warned, "The shutoff is cancelled.", off],
        "blank": [warned, " \t", off],
        "warned again": [
            warned,
            "The shutoff is called off.",
            warned,
            "Crews are on standby.",
            off,
        ],
    }
    readings = [
        (key, text, 60 * hour)
        for key, texts in histories.items()
        for hour, text in enumerate(texts)
    ]
    log = [
        call(n, key, notices_body(text), minute)
        for n, (key, text, minute) in enumerate(readings)
    ]
    expected = [
        *((key, 1, 1, None) for key in ("restored", "cancelled", "blank")),
        ("warned again", 1, 0, 2.0),
    ]
    report("outage_advance_notice", expected, status_responses=log)


def test_is_warning_matches_message_labels(spark, sample_dir):
    labels_df = (
        Dataset(spark, sample_dir)
        .table("message_labels")
        .dropna()
        .filter("length(message) > 40")
    )
    match_rates = dict(
        labels_df.groupBy("phase")
        .agg(avg(is_warning(clean_notice("message")).cast("int")))
        .collect()
    )
    assert match_rates.pop("warning") > 0.9 and max(match_rates.values()) < 0.1


def test_removes_unpaired_surrogates(report):
    # Keys are raw JSON-escaped messages, deliberately malformed; values are the expected cleaned text.
    cases = {
        r"high \ud83d": "high ",
        r"low \uDE00\ude00?": "low ?",
        r"pair \ud83d\ude00 \ud83d\ud83d\ude00\n": "pair  \n",
        r"escaped \\ud83d \\\ud83d.": r"escaped \ud83d \.",
        r"apart \\\ud83du00a0": r"apart \u00a0",
    }
    log = [
        call(n, str(n), f'{{"Items": [{{"message": "{message}"}}]}}')
        for n, message in enumerate(cases)
    ]
    report("classify_status", zip(cases.values()), "status", status_responses=log)
    report("parse_messages", zip(cases.values()), "message", status_responses=log)
