"""The reports at the exact limits of their rules, on cases worked out by hand."""

from datetime import timedelta
from decimal import Decimal

import pytest

from porchlight.plans.accounts import queries as accounts
from porchlight.plans.monitoring import queries as monitoring
from porchlight.plans.outages import queries as outages
from porchlight.plans.worklist import queries as worklist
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

OFF = notices_body("The power is off")
WARNED = notices_body("A shutoff is possible")
QUIET = notices_body()


def at(minute: float):
    return START + timedelta(minutes=minute)


def log(*calls: tuple) -> list[dict]:
    """Calls given as key, body and minute."""
    return [call(number, *fields) for number, fields in enumerate(calls)]


@pytest.fixture
def run(spark, tmp_path):
    def result(query, **tables):
        return sorted(
            values(
                query(spark, write_tables(tmp_path / query.__name__, **tables))
            ).elements()
        )

    return result


def test_a_call_exactly_a_minute_earlier_no_longer_adds_to_the_load(run):
    searches = log(("a", None, 59), ("a", None, 59.5), ("a", None, 60))
    statuses = log(("1", None, 60), ("1", None, 61)) * 2
    peaks = run(
        monitoring.peak_request_rate,
        premise_responses=searches,
        status_responses=statuses,
    )
    assert peaks == [(at(0), 2, 2, at(59.5)), (at(60), 3, 3, at(60))]


def test_congestion_needs_five_calls_three_tenths_failed_and_no_gap(run):
    quarters = {0: (10, 3), 15: (5, 5), 30: (4, 4), 45: (5, 2), 75: (5, 2), 90: (11, 3)}
    calls = [
        (None, body, start)
        for start, (size, failed) in quarters.items()
        for body in [None] * failed + ["{}"] * (size - failed)
    ]
    periods = run(monitoring.congestion_periods, status_responses=log(*calls))
    assert periods == [
        (at(0), at(30), 15, 8),
        (at(45), at(60), 5, 2),
        (at(75), at(90), 5, 2),
    ]


def test_the_course_of_one_premises_outages(run):
    readings = [
        (WARNED, 0),
        (OFF, 60),
        (None, 90),
        (OFF, 120),
        (QUIET, 180),
        (OFF, 10_049),
        ("{}", 10_050),
    ]
    tables = {
        "status_responses": log(*(("1", *reading) for reading in readings)),
        "account_cache": [account(1, "1"), account(2, "1", "BIRCH"), account(3, "2")],
    }
    spells = [("1", 1, at(60), at(180), 2.0, 2), ("1", 2, at(10_049), None, None, 1)]
    assert run(outages.outage_spells, **tables) == spells
    assert run(outages.outage_advance_notice, **tables) == [("1", 2, 1, 1.0)]

    hourly = run(outages.outage_hourly_by_city, **tables)
    assert hourly == [
        ("ALDER", at(60 * hour), 2, int(hour in (1, 2, 168))) for hour in range(169)
    ]
    half = pytest.approx((2 + 31 / 60) / 2)
    assert run(outages.outage_reliability_by_city, **tables) == [
        ("ALDER", 2, 1, 1.0, half, half)
    ]


def test_a_success_exactly_two_days_old_is_still_fresh(run):
    limit, check = 5 * 1440, 7 * 1440
    attempts = [(OFF, limit - 1), (None, limit - 1), ("{}", check), (OFF, check + 1)]
    calls = log(("fresh", QUIET, limit), *(("stale", *attempt) for attempt in attempts))
    cache = [
        account(1, "fresh"),
        account(2, "stale"),
        account(3, "stale"),
        account(4, "unasked"),
    ]
    stale = run(accounts.stale_accounts, status_responses=calls, account_cache=cache)
    assert stale == [("stale", 2, at(limit - 1), 1), ("unasked", 1, None, 0)]


def test_only_a_listed_house_with_power_breaks_a_range(run):
    houses = [
        ("2", True),
        ("010", True),
        ("10", False),
        ("11-B", False),
        ("30", True),
        ("31", False),
        ("100", True),
    ]
    rows = [
        address(n, number, status="Power is OFF" if off else None)
        for n, (number, off) in enumerate(houses)
    ]
    ranges = run(outages.outage_street_ranges, address_worklist=rows)
    assert ranges == [("ALDER", "OAK ST", 2, 30, 3), ("ALDER", "OAK ST", 100, 100, 1)]


def test_cells_touch_at_corners_and_are_counted_downwards_from_zero(run):
    points = [("0.00199999", "1"), ("-0.002", "1.002"), ("-0.00400001", "1.002")]
    rows = [
        address(
            number,
            status="power is off",
            latitude=Decimal(latitude),
            longitude=Decimal(longitude),
        )
        for number, (latitude, longitude) in enumerate(points)
    ]
    assert [area[:3] for area in run(outages.outage_areas, address_worklist=rows)] == [
        (0, 2, 2),
        (2, 1, 1),
    ]


def test_an_outage_behind_the_first_match_is_reported(run):
    hidden = run(
        worklist.hidden_address_outages,
        addresses=[address(1), address(2, name="Elm")],
        premise_responses=log(
            (
                "12 Oak ST",
                premises_body(premise("gas"), premise("dark"), premise("dark")),
            ),
            ("12 Elm ST", premises_body(premise("dark"), premise("gas"))),
        ),
        status_responses=log(("gas", WARNED), ("dark", OFF)),
    )
    assert hidden == [(1, "A shutoff is possible", 1)]
