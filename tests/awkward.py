"""Small test tables in which nearly every row is an edge case. All data, including the corrupted text, is synthetic.

Values are sampled from short lists to produce duplicate keys and tied timestamps, and one hot key in each table holds
a third of its rows.
"""

import csv
import io
import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from porchlight.schemas import ADDRESS_SCHEMA
from tests.support import START, notices_body, premises_body

CITIES = [
    "Varnmoor",
    "Varnmoor",
    "VARNMOOR",
    "varnmoor ",
    " Varnmoor",
    "Quillhaven",
    "Tessavy Cove",
    "Peña Sorvida",
]
CITIES += [
    "O'Drummel",
    "Vanrmoor",
    "Pena Sorvida",
    "a/b=c%20",
    "X" * 300,
    "\t",
    "",
    "  ",
    None,
]
ZIPS = ["00101", "00101", "00101", "00102", "101", "00101 ", "", None]
NUMBERS = ["1", "1", "1", "2", "3", "4", "007", "12-B", "5\n", "1234567890", "", None]
NAMES = ["Oak", "Oak", "Oak", "OAK", "Élm & Ash", "", None]
PREMISES = [
    *["0000"] * 12,
    *(f"{number:04d}" for number in range(1, 21)),
    "1",
    "a b/*~é",
    "",
    None,
]
MESSAGES = [
    "Power is off",
    "POWER IS OFF until 10:00",
    "power\xa0is off",
    "power" + "\\" + "u00a0is off ⚡",
]
MESSAGES += [
    "Restored\x07",
    'Say "hi"\r\n',
    "",
    " ",
    "\xa0",
    "Error in the café",
    "x" * 1001,
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>Busy</html>",
    '{"Items":[',
    '{"Items":[]} trailing',
    '{"Items":[]}]',
    "{'Items':[]}",
]
WRONG_SCHEMA_BODIES = [
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    '{"Items":null}',
    '{"Items":{}}',
    '{"body":"{}"}',
    '[{"Items":[]}]',
]
POINTS = [
    (None, "1"),
    ("0", "0"),
    ("0", "0.001"),
    ("-137", "36"),
    ("90", "10"),
    ("90", "-70"),
    ("-0.0001", "-0.0001"),
]
POINTS += [("10", "179.9995"), ("10", "-179.9995"), ("0.00000001", "0")]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    draw = Random(seed)
    searches = [
        f"{number} {name}{suffix}"
        for number in "1234"
        for name in ("Oak", "OAK")
        for suffix in ("", " ST")
    ]
    statuses = [
        "",
        "",
        "",
        " ",
        None,
        "ERROR: x",
        "error",
        "old",
        "The POWER IS OFF",
        'power is off\n"é"',
    ]
    return {
        "addresses": [
            {"address_id": 3 * i - 20, **_random_address(draw)} for i in range(400)
        ],
        "address_worklist": [
            {
                "object_id": 7 * i,
                **_random_address(draw),
                "status": draw.choice(statuses),
                "changed_at": _random_past_timestamp(draw),
            }
            for i in range(300)
        ],
        "account_cache": [_random_account(draw, 2**53 + 2 * i + 1) for i in range(80)],
        "premise_responses": _log(
            draw,
            110,
            [*searches, *["1 Oak ST"] * 9, "1 Oak ", "None", None],
            _random_search_body,
        ),
        "status_responses": _log(
            draw, 500, PREMISES[:-9] + PREMISES[-3:], _random_status_body
        ),
        "address_file_lines": [
            {
                "line_id": 2 * i,
                "file_name": f"part{i // 50}.csv",
                "line_text": _random_csv_line(draw),
            }
            for i in range(200)
        ],
        "message_labels": [
            {
                "label_id": i,
                "message": draw.choice([*MESSAGES, None]),
                "phase": draw.choice(["off", "warning", None]),
            }
            for i in range(40)
        ],
        "postal_areas": [
            {"zip_code": "00101", "city": "Varnmoor", "county": "North"},
            {"zip_code": "00102", "city": "Peña Sorvida", "county": "South"},
            {"zip_code": "00103", "city": "Varnmoor", "county": "South"},
        ],
    }


def _random_city(draw: Random) -> str | None:
    return draw.choice(CITIES[:9] if draw.random() < 0.6 else CITIES)


def _random_past_timestamp(draw: Random) -> datetime:
    return datetime(2023, 12, draw.randint(1, 3), microsecond=123456)


def _random_address(draw: Random) -> dict:
    parts = {
        "prefix_type": "",
        "prefix_direction": "",
        "street_type": draw.choice(["ST", ""]),
        "suffix_direction": "",
    }
    if draw.random() < 0.3:
        parts = {
            name: draw.choice([None, "", " ", "N", "ST ", "TOO LONG"]) for name in parts
        }
    number = draw.choice(NUMBERS)
    name = draw.choice(NAMES)
    nearby_point = (
        f"{36 + draw.randint(-12, 12) / 1000:.3f}",
        f"{-137 + draw.randint(-12, 12) / 1000:.3f}",
    )
    point = draw.choice(POINTS) if draw.random() < 0.3 else nearby_point
    return {
        **parts,
        "street_number": number,
        "street_name": name,
        "unit_number": draw.choice(["", "2", None]),
        "city": _random_city(draw),
        "state": "QX",
        "zip_code": draw.choice(ZIPS),
        "full_address": draw.choice(
            [
                *(
                    f"{number} {name}{suffix}"
                    for suffix in ("", " ", "  ST #2", ', "rear"')
                ),
                "",
                None,
            ]
        ),
        **{
            axis: value and Decimal(value)
            for axis, value in zip(("latitude", "longitude"), point)
        },
    }


def _random_account(draw: Random, object_id: int) -> dict:
    return {
        "object_id": object_id,
        "address": draw.choice(["1 OAK", "2 OAK ST 2", "1 OAK REAR", "AB", "", None]),
        "street_number": draw.choice(NUMBERS),
        "city": _random_city(draw),
        "zip": draw.choice(ZIPS),
        "premise_id": draw.choice(PREMISES[:14] + PREMISES[17:]),
        "service_type": draw.choice(["GAS", None]),
        "status": draw.choice(
            [*MESSAGES, "No Update Available", "\tNo Update Available", None]
        ),
        "changed_at": _random_past_timestamp(draw),
    }


def _log(draw: Random, size: int, keys: list, body_factory) -> list[dict]:
    # Cluster calls around midnight, the report boundaries, and an hour that daylight saving skips in some time zones.
    burst_times = [
        START,
        *(datetime(2024, 1, day) for day in (10, 13, 15)),
        datetime(2024, 3, 10, 2, 30),
    ]
    calls = []
    for response_id in draw.sample(range(10 * size), size):
        key = draw.choice(keys)
        offset = timedelta(
            minutes=draw.randint(-25, 25), microseconds=draw.choice([0, 0, 1])
        )
        fetched_at = draw.choice(burst_times) + offset
        calls.append(
            {
                "response_id": response_id,
                "search_address": key,
                "premise_id": key,
                "fetched_at": fetched_at,
                "logged_at": fetched_at
                + timedelta(hours=draw.choice([0, 0, 0, 0, -30, 2, 2.001, 2000])),
                "attempt": draw.randint(1, 4),
                "http_status": draw.choice([200, 503, None]),
                "latency_ms": draw.choice([draw.randint(1, 900), None]),
                "body": draw.choice(
                    [
                        draw.choice(MALFORMED_BODIES),
                        draw.choice(MALFORMED_BODIES + WRONG_SCHEMA_BODIES),
                        body_factory(draw),
                        body_factory(draw),
                    ]
                ),
            }
        )
    return calls + draw.choices(calls, k=size // 5) + calls[:1] * (size // 2)


def _random_search_body(draw: Random) -> str:
    def random_item():
        fields = {
            "pId": draw.choice([*PREMISES, 1]),
            "address": draw.choice(
                [
                    *(
                        f"{n} OAK{suffix}"
                        for n in "1234"
                        for suffix in ("", " ST", " st #2", "\né")
                    ),
                    None,
                ]
            ),
            "streetNumber": draw.choice(["1", 1, "2", None]),
            "city": _random_city(draw),
            "zip": draw.choice([*ZIPS, 101]),
            "serviceType": draw.choice(["GAS", "GAS", "GAS AND ELECTRIC", None]),
            "Extra": [],
        }
        return {name: value for name, value in fields.items() if draw.random() < 0.95}

    return premises_body(
        *(
            draw.choice([None, 5, [], {}, *[random_item()] * 20])
            for _ in range(draw.choice([0, 3, 9, 20]))
        )
    )


def _random_status_body(draw: Random) -> str:
    if draw.random() < 0.1:
        return json.dumps(
            {
                "Items": draw.sample(
                    [{"message": "a"}, None, "a", {}, {"message": 5}, {"message": []}],
                    2,
                )
            }
        )
    return notices_body(
        *draw.choices([*MESSAGES, None], k=draw.randint(0, 2))
    ) + draw.choice(["", " \n"])


def _random_csv_line(draw: Random) -> str | None:
    fields = {
        **_random_address(draw),
        "street_name": draw.choice(["Oak", " Oak ", 'The "Oak"', "a\\b", "#1", "a\nb"]),
    }
    if draw.random() < 0.4:
        edge_cases = [
            "90",
            "+90.000",
            "90.000000000001",
            "-0.000000005",
            "1.234567894999",
            "007.5",
            "1e1",
            ".5",
            "1,5",
            " 1",
        ]
        fields[draw.choice(["latitude", "longitude"])] = draw.choice(
            [*edge_cases, "north", "180.1"]
        )
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=draw.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerow(fields[name] for name in ADDRESS_SCHEMA.names)
    line = buffer.getvalue().removesuffix("\r\n")
    malformed_lines = [None, "", f"{line},", f'"{line}', line.partition(",")[2]]
    return draw.choice([*[line] * 20, ",".join(ADDRESS_SCHEMA.names), *malformed_lines])
