"""Small input tables covering edge cases. All rows, including the corrupted text, are synthetic."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

START_S = 1_729_900_800  # 2024-10-26, so the 12-day range spans a month boundary and two DST transitions.
END_S = START_S + 12 * 86_400

USERS = [
    "u7",
    "U7",
    "u7 ",
    " u7",
    "u70",
    "u7#1",
    'say "hi"',
    "a,b",
    "back\\slash",
    "007",
]
USERS += ["\u00fc", "u\u0308", "🛒", "～", ""]

# Contiguous windows, then a gap, an overlap, a rerun with the same drain time, and a reversed window.
RUNS = [
    (1, START_S, START_S + 200_000, START_S + 200_010),
    (2, START_S + 200_000, START_S + 400_500, START_S + 400_510),
    (3, START_S + 430_000, START_S + 700_000, START_S + 700_010),
    (4, START_S + 650_000, START_S + 900_000, START_S + 900_010),
    (5, START_S + 880_000, START_S + 900_000, START_S + 900_010),
    (7, START_S + 900_000, END_S, END_S + 10),
    (8, END_S, END_S - 100, END_S + 5_000),
]


def _get_batch_id(arrived_s: int) -> int:
    return next(
        (batch_id for batch_id, _, _, drained_s in RUNS if drained_s >= arrived_s), 99
    )


def _generate_spend_events(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(900):
        user = "u7" if rng.random() < 1 / 3 else rng.choice(USERS)
        peak_s = USERS.index(user) % 4 * 21_600
        epoch_s = (
            START_S
            + rng.randrange(12) * 86_400
            + (peak_s + int(rng.gauss(0, 9_000))) % 86_400
        )
        cents = rng.choice(
            [rng.randrange(2_000, 10_001)] * 20
            + [0, -550, 2_000, 3_000, 10_000, 10_001, 900_000]
        )
        rows.append(
            (
                user,
                epoch_s,
                Decimal(cents) / 100,
                epoch_s + rng.choice([0] * 9 + [7_199, 7_200, 99_999, -40]),
            )
        )
    rows += rng.sample(rows, 40)
    rows += [
        (user, epoch_s, spend + 1, arrived_s + 300_000)
        for user, epoch_s, spend, arrived_s in rows[:15]
    ]
    rows += [("u7", bound, Decimal(5), bound) for run in RUNS for bound in run[1:3]]
    rows += [
        ("u7", outlier_s, Decimal(9), START_S + 77)
        for outlier_s in (-1, -3_601, 0, 2_350_000_000, START_S * 1000)
    ]
    rows += [
        ("once", START_S + 5, Decimal("1.01"), START_S + 5),
        ("rich", START_S + 9, Decimal(10**9), START_S + 9),
    ]
    rows += [
        ("steady", START_S + hour * 3_600, Decimal("0.10"), START_S + hour * 3_600)
        for hour in range(1, 30)
    ]
    rows += [(None, START_S + 3, 1, START_S + 3), ("u7", None, 1, START_S + 4)]
    rows += [("u70", START_S + 6, None, END_S + 9_000)]
    rng.shuffle(rows)
    return [(*row, _get_batch_id(row[3])) for row in rows] + [
        ("u7", START_S + 50, Decimal(3), START_S + 60, 6)
    ]


def _generate_topic_messages(rng: random.Random, events: list[tuple]) -> list[tuple]:
    rows = []
    for index, (user, epoch_s, spend, arrived_s, _) in enumerate(
        sorted(events[:400], key=lambda row: row[3])
    ):
        fields = {
            "timestamp": epoch_s,
            "user_id": user,
            "spend": None if spend is None else float(spend),
        }
        event_json = json.dumps(fields)
        payloads = [event_json] * 12 + [
            json.dumps(dict(reversed(fields.items())), ensure_ascii=False, indent=1),
            json.dumps(fields | {"basket": {"spend": 1, "tags": ["}"]}}),
            json.dumps(
                fields | {"user_id": 42, "timestamp": str(epoch_s), "spend": "1.005"}
            ),
            json.dumps(fields | {"user_id": 4.2}),
            json.dumps(fields | {"spend": float("nan")}),
            event_json[:-4],
            event_json + "{}",
            f"[{event_json}]",
            "{}",
            "",
        ]
        payload = (
            b"\xff" + event_json.encode()
            if index % 97 == 0
            else rng.choice(payloads).encode()
        )
        rows.append(
            (
                index * 10,
                rng.choice(["spend"] * 8 + ["Spend", "other", "nobody"]),
                arrived_s,
                payload,
            )
        )
    return rows


def _generate_staged_lines(events: list[tuple]) -> list[tuple]:
    headers = [
        "timestamp,user_id,spend",
        'spend,note,"timestamp",user_id',
        "timestamp,user_id,spend,spend",
        "a,b,c",
    ]
    rows = []
    for file_id in range(24):
        batch_id, header = [1, 2, 3, 4, 7, 99][file_id // 4], headers[file_id % 4]
        csv_buffer = io.StringIO()
        for user, epoch_s, spend, _, _ in (row for row in events if row[4] == batch_id):
            values = {"timestamp": epoch_s, "user_id": user, "spend": spend}
            csv.writer(csv_buffer).writerow(
                values.get(name, "x") for name in next(csv.reader([header]))
            )
        edge_case_lines = [
            "",
            header,
            '1,"u,2',
            '1,u"7,2',
            "1,u7,2,3,4",
            " 1,u7,2",
            "1,u7,2e-1",
        ]
        lines = [header, *edge_case_lines, *csv_buffer.getvalue().splitlines()]
        rows += [
            (file_id, line_no, batch_id, line)
            for line_no, line in enumerate(lines, start=1)
        ]
    return rows + [(50, 2, 1, headers[0]), (50, 3, 1, "1,no header,2")]


def _generate_api_requests(rng: random.Random, events: list[tuple]) -> list[tuple]:
    time_inputs = [
        None,
        "-6h",
        " -1.5D ",
        "-1w 2d",
        "+90.9s",
        "2024-10-27",
        "2024-11-03T01:30:00-07:00",
        "20241101T080000Z",
    ]
    time_inputs += [
        "0",
        "-5",
        "9" * 18,
        "junk",
        "",
        "2024-02-30",
        "-2 Days, 1.5 hrs",
        "-1:02:03:04.9",
        "-:30",
    ]
    time_zones = [
        "America/Los_Angeles",
        "Europe/Berlin",
        "Asia/Kathmandu",
        "UTC",
        "europe/berlin",
        "+05:30",
        "",
        None,
    ]
    rows = []
    for request_id in range(400):
        user, epoch_s = rng.choice(events)[:2]
        lower_bound, upper_bound = (
            rng.choice([*time_inputs, str(epoch_s)]) for _ in range(2)
        )
        endpoint = rng.choice(["list", "hour", "sum", "sum", "dashboard", "SUM"])
        request_params = (
            rng.choice([user] * 8 + ["stranger", None]),
            lower_bound,
            rng.choice([upper_bound, "0m"]),
        )
        rows.append(
            (
                request_id,
                endpoint,
                *request_params,
                rng.randrange(START_S, END_S),
                rng.choice(time_zones),
            )
        )
    return rows


def _generate_store_cells(rng: random.Random, events: list[tuple]) -> list[tuple]:
    written_at = datetime(2024, 11, 3, 4, tzinfo=UTC)
    cells = {}
    for user, epoch_s, spend, _, _ in (row for row in events[:200] if None not in row):
        for family, time_s in (
            ("dcflist", epoch_s),
            ("dcfbhour", epoch_s // 3_600 * 3_600),
            ("dcfsum", END_S),
        ):
            for offset_s in rng.choice(
                [[0]] * 6 + [[], [0, 600], [0, 600.000001, 5_000]]
            ):
                cells[
                    f"{user}#{time_s}", family, written_at + timedelta(seconds=offset_s)
                ] = repr(float(spend) + 1e-13)
    for row_key in (
        "plain",
        "5",
        "#5",
        "u7#",
        "u7#1.5",
        "u7# 5",
        "u7#007",
        "u7#" + "9" * 19,
    ):
        cells[row_key, "dcflist", written_at] = "1"
    for index, value in enumerate(["nan", "", " 1", "1e30", "7.1e-15", "-0.005"]):
        cells[f"u7#{index}", "dcfbhour", written_at] = value
    return [(*cell_key, value) for cell_key, value in cells.items()] + [
        ("u7#5", "DCFLIST", written_at, "1")
    ]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    events = _generate_spend_events(rng)
    calls = [
        (
            rng.choice(["aggregator", "audit", "Audit", "", "a/b"]),
            rng.choice(["spend", "spend", "Spend", "other"]),
        )
        + (rng.choice(["create", "create", "delete", "pause"]), rng.randrange(8) * 495)
        for _ in range(50)
    ]
    calls += [("archive", "spend", "create", 200), ("archive", "other", "create", 0)]
    lookups = [
        (rng.choice(["dcflist"] * 4 + ["dcfsum", None]), *row[:2])
        for row in events[:150] + events[:20]
    ]
    scale_settings = [
        {"scale": 600},
        {"scale": 5_000},
        {"scale": 9_000},
        {"scale": 0},
        {"scale": None},
        {"scale": 2**62},
        None,
    ]
    month_start = datetime(2024, 1, 1)
    timestamps = [
        month_start + timedelta(seconds=s)
        for s in (-1, 0, 0.999999, 1, 3_599.5, 2_678_399.5, 2_678_400)
    ] + [None]
    values = [1.005, -2.675, 1e-9, 1e17, float("nan"), float("inf"), None]
    return {
        "spend_events": events,
        "batch_runs": RUNS,
        "topic_messages": _generate_topic_messages(rng, events),
        "subscription_calls": [(call_id, *call) for call_id, call in enumerate(calls)],
        "staged_lines": _generate_staged_lines(events),
        "api_requests": _generate_api_requests(rng, events),
        "store_cells": _generate_store_cells(rng, events),
        "key_lookups": [
            (lookup_id, *lookup) for lookup_id, lookup in enumerate(lookups)
        ],
        "user_settings": [
            (entry_id, rng.choice([*USERS, "unseen", None]), rng.choice(scale_settings))
            for entry_id in range(60)
        ],
        "events": [
            (1, ts, user, "view", value, None)
            for ts in timestamps
            for value in values
            for user in (-3, 7, 7, None)
        ],
    }
