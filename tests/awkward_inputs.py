"""Edge-case input tables with a high rate of ties, nulls, duplicates and malformed text.

All data is synthetic, including the deliberately corrupted JSON and CSV. Values are sampled from low-cardinality
sets to force collisions.
"""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from tests.samples import at, write_inputs

USER_IDS = [
    None,
    "",
    "hot",
    "hot",
    "hot",
    "hot",
    "Hot",
    " hot",
    "zoe",
    "émil",
    "～",
    "\U0001f600",
    "u1",
    "u2",
]
NAMES = [
    None,
    "",
    " ",
    "ana",
    " ANA ",
    "ana  maría",
    "o'neil-smith",
    "\tbo",
    "\xa0bo",
    "ΘΑΡΒΊΝΑ",
]
EMAILS = [
    None,
    "",
    "no-at",
    "a@b",
    "a@mail.example",
    " A@Mail.Example ",
    "a@mail.example\t",
    "x@y.z@w",
    "É@m.example",
]
AGES = [
    None,
    "",
    "0",
    "42",
    " 42 ",
    "+35",
    "-1",
    "4.2",
    "120",
    "121",
    "n/a",
    "99999999999",
]
MODELS = [None, "", "small", "small", "small", "large", "Large", "large\n"]
PROVIDERS = [None, "north", "north", "south"]
EVENT_TYPES = [None, "Request", " error", *["request", "response", "error"] * 6]
# Ingest timestamps fall before, after and exactly on the default cutoffs.
INGEST_TIMESTAMPS = [
    at(day)
    for day in (
        "01-05 05:00",
        "01-31 23:59:59.999999",
        "02-01",
        "02-20",
        "03-01",
        "03-25",
        "04-01 05:00",
    )
]
DAYS = [
    at(day)
    for day in ("01-01", "01-02", "02-14", "02-15", "02-29", "03-02", "03-25", "04-01")
]
OFFSETS = [
    timedelta(minutes=m, microseconds=u)
    for m, u in ((-30, 0), (0, -1), (0, 0), (30, 0), (60, 1), (61, 30))
]
MALFORMED_JSON = [
    "",
    "  ",
    "42",
    "null",
    "ping",
    '{"a": 1',
    '{"a": "cut',
    '{"a": 1} tail',
    '{"a": 1}{"a": 2}',
    "{'a': 1}",
]
PAYLOADS = [
    None,
    *MALFORMED_JSON[:3],
    '{"input_tokens": 7, "output_tokens": 3',
    '{"input_tokens": "7", "output_tokens": 3}',
    '{"input_tokens": 7.5, "nested": {"output_tokens": 3}}',
    *[
        '{"input_tokens": 7, "output_tokens": 3}',
        '{"output_tokens": 5000000001, "input_tokens": 1}',
    ]
    * 4,
]
TIME_FORMATS = [
    "%Y-%m-%dT%H:%M:%S.%fZ",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S-03:00",
    "%Y-%m-%dT%H:%M:%S.%f+05:30",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024",
    "2024-01-01",
    "now",
    "01/02/2024 10:00",
    "2024-02-30T10:00:00Z",
    1700000000,
]


def write_edge_case_inputs(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)

    def generate_rows(count: int, **choices: list) -> list[dict]:
        return [
            {name: rng.choice(options) for name, options in choices.items()}
            for _ in range(count)
        ]

    def add_duplicates(rows: list[dict], **choices: list) -> list[dict]:
        """Add exact duplicates of some rows, plus near-duplicates that differ in a single column."""
        near_duplicates = [
            {**rng.choice(rows), name: rng.choice(choices[name])}
            for name in list(choices) * 25
        ]
        return rows + rng.sample(rows, len(rows) // 5) + near_duplicates

    def to_noisy_json(fields: dict) -> str:
        if rng.random() < 0.12:
            return rng.choice(MALFORMED_JSON)
        return json.dumps(
            {name: value for name, value in fields.items() if rng.random() > 0.04}
        )

    timestamps = [day + offset for day in DAYS for offset in OFFSETS]
    events = generate_rows(
        400,
        event_id=[None] * 8 + ["", *map(str, range(250))],
        user_id=[*USER_IDS, "stranger", "another stranger"],
        event_type=EVENT_TYPES,
        model=MODELS,
        provider=PROVIDERS,
        tokens_used=[None, -1, *[0, 10, 2**31 - 1] * 8],
        cost_usd=[
            None,
            Decimal("-0.000001"),
            *map(Decimal, ["0", "0.000001", "2.5", "5", "50"] * 5),
        ],
        latency_ms=[None, -1, 2**31 - 1, *range(25)],
        session_id=[None, "", "shared", "shared", "s1", "s2", "S2"],
        tenant_id=[None, "t1", "t1", "t2"],
        payload=PAYLOADS,
        _ingest_timestamp=INGEST_TIMESTAMPS,
        _ingestion_batch_id=[None, "b1", "b2"],
    )
    for row in events:
        plausible_timestamps = [
            ts for ts in timestamps if ts < row["_ingest_timestamp"] + timedelta(days=2)
        ]
        row["event_timestamp"] = rng.choice([None, *plausible_timestamps])
        row["_source_file"] = rng.choice(
            ["rewritten", f"part {row['_ingest_timestamp']:%m/%d}"]
        )

    profile_choices = {
        "user_id": [*USER_IDS, "idle", "v1", "v2", "v3"],
        "first_name": NAMES,
        "last_name": NAMES,
        "email": EMAILS,
        "phone": [None, "", "+1 (555) 01-02", "٣ ext. 7"],
        "age": AGES,
        "country": NAMES,
    }
    users = generate_rows(
        50,
        **profile_choices,
        created_at=[None, *timestamps[:3]],
        updated_at=[None, *DAYS],
        _ingest_timestamp=INGEST_TIMESTAMPS,
    )
    users = [{**row, "_source_file": "users"} for row in users]

    pages = []
    for page_id, fetched_at in enumerate(INGEST_TIMESTAMPS * 3):
        change_timestamps = [
            None,
            *(f"{day:%Y-%m-%dT%H:%M:%SZ}" for day in DAYS if day <= fetched_at),
        ]
        users_json = json.dumps(
            generate_rows(
                4,
                **{**profile_choices, "age": [None, 42, "n/a"]},
                created_at=change_timestamps,
                updated_at=change_timestamps,
            )
        )
        body = rng.choice(
            [users_json] * 9
            + [None, "[]", users_json[:-9], '{"user_id": "a"}', '[{"user_id": "a"}, 5]']
        )
        pages.append(
            (
                page_id,
                f"https://accounts.example/users?page={page_id}",
                fetched_at,
                body,
            )
        )

    records = generate_rows(
        400,
        topic=["user-events"] * 4
        + ["api-calls", "billing-events", "health-checks", "User-Events"],
        record_partition=[0, 1, 2],
        record_timestamp=timestamps,
    )
    for record_index, row in enumerate(records):
        (fields,) = generate_rows(
            1,
            event_id=[None, "", 17, "17", *map(str, range(60))],
            user_id=[*USER_IDS, "stranger", 5, True],
            event_type=EVENT_TYPES,
            model=MODELS,
            provider=PROVIDERS,
            tokens_used=[None, "7", 7.5, 2**31, [1], *[-1, 0, 10] * 6],
            cost_usd=[None, "free", "NaN", *[-0.5, 0, 0.25] * 6],
            latency_ms=[None, 1.5, *range(12)],
            timestamp=INVALID_TIMESTAMPS
            + [rng.choice(timestamps).strftime(fmt) for fmt in TIME_FORMATS * 6],
            region=[None, "west", 3],
            amount=[None, 12, 1.5, "12"],
            currency=["USD"],
            User_Id=["other case"],
        )
        value = rng.choice([None, b"[{}]", *[to_noisy_json(fields).encode()] * 30])
        row.update(
            record_offset=record_index * 3 + rng.choice([0, 2**40]), record_value=value
        )

    invoices = generate_rows(
        60,
        billing_id=[None, "", *map(str, range(40))],
        user_id=USER_IDS,
        subscription_id=[None, "sub 1", " sub1", "sub1", "sub\t1"],
        amount=[
            None,
            *map(Decimal, ["0", "1.005", "-1.005", "1.004999", "999999999999.999999"]),
        ],
        currency=[None, "USD", "USD", " usd ", "USD\t", "EUR"],
        status=[None, "", "paid", "PAID ", " Void"],
        billing_period_start=[
            None,
            date(2023, 12, 31),
            date(2024, 1, 1),
            date(2024, 3, 31),
            date(2024, 4, 1),
        ],
        billing_period_end=[None, date(2024, 4, 30)],
        created_at=[None, *timestamps[:2], at("03-10 02:30:17")],
        _ingest_timestamp=INGEST_TIMESTAMPS,
    )

    audit_logs = generate_rows(
        60,
        log_id=[None, *map(str, range(30))],
        user_id=USER_IDS,
        action=[None, "", "login", " LOGIN ", "key.create"],
        ip_address=[None, "198.51.100.1", "198.51.100.2"],
        user_agent=[None, 'probe "1"\nsecond line'],
        status_code=[None, 0, 200, 401, 402, 403, 499, 500, 599, 600],
        response_time_ms=[None, -5, 0, 20],
        log_timestamp=[None, *timestamps[:12]],
        _ingest_timestamp=INGEST_TIMESTAMPS,
    )

    call_lines = []
    for line_no, landed_at in enumerate(INGEST_TIMESTAMPS * 12, 1):
        (fields,) = generate_rows(
            1,
            call_id=[None, "c1", "c2"],
            user_id=USER_IDS,
            status_code=[None, 200],
            latency_ms=[5, 2**40],
            called_at=["2024-01-01T00:00:00Z"],
            client=[None, {}, {"name": "cli"}],
            tags=[None, [], ["a", None]],
            note=[None],
        )
        schema_drift_fields = {
            1: {
                "queue_ms": 3,
                "priority": 1,
                "api_version": "v1",
                "odd.name `x`": 1,
                "shape": [1],
                "size": 1,
            },
            2: {
                "queue_ms": 2.5,
                "priority": 2,
                "region": "west",
                "client": {"name": "sdk", "build": 7},
                "ratio": 1.0,
            },
        }.get(
            landed_at.month,
            {
                "queue_ms": 4,
                "priority": "high",
                "cached": True,
                "shape": {"a": 1},
                "size": 2**63,
            },
        )
        call_lines.append(
            (
                f"calls/{landed_at:%m-%d}.json",
                line_no,
                landed_at,
                to_noisy_json(fields | schema_drift_fields),
            )
        )

    csv_rows = generate_rows(
        60,
        billing_id=["", '""', "i1", " i2 ", "#3"],
        user_id=["hot", '"émil"'],
        subscription_id=["sub1"],
        amount=[
            "",
            " 1.5 ",
            "-1.0000005",
            "+.5",
            "n/a",
            "$12.00",
            '"1,200.00"',
            "1000000000000",
            "NaN",
        ],
        currency=[" usd"],
        status=["paid", '"paid, disputed"'],
        billing_period_start=[
            "",
            " ",
            " 2024-01-01",
            "2024-02-01",
            "2024-02-30",
            "01/02/2024",
        ],
        billing_period_end=["2024-01-31", "2024"],
        created_at=["", "2024-03-10 02:30:00", "2024-01-01 25:00:00", "soon"],
        surplus=["extra"],
    )
    raw_lines = [
        "",
        "   ",
        *(
            ",".join(list(row.values())[: rng.choice([2, 7, 9, 9, 9, 10])])
            for row in csv_rows
        ),
    ]
    csv_lines = [
        (f"billing/{index % 3}.csv", index // 3 + 1, INGEST_TIMESTAMPS[0], line)
        for index, line in enumerate(raw_lines * 2)
    ]

    catalog = generate_rows(
        30,
        model_id=[None, "", "small", "large", "retired"],
        model_name=[None, "A", "B", "B"],
        provider=PROVIDERS,
        model_family=[None, "f1", "f2"],
        context_window=[None, 1000],
        input_cost_per_1k=[
            None,
            Decimal("0.00050001"),
            Decimal("0.0735"),
            Decimal("0.0735"),
        ],
        output_cost_per_1k=[Decimal("0.00000001"), Decimal("0.147")],
        is_active=[None, False, True],
        listed_at=[None, *DAYS[:2]],
    )

    return write_inputs(
        output_dir,
        raw_events=add_duplicates(
            events,
            payload=PAYLOADS,
            model=MODELS,
            _ingest_timestamp=INGEST_TIMESTAMPS[-3:],
        ),
        raw_users=add_duplicates(
            users, age=AGES, updated_at=DAYS, _ingest_timestamp=INGEST_TIMESTAMPS
        ),
        raw_billing=add_duplicates(invoices, status=[None, "void", "paid"]),
        raw_audit_logs=add_duplicates(audit_logs, _ingest_timestamp=INGEST_TIMESTAMPS),
        stream_records=records,
        user_api_pages=pages,
        api_call_lines=call_lines,
        billing_csv_lines=csv_lines,
        model_catalog=add_duplicates(catalog, is_active=[None, False, True]),
    )
