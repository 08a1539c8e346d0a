"""Generate a small test archive with many edge cases.

All data is synthetic, including the malformed JSON. Values are drawn from short lists, so ties,
conflicting versions, duplicates and reverts are common. One hot key holds a third of the rows.
"""

import json
import math
import random
from datetime import datetime, timedelta

from orderflow.functions.times import to_iso_string
from tests.support import make_bronze_row, make_json_line, write_archive

ORDER_IDS = (
    ["hot"] * 22 + [f"o{n}" for n in range(40)] + ["O1", "o1 ", " ", "\U0001f4e6"]
)
ITEMS = ["Kettle"] * 12 + [
    "kettle",
    "Crêpe",
    "Crêpe",
    " ",
    "～",
    "\U0001f375",
    'a"b\\',
]
FOLDERS = ["in/web/"] * 3 + ["in/Web/", "in/a/b/", "/", ""]
INVALID_TIMESTAMPS = [
    None,
    "",
    "pending",
    "1741564800",
    "2025-02-30T00:00:00Z",
    "2025-03-01T24:00:00Z",
    "2025-03-01T10:00:60Z",
    "2025-03-01T10:00:00Z\n",
    "2025-03-01 10:00:00Z",
    "2025-3-1T10:00:00Z",
    "2025-03-01T10:00:00+02:00",
]
INVALID_FIELD_VALUES = {
    "order_id": [None, ""],
    "customer_id": [None, ""],
    "item_name": [None, ""],
    "quantity": [None, 0, -1, 2**41],
    "unit_price": [None, 0.0, -3.0, 400.0, 0.01],
    "order_date": [*INVALID_TIMESTAMPS, "2025-04-01T00:00:00Z", "2025-04-01T00:00:01Z"],
    "created_time": INVALID_TIMESTAMPS,
}
# Covers run boundaries, the trailing 24-hour window boundary and New York's DST gap.
LOAD_TIMES = [
    datetime(2025, 3, 1, 5),
    datetime(2025, 3, 9, 2, 30, 0, 250),
    datetime(2025, 3, 9, 6),
    datetime(2025, 3, 10, 23, 59, 59, 999_999),
    datetime(2025, 3, 11),
    datetime(2025, 3, 12, 2),
    datetime(2025, 3, 20, 23),
    datetime(2025, 3, 21),
    datetime(2025, 3, 26, 12),
    datetime(2025, 3, 30, 23, 59, 59),
    datetime(2025, 3, 31),
    datetime(2025, 3, 31, 4),
    datetime(2025, 3, 31, 22),
]


def build(path, seed=0):
    rng = random.Random(seed)
    return write_archive(
        path,
        bronze_orders=_generate_bronze_rows(rng),
        inbound_files=_generate_files(rng),
        order_history=_generate_history(rng),
        order_lookups=_generate_lookups(rng),
        run_events=_generate_run_events(rng),
        published_snapshots=_generate_snapshots(rng),
        events=_generate_user_events(rng),
    )


def _record(rng, landed_at):
    order_id = rng.choice(ORDER_IDS)
    order_index = ORDER_IDS.index(order_id)
    landed_hour = landed_at.replace(minute=0, second=0, microsecond=0)
    recent_time = landed_hour - timedelta(
        minutes=rng.choice([0, 30, 60, 120, 180, 1_560])
    )
    sentinel_time = rng.choice([datetime(1900, 1, 1), datetime(1970, 1, 1)])
    default_time = LOAD_TIMES[order_index % 3] - timedelta(minutes=10)
    record = {
        "order_id": order_id,
        "customer_id": f"c{order_index + (rng.random() < 0.07)}",
        "item_name": (
            rng.choice(ITEMS) if rng.random() < 0.2 else ITEMS[order_index % len(ITEMS)]
        ),
        "quantity": rng.choice([2, 2, 2, 5]),
        "unit_price": 12.5,
        "order_date": to_iso_string(
            rng.choices([default_time, recent_time, sentinel_time], [30, 20, 1])[0]
        ),
        "created_time": to_iso_string(
            rng.choice(
                [
                    recent_time,
                    recent_time,
                    rng.choice(LOAD_TIMES),
                    _generate_history_time(rng),
                ]
            )
        ),
    }
    while rng.random() < 0.25:
        field = rng.choice(list(INVALID_FIELD_VALUES))
        record[field] = rng.choice(INVALID_FIELD_VALUES[field])
    return record


def _generate_bronze_rows(rng):
    rows = []
    for row_index in range(900):
        landed_at = rng.choice(LOAD_TIMES)
        source_file = f"{rng.choice(FOLDERS)}{row_index % 40}.json"
        rows.append(
            _record(rng, landed_at)
            | {"_source_file": source_file, "_ingest_ts": landed_at}
        )
    non_finite_rows = [
        rows[0] | {"unit_price": price} for price in (math.nan, math.inf, -math.inf)
    ]
    # Orders first seen late in the period, priced at and just beyond 4x and 0.25x the usual price.
    price_boundary_rows = [
        make_bronze_row(
            order_id=f"new at {price}",
            unit_price=price,
            created_time=to_iso_string(load_time),
        )
        for price, load_time in zip((50.0, 50.01, 3.125, 3.12, 12.5), LOAD_TIMES[6:])
    ]
    return (
        rows
        + non_finite_rows
        + price_boundary_rows
        + rng.choices(rows, k=80)
        + [rows[1]] * 40
    )


def _generate_line(rng, landed_at):
    record = _record(rng, landed_at)
    if rng.random() < 0.2:
        record[rng.choice(list(record))] = rng.choice(
            [2.0, 7, "2", "", True, [1], {"a": 1}, 2**70]
        )
    if rng.random() < 0.3:
        extra_fields = [
            "tier",
            "Quantity",
            "a.b",
            "batch",
            "line",
            "Tier",
            "`",
            "größe",
        ]
        value = rng.choice([1, 1.5, "x", None, [], {}])
        record[rng.choice(extra_fields[: 2 + landed_at.day // 4])] = value
    text = json.dumps(record, ensure_ascii=rng.random() < 0.5)
    malformed = [
        text[:40],
        text + text,
        text + " x",
        f"[{text}]",
        "null",
        "",
        " \t\r",
        "timed out",
    ]
    return (
        rng.choice(malformed)
        if rng.random() < 0.15
        else rng.choice([text, f" {text}\r"])
    )


def _generate_files(rng):
    files = []
    for file_index in range(90):
        landed_at = rng.choice(LOAD_TIMES) + timedelta(
            seconds=rng.choice([0, 0, 65, 130, 195.000001])
        )
        content = "\n".join(
            _generate_line(rng, landed_at) for _ in range(rng.choice([0, 1, 1, 3, 25]))
        )
        if file_index % 3 == 1:
            content = (
                files[1]["content"]
                if file_index > 1
                else json.dumps(_record(rng, LOAD_TIMES[0]))
            )
        path = f"{rng.choice(FOLDERS)}{file_index}.json"
        files.append({"file_path": path, "landed_at": landed_at, "content": content})
    schema_drift_lines = [
        make_json_line(
            order_id="m1", customer_id=None, customerId="c1", coupon_code='a"b'
        ),
        make_json_line(order_id="m2", quantity=None, Quantity="007"),
        make_json_line(order_id="m3", quantity="3", Quantity=4),
        *[
            make_json_line(order_id="m4", quantity=text)
            for text in ("3 ", "3\n", "+3", "0", "٣", "9" * 20)
        ],
        *[
            make_json_line(order_id="m5", coupon_code=code, loyalty_tier={"a": [1]})
            for code in ("B", "A")
        ],
        make_json_line(
            order_id="m6", loyalty_tier=2, end_at=1, part="x", is_new=True, batch=[]
        ),
    ]
    late_file = {
        "file_path": "in/late.json",
        "landed_at": LOAD_TIMES[-1],
        "content": "\n".join(schema_drift_lines),
    }
    return [*files, late_file]


def _generate_history_time(rng):
    return datetime(2025, 1, 28) + timedelta(
        days=rng.randrange(24), minutes=rng.choice([0, 0, 20])
    )


def _generate_history(rng):
    version_keys = {
        (rng.choice(ORDER_IDS), _generate_history_time(rng)) for _ in range(220)
    }
    version_keys |= {
        ("hot", _generate_history_time(rng) + timedelta(minutes=7 * n))
        for n in range(60)
    }
    versions = sorted(
        (order_id, to_iso_string(start)) for order_id, start in version_keys
    )
    rows = []
    for (order_id, start_at), (next_id, next_start) in zip(
        versions, [*versions[1:], ("", "")]
    ):
        valid_end = next_start if next_id == order_id else None
        end_candidates = [
            valid_end,
            None,
            start_at,
            to_iso_string(_generate_history_time(rng)),
        ]
        rows.append(
            {
                "order_id": order_id,
                "start_at": start_at,
                "end_at": rng.choices(end_candidates, [12, 1, 2, 5])[0],
                "customer_id": "c1",
                "item_name": rng.choice(ITEMS),
                "quantity": rng.choice([2, 2, 5]),
                "unit_price": 12.5,
                "order_date": rng.choice([None, datetime(2025, 1, 1)]),
                "_source_file": "in/old.json",
                "_ingest_ts": datetime(2025, 3, 15),
            }
        )
    return rows + [
        row | {"order_id": f"dormant {row['order_id']}"} for row in rows[::5]
    ]


def _generate_lookups(rng):
    return [
        {
            "lookup_id": lookup_id,
            "order_id": rng.choice([*ORDER_IDS, None, "unknown"]),
            "lookup_time": rng.choices(
                [
                    to_iso_string(_generate_history_time(rng)),
                    "2025-02-10T00:00:00Z",
                    None,
                    "",
                    "2025-02",
                    "soon",
                ],
                [30, 10, 1, 1, 1, 1],
            )[0],
        }
        for lookup_id in range(400)
    ]


def _generate_run_events(rng):
    datasets = [None, "D0", *[f"d{n}" for n in range(7)]]
    events = []
    for event_id in rng.sample(range(10_000), 900):
        expectations = [
            {
                "name": rng.choice(["a", "b", None]),
                "passed": n,
                "failed": rng.choice([n, 0]),
            }
            for n in rng.choices([None, 0, 3], k=rng.randrange(3))
        ]
        details = {
            "state": rng.choice([None, "RUNNING", "COMPLETED", "COMPLETED", "FAILED"]),
            "output_rows": rng.choice([None, 0, 0, 9]),
            "inputs": rng.choice([None, [], *[rng.choices(datasets, k=2)] * 5]),
            "expectations": rng.choice([None, expectations, [None, *expectations]]),
        }
        events.append(
            {
                "event_id": event_id,
                "logged_at": rng.choice(LOAD_TIMES),
                "deployment": rng.choice(["shop", "shop", "Shop"]),
                "run_id": rng.choice([None, *range(8)]),
                "event_type": rng.choice(
                    [
                        "run_progress",
                        "flow_definition",
                        "flow_progress",
                        "flow_progress",
                        "other",
                    ]
                ),
                "severity": rng.choice(["INFO"] * 20 + ["ERROR"]),
                "dataset": rng.choice(datasets),
                "message": rng.choice([None, f"message {event_id}"]),
                "details": rng.choice([None] + [details] * 9),
            }
        )
    return events + rng.choices(events, k=200)


def _generate_snapshot_json(rng, published_at):
    def choose_nullable(*choices):
        return rng.choice([None, *choices])

    age = timedelta(minutes=rng.choice([-5, 0, 15, 119, 120, 600]))
    fields = {
        "generated_at": rng.choice(
            [to_iso_string(published_at - age)] * 5 + [None, "recently"]
        ),
        "summary": {
            "order_count_cumulative": choose_nullable(0, 12, 1_234_567),
            "order_count_rolling_24h": choose_nullable(0, 4),
            "total_amount_cumulative": choose_nullable(
                80, 1204.5, 0.0005, 999.9995, 10188.239999999998
            ),
            "avg_order_value_cumulative": choose_nullable(3, 1.005, 1234.5649),
            "rejection_rate_cumulative": choose_nullable(0, 1, 0.0005, 0.1395, 0.00049),
        },
        "top_items": [
            {"item_name": rng.choice([None, *ITEMS]), measure: choose_nullable(7)}
            for measure in rng.choices(
                ["order_count", "total_quantity"], k=rng.randrange(3)
            )
        ],
        "hourly_volume_24h": rng.choice(
            [None, [], [{"hour": to_iso_string(LOAD_TIMES[1]), "count": 3}] * 2]
        ),
        "daily_volume_all_time": [
            {"date": "2025-03-01", "count": choose_nullable(5, 20)},
            {},
        ],
        "scd2": {
            "active_rows": choose_nullable(10),
            "superseded_rows": choose_nullable(2),
        },
    }
    text = json.dumps({k: v for k, v in fields.items() if rng.random() < 0.9}, indent=2)
    return rng.choices([text, text[:-3], text + "}", "[]", "{}"], [20, 1, 1, 1, 1])[0]


def _generate_snapshots(rng):
    snapshots = []
    for snapshot_id in range(150):
        minutes_ago = rng.choice([-30, 0, 10, 15, 100, 120, 130, 900, 32_970])
        published_at = datetime(2025, 4, 1) - timedelta(minutes=minutes_ago)
        snapshots.append(
            {
                "snapshot_id": snapshot_id,
                "deployment": rng.choice(
                    ["busy"] * 15 + [f"shop{n}" for n in range(30)]
                ),
                "published_at": published_at,
                "document": _generate_snapshot_json(rng, published_at),
            }
        )
    return snapshots


def _generate_user_events(rng):
    events = [
        {
            "event_id": rng.randrange(150),
            "ts": rng.choice(
                [None, *LOAD_TIMES, *[_generate_history_time(rng) for _ in range(5)]]
            ),
            "user_id": rng.choice([None, *[0] * 6, *range(12)]),
            "event_type": rng.choice([None, "view", "view", "View"]),
            "value": rng.choice([None, math.nan, 1.5]),
            "props": rng.choice([None, "{}"]),
        }
        for _ in range(400)
    ]
    return events + rng.choices(events, k=40)
