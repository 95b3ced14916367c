"""Generate a small edge-case dataset. All data, including the malformed text, is synthetic.

Keys are skewed: one user, one item and one session each account for about a third of the events. Timestamps often
tie and fall on every window and TTL boundary. IDs differ only in case or whitespace, are empty, or contain commas
and quotes.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import numpy as np

from slateworks.models.tower_math import Layers
from slateworks.models.towers import Tower
from slateworks.operators.model_inputs import (
    RANKER_FEATURES,
    TOWER_FEATURES,
    FeatureScale,
)
from slateworks.schemas import CATALOG_SCHEMA, GENRES
from slateworks.sources.csv_files import EVENT_FILE_SCHEMA
from tests.builders import at, csv_line, event, event_line, message, payload

USERS = ["hot", "u", "U", "u ", "", 'ü,"x"', "u:seen", *[f"u{i}" for i in range(25)]]
ITEMS = [
    "top",
    "i",
    "I",
    " i",
    "",
    "映,画",
    "\U0001f3ac",
    "～",
    *[f"i{i}" for i in range(230)],
]
CATEGORIES = [*GENRES, "Drama", "drama ", "", "a=b,c"]

# Event types that can follow an impression, with their probabilities.
OUTCOMES = [
    ("click", 0.3),
    ("click", 0.05),
    ("add_to_cart", 0.1),
    ("purchase", 0.1),
    ("Click", 0.03),
]

# Timestamps on and around window, day and TTL boundaries, and in the hour skipped by daylight saving time.
BOUNDARY_TIMESTAMPS = [
    at(hours=-hours, microseconds=offset_us)
    for hours in (
        -0.1,
        0,
        1 / 60,
        0.25,
        1,
        6,
        12,
        18,
        24,
        42,
        168,
        183.5,
        192,
        720,
        738,
        1440,
    )
    for offset_us in (-1, 0, 1)
]

# Ingestion delays relative to event time: none, just as the event's minute window closes, or negative (clock skew).
DELAYS = [timedelta(minutes=minutes) for minutes in (0, 0, 0, 0, 16, -3, -360)]

# Payloads that are not valid JSON objects.
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    "{",
    "<html>",
    "{} {}",
    "{'event_id': 1}",
]

# Values that cannot be parsed as their field's type.
BAD_VALUES = [
    {"position": "top"},
    {"position": 40_000},
    {"position": 1.5},
    {"price_tier": ""},
    {"is_new_user": "yes"},
    {"is_new_user": 1},
    {"value": "free"},
    {"value": 1e9},
    {"ts": "2026-02-30T00:00:00Z"},
    {"ts": "2026-03-01"},
]


def build(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows for every table, keyed by table name."""
    rng = Random(seed)
    delay_rng = Random(seed + 1)
    events = [
        row | {"ingested_at": row["ts"] + delay_rng.choice(DELAYS)}
        for row in _generate_events(rng, "e", 700)
    ]
    catalog = [
        {
            "item_id": item,
            "category": rng.choice(GENRES),
            "brand": 'A "B", C',
            "price_tier": 2,
            "created_at": at(),
        }
        for item in ITEMS[3:]
    ]
    return {
        "event_log": events,
        "event_messages": _generate_messages(
            rng, [*_generate_events(rng, "m", 250), *rng.sample(events, 30)]
        ),
        "backfill_lines": _generate_backfill_lines(
            rng, [*_generate_events(rng, "b", 150), *rng.sample(events, 60)]
        ),
        "backfill_ledger": [
            {"load_day": day, "row_count": 7, "finished_at": at()}
            for day in (date(2026, 3, 8), date(2025, 1, 1))
        ],
        "item_catalog": catalog,
        "catalog_lines": _generate_catalog_lines(rng),
        "rec_requests": [
            {
                "request_id": request_id,
                "user_id": _skewed_choice(
                    rng, [*USERS, "stranger", None, "gone", "back", "just alive"]
                ),
                "k": rng.choice([None, -1, 0, 1, 3, 10, 50, 51]),
                "requested_at": at(),
            }
            for request_id in range(120)
        ],
        "serving_log": _generate_serving_calls(rng),
        "offset_samples": _generate_offset_samples(rng),
        "item_vectors": _generate_item_vectors(rng),
        "tower_model": [tower.as_row() for tower in random_towers(seed)],
        "ranker_trees": [
            {"tree_id": tree_id, "nodes": random_tree(rng, depth)}
            for tree_id, depth in enumerate([0, 1, 3, 3, 4, 6])
        ],
    }


def random_towers(seed: int) -> list[Tower]:
    rng = np.random.default_rng(seed)
    category_counts = {"user": 0, "item": len(GENRES)}
    return [
        Tower(
            name,
            dict.fromkeys(inputs, FeatureScale(0.1, 0.5)),
            Layers.random(len(inputs), category_counts[name], rng),
        )
        for name, inputs in TOWER_FEATURES.items()
    ]


def random_tree(rng: Random, depth: int) -> list[dict]:
    """Generate a full binary tree whose split thresholds often equal feature values exactly."""
    splits = []
    for node_id in range(2**depth - 1):
        feature = rng.choice(RANKER_FEATURES)
        condition = {"threshold": rng.choice([0.0, 0.05, 0.1, 1.0, 2.0, 7.5])}
        if feature == "category":
            condition = {"categories": rng.sample(CATEGORIES, rng.randrange(7))}
        children = {"left_node": 2 * node_id + 1, "right_node": 2 * node_id + 2}
        splits.append(
            {
                "feature": feature,
                "null_left": rng.random() < 0.5,
                **condition,
                **children,
            }
        )
    return splits + [
        {"feature": None, "leaf": rng.uniform(-1, 1)} for _ in range(2**depth)
    ]


def _skewed_choice(rng: Random, choices: list):
    return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)


def _random_timestamp(rng: Random) -> datetime:
    return (
        rng.choice(BOUNDARY_TIMESTAMPS)
        if rng.random() < 0.7
        else at(minutes=-rng.randrange(20_000))
    )


def _generate_events(rng: Random, prefix: str, num_impressions: int) -> list[dict]:
    rows = []
    for _ in range(num_impressions):
        event_id = f"{prefix}{rng.randrange(4 * num_impressions)}"
        impression = event(
            event_id,
            _random_timestamp(rng),
            user_id=_skewed_choice(rng, USERS),
            item_id=_skewed_choice(rng, ITEMS[:40]),
            session_id=_skewed_choice(rng, [f"s{i}" for i in range(40)]),
            surface=rng.choice(["home", "", ' a "b", c\\ ']),
            position=rng.choice([0, 0, 1, 2, 9]),
            is_new_user=rng.random() < 0.3,
            category=rng.choice(CATEGORIES),
            price_tier=rng.randrange(1, 5),
            value=Decimal(rng.randrange(5_000)) / 100,
            impression_id=event_id if rng.random() < 0.9 else None,
        )
        rows += [impression] * (rng.random() < 0.95)
        for outcome, probability in OUTCOMES:
            if rng.random() < probability:
                ts = impression["ts"] + timedelta(seconds=rng.choice([-1, 0, 0, 5]))
                rows.append(
                    impression
                    | {
                        "event_id": f"{prefix}{rng.random()}",
                        "event_type": outcome,
                        "ts": ts,
                    }
                )

    days_ago = {"gone": [45, 30.001], "back": [61, 60, 29], "just alive": [60, 30]}
    for user, days in days_ago.items():
        user_events = [
            (day, event_type)
            for day in days
            for event_type in ["impression"] * 3 + ["click"]
        ]
        for i, (day, event_type) in enumerate(user_events):
            rows.append(
                event(f"{prefix}-{user}-{i}", at(days=-day), event_type, user_id=user)
            )
    rows += [
        event(f"{prefix}-unshown-{n}", at(days=-2), "click", item_id="never shown")
        for n in range(3)
    ]
    return list({(row["event_id"], row["ts"]): row for row in rows}.values())


def _generate_messages(rng: Random, events: list[dict]) -> list[dict]:
    base_event = events[0]
    payloads = [
        *map(payload, events),
        *[payload(row, item_id="resent") for row in rng.sample(events, 20)],
        *[
            payload(row, ["value", "impression_id"], position="3", is_new_user="false")
            for row in rng.sample(events, 9)
        ],
        payload(
            base_event,
            ts="2026-03-15T19:30:00.5+02:00",
            value=1.005,
            extra={"ts": None},
        ),
        payload(base_event, ts="2026-03-15T17:00:00"),
        payload(base_event, ["user_id"], User_Id="u"),
        payload(base_event, device=None, position="top"),
        *[payload(base_event, **invalid_field) for invalid_field in BAD_VALUES],
        *MALFORMED_PAYLOADS,
    ]
    rng.shuffle(payloads)
    messages = [
        message(
            offset // 3,
            text,
            partition_id=offset % 3,
            arrived_at=rng.choice(BOUNDARY_TIMESTAMPS),
        )
        for offset, text in enumerate(payloads)
    ]
    return messages + rng.sample(messages, 60) + messages[:1] * 100


def _generate_backfill_lines(rng: Random, events: list[dict]) -> list[dict]:
    files = {"events_20260213_000.csv": [], "events_20251224_000.csv": ["too,few"]}
    for row in events + rng.sample(events, 40):
        prefix, day_offset = rng.choice(
            [("events", 0)] * 6 + [("spill", 1), ("spill", 1), ("events", 1)]
        )
        name = f"{prefix}_{row['ts'] - timedelta(days=day_offset):%Y%m%d}_{rng.randrange(2):03}.csv"
        if name.startswith(("events_202602", "events_2026031")) and not name.startswith(
            "events_20260315"
        ):
            continue
        line = event_line(
            row,
            **rng.choice([{}] * 30 + [{"event_type": "purchase"}] * 10 + BAD_VALUES),
        )
        files.setdefault(name, []).append(
            line + rng.choice([""] * 30 + [",", ",extra"])
        )
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(
            [csv_line(*EVENT_FILE_SCHEMA.names), *lines], start=1
        )
    ]


def _generate_catalog_lines(rng: Random) -> list[dict]:
    lines = [
        csv_line(
            rng.choice(ITEMS[:30]),
            "news",
            brand,
            rng.choice([1, 2, 3, "gold"]),
            created_at,
        )
        for brand in ['A "B", C', " spaced ", "映像", "", "back\\slash"]
        for created_at in [
            "2025-01-01T00:00:00Z",
            "2025-06-01T12:00:00.25-03:00",
            "unknown",
        ]
        * 6
    ]
    lines = [csv_line(*CATALOG_SCHEMA.names), *lines, "", "a,b"]
    return [
        {"line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def _generate_serving_calls(rng: Random) -> list[dict]:
    def generate_served_item(model_scores: list) -> dict:
        return {
            "item_id": _skewed_choice(rng, [*ITEMS[:25], None]),
            "score": rng.choice([None, 0.25, rng.random()]),
            "model_score": rng.choice(model_scores),
            "retrieved_via": rng.choice([None, "popularity", "two_tower", "Two_Tower"]),
        }

    calls = []
    for call_id in range(150):
        model_scores = rng.choice(
            [[None], [0.1, 0.2], [None, *[rng.random() for _ in range(20)]]]
        )
        served = [
            generate_served_item(model_scores)
            for _ in range(rng.choice([0, 1, 2, 10, 11, 35]))
        ]
        latencies = {
            stage: rng.choice([0.01, 9.0, rng.random()])
            for stage in ("ranking_s", "rerank_s")
            if served
        }
        flags = {flag: rng.random() < 0.5 for flag in ("cold_start", "tower_eligible")}
        call = {
            "call_id": call_id,
            "user_id": "u",
            "ts": _random_timestamp(rng),
            "retrieval_s": rng.random(),
            "served": served,
        }
        calls.append(call | latencies | flags)
    return calls + rng.sample(calls, 20) + calls[:1] * 70


def _generate_offset_samples(rng: Random) -> list[dict]:
    samples = [
        {
            "sampled_at": at(minutes=-minutes),
            "consumer_group": group,
            "partition_id": partition,
            "low_offset": 5,
            "high_offset": rng.randrange(5, 50),
            "committed_offset": rng.choice([None, -1001, 0, 7, 99]),
        }
        for minutes in range(8)
        for group in ("online-features", "log-sink")
        for partition in rng.sample(range(4), 3)
    ]
    return samples + rng.sample(samples, 20)


def _generate_item_vectors(rng: Random) -> list[dict]:
    """Generate item embeddings with many duplicates to force score ties. Two items with impressions are omitted."""
    embeddings = [
        [0.0] * 32,
        *[[rng.gauss(0, 0.3) for _ in range(32)] for _ in range(60)],
    ]
    return [
        {"item_id": item, "embedding": rng.choice(embeddings)}
        for item in ITEMS
        if item not in ("i", "i3")
    ]
