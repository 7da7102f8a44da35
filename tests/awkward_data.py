"""Generate a complete synthetic test dataset dominated by edge cases.

Timestamps fall on hour, day, week and window boundaries, one skewed user holds a third of the log,
values and scores have ties, and some lines and request bodies are deliberately malformed.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from ebbwatch.functions.time import DAY_MS, HOUR_MS, MINUTE_MS
from ebbwatch.schema import FEATURE_TYPES, FEATURES, JSON_FIELDS, TABLE_SCHEMAS
from tests.support import LOG_SCHEMA, to_epoch_ms, write_parquet

BASE_MONDAY_MS = to_epoch_ms("2025-02-03")
TIMES_OF_DAY = (
    0,
    1,
    30 * MINUTE_MS,
    30 * MINUTE_MS + 2,
    HOUR_MS,
    13 * HOUR_MS + 5,
    DAY_MS - 1,
)
ACTIVE_DAYS = (0, 1, 4, 6, 7, 8, 11, 13, 14, 28, 30, 31, 34, 36, 37, 41, 44)
PAGES = (
    "ThumbsUp",
    "ThumbsDown",
    "AddToPlaylist",
    "AddFriend",
    "Logout",
    "Help",
    "Thumbs\u3000Up",
)
OTHER_PAGES = (
    "ADVERT",
    "Downgrade",
    "Home",
    "unknown",
    "\uff21",
    "\U0001f3b5",
    "",
    None,
)
TITLES = (
    "A",
    "a",
    " A ",
    'say "hi", twice',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "NA",
    "",
    None,
)
BROKEN_JSON = (
    None,
    "",
    "null",
    "7",
    '[{"a": 1}]',
    '{"userId": "1"',
    '{"a": 1} {"a": 2}',
    "{'a': 1}",
)


def _generate_event(rng: Random) -> dict:
    user = rng.choice(["venue"] * 12 + ["7", "007", *map(str, range(10, 32))])
    days = ACTIVE_DAYS[: 5 + int(user) % 14] if user.isdigit() else ACTIVE_DAYS
    ts = BASE_MONDAY_MS + rng.choice(days) * DAY_MS + rng.choice(TIMES_OF_DAY)
    return {
        "user_id": rng.choice(
            [user] * 20 + [f"\u2003{user}\x1f", f" {user}\n", None, "", "\xa0"]
        ),
        "ts": rng.choice([ts] * 60 + [None, ts // 1000]),
        "session_id": None if user == "10" else rng.choice([None, 1, 2, 3]),
        "page": rng.choice(["NextSong"] * 12 + [*PAGES, *OTHER_PAGES]),
        "level": (
            "free"
            if user[-1] == "3"
            else rng.choice(["free", "paid", "paid", "Paid", None])
        ),
        "gender": rng.choice(["F", "M", "unknown", None]),
        "last_auth": rng.choice(["Logged In", "Logged Out", None]),
        "status": rng.choice([200, 200, 307, 400, None]),
        "song": rng.choice(TITLES),
        "artist": rng.choice(["\u00e9", "e\u0301", "A", "", None]),
        "length": rng.choice([100.0, 200.0, 360.0, math.nan, None]),
        "item_in_session": rng.choice([None, 0, 1]),
        "user_agent": rng.choice(["car", "#phone", None]),
    }


def _generate_logs(rng: Random) -> tuple[list[dict], list[dict]]:
    events = [_generate_event(rng) for _ in range(700)]
    full_log = [*events, *rng.choices(events, k=80), *[events[0]] * 60]
    full_log += [
        event | {"level": None, "gender": None} for event in rng.choices(events, k=60)
    ]
    rng.shuffle(full_log)
    sample_log = [
        *rng.choices(events, k=60),
        *(_generate_event(rng) for _ in range(30)),
    ]
    sample_log = [
        row | {"experiment": rng.choice([None, None, "b"])} for row in sample_log
    ]
    return tuple(
        [row | {"line_no": 3 * n} for n, row in enumerate(log)]
        for log in (full_log, sample_log)
    )


def _generate_inbox_lines(rng: Random, log_rows: list[dict]) -> list[dict]:
    edge_case_fields = (
        '"userId": 7',
        '"userId": 7.5',
        '"userId": "new"',
        '"ts": "2025-03-30T01:30:00"',
        '"ts": "2025-03-09T02:30:00.250-03:30"',
        '"ts": "2025-02-30T00:00:00Z"',
        '"ts": "1742000000000"',
        '"status": "404"',
        '"status": 3000000000',
        '"status": 200.5',
        '"status": true',
        '"length": "NaN"',
        '"length": 1.5e2',
        '"page": 5',
        '"song": {"title": "A", "title": "B"}',
        '"Page": "Help", "flags": [1, "s"], "": null, "\\u0073ong": "\\ud83c\\udfb5"',
    )
    lines = list(BROKEN_JSON) + ["{}"]
    for row in [
        *rng.choices(log_rows, k=60),
        *(_generate_event(rng) for _ in range(90)),
    ]:
        fields = {
            JSON_FIELDS[k]: v for k, v in row.items() if k in JSON_FIELDS and v == v
        }
        text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
        lines.append(
            f"{text[:-1]}, {rng.choice(edge_case_fields)} }} "
            if rng.random() < 0.4
            else text
        )
    lines += rng.choices(lines, k=30)
    rng.shuffle(lines)
    return [
        {
            "line_id": n,
            "file_name": f"delivery-{n % 3}.jsonl",
            "delivered_at": datetime(2025, 4, 3 - n % 3),
            "line": line,
        }
        for n, line in enumerate(lines)
    ]


def _generate_feature_record(rng: Random, user_id: str | None, shift: int = 0) -> dict:
    churn = int(rng.random() < 0.3)
    values = {
        name: (
            rng.randrange(6) + shift if data_type == "bigint" else rng.randrange(9) / 8
        )
        for name, data_type in FEATURE_TYPES.items()
    }
    values |= {
        "is_paid": rng.randrange(2),
        "help_page_views": 2,
        "avg_song_length": 0.1,
    }
    values["days_since_last_activity"] += 3 * churn
    return {"user_id": user_id, **values, "churn": churn}


def _generate_batches(rng: Random) -> list[dict]:
    def make_batch(batch_id: int, size: int, shift: int = 0, **overrides) -> list[dict]:
        users = rng.choices(
            [None, "", " u1\t", *(f"u{n}" for n in range(50, 80))], k=size
        )
        return [
            {
                "batch_id": batch_id,
                **_generate_feature_record(rng, user, shift),
                **overrides,
            }
            for user in users
        ]

    return [
        *make_batch(1, 30),
        *make_batch(2, 25, shift=3) * 2,
        *make_batch(4, 20, shift=3, total_songs=None, error_rate=None),
        *make_batch(5, 20),
        *make_batch(5, 1, paid_ratio=math.nan, churn=2),
        *make_batch(5, 2, error_rate=math.inf, total_listen_time=-math.inf, churn=None),
        *make_batch(5, 2, active_days=None, paid_ratio=1.5, logout_count=-1),
        *make_batch(7, 1, churn=1),
        *make_batch(9, 20, shift=4, churn=None),
    ]


def _generate_requests(rng: Random) -> list[dict]:
    edge_case_fields = (
        '"total_events": null',
        '"total_events": "n/a"',
        '"total_events": " 3"',
        '"total_events": "3.5"',
        '"total_events": "x", "total_events": 2',
        '"is_paid": true',
        '"error_rate": 1e999',
        '"error_rate": "Infinity"',
        '"tenure_days": -2.5E+16',
        '"active_days": [1]',
        '"TOTAL_EVENTS": "x", "context": {"total_events": null}',
    )
    bodies = [*BROKEN_JSON, "{}"]
    for n in range(120):
        values = _generate_feature_record(rng, None, shift=3 * (n % 2))
        text = json.dumps(
            {name: values[name] for name in rng.sample(FEATURES, 23 - n % 3)}
        )
        bodies.append(
            f"{text[:-1]}, {rng.choice(edge_case_fields)}}}" if n % 4 == 0 else text
        )
    start = datetime(2025, 3, 8, 22)
    requests = [
        {
            "request_id": n,
            "received_at": (
                None
                if n % 17 == 0
                else start + timedelta(minutes=30 * rng.randrange(12))
            ),
            "body": body,
        }
        for n, body in enumerate(bodies)
    ]
    requests.append(
        {"request_id": 999, "received_at": datetime(2025, 5, 1), "body": "{}"}
    )
    return requests + rng.choices(requests, k=40)


def _generate_runs_and_scores(rng: Random) -> tuple[list[dict], list[dict]]:
    runs = [
        {
            "run_id": run_id,
            "started_at": datetime(2024, 12, run_id),
            "model_type": "RandomForest",
            "n_estimators": 10,
            "max_depth": 3,
            "min_samples_leaf": 5,
            "cv_folds": 3,
            "threshold": rng.choice([0.3, 0.5]),
        }
        for run_id in range(1, 9)
    ]

    def make_scores(
        run_id: int, n_users: int, probabilities: list, churn_rate: float = 0.3
    ) -> list[dict]:
        return [
            {
                "run_id": run_id,
                "user_id": rng.choice("a\uff21\U0001f3b5") + str(n),
                "fold": n % 3,
                "churn_prob": rng.choice(probabilities),
                "churn": int(rng.random() < churn_rate),
            }
            for n in range(n_users)
        ]

    boundary_scores = make_scores(4, 300, [None, *(pct / 100 for pct in range(101))])
    return runs, [
        *make_scores(2, 7, [0.0, 0.5, 1.0], churn_rate=0),
        *boundary_scores,
        *(row | {"run_id": 5} for row in boundary_scores),
        *make_scores(6, 200, [0.3]),
        *make_scores(7, 5, [None]),
        *make_scores(8, 600, [0.5 + rng.random() * 1e-6 for _ in range(400)]),
    ]


def _generate_models(rng: Random) -> tuple[list[dict], list[dict]]:
    inputs, nodes = [], []

    def build_subtree(
        tree_key: dict, node_no: int, n_inputs: int, depth: int
    ) -> tuple[float, float]:
        node = {
            **tree_key,
            "node_no": node_no,
            "is_leaf": True,
            "input_no": -1,
            "cut": 0.0,
        }
        if depth and (node_no == 1 or rng.random() < 0.7):
            node |= {"is_leaf": False, "input_no": rng.randrange(n_inputs)}
            node["cut"] = rng.choice([-0.75, -0.5, 0.0, 0.5])
            child_weights = [
                build_subtree(tree_key, 2 * node_no + side, n_inputs, depth - 1)
                for side in (0, 1)
            ]
            weight_stay, weight_churn = map(sum, zip(*child_weights))
        else:
            weight_stay = rng.uniform(1, 9)
            weight_churn = rng.choice([0, rng.uniform(1, 30)])
        nodes.append(node | {"weight_stay": weight_stay, "weight_churn": weight_churn})
        return weight_stay, weight_churn

    for run_id, n_inputs, depths in [
        (3, 2, [0]),
        (6, 4, [4, 4, 0]),
        (8, 23, [0, 1, *[5] * 10]),
    ]:
        for input_no, feature in enumerate(rng.sample(FEATURES, n_inputs)):
            scaling = {"mean": rng.choice([1.0, 2.0]), "scale": 2.0}
            inputs.append(
                {"run_id": run_id, "input_no": input_no, "feature": feature, **scaling}
            )
        for tree_no, depth in enumerate(depths):
            build_subtree(
                {"run_id": run_id, "tree_no": 2 * tree_no}, 1, n_inputs, depth
            )
    rng.shuffle(nodes)
    return inputs, nodes


def write(folder: Path, seed: int = 1) -> None:
    """Generate all tables and write them to the folder as Parquet."""
    rng = Random(seed)
    full_log, sample_log = _generate_logs(rng)
    write_parquet(folder / "listen_log.parquet", full_log, LOG_SCHEMA)
    sample_schema = LOG_SCHEMA.replace("last_auth string, ", "") + ", experiment string"
    write_parquet(folder / "listen_sample.parquet", sample_log, sample_schema)
    tables = {
        "inbox_lines": _generate_inbox_lines(rng, full_log),
        "baseline_features": [
            _generate_feature_record(rng, f"u{n}") for n in range(61)
        ],
        "fresh_features": _generate_batches(rng),
        "score_requests": _generate_requests(rng),
    }
    tables["training_runs"], tables["holdout_scores"] = _generate_runs_and_scores(rng)
    tables["model_inputs"], tables["forest_nodes"] = _generate_models(rng)
    for name, records in tables.items():
        write_parquet(folder / f"{name}.parquet", records, TABLE_SCHEMAS[name])
