"""Marketplace test data. All rows, including the malformed ones, are synthetic.

Each user group mostly interacts with its own nodes, so a model that learns any signal beats the popularity baseline.
"""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clickweave.sources.tables import SCHEMAS

N_GROUPS, N_USERS, N_NODES = 6, 300, 360
VIEW = 1
BOOKMARK = 2
CALL = 3
MESSAGE = 4
UNUSED = 5
UNKNOWN = 99
START = datetime(2024, 3, 1, 12)
END = START + timedelta(days=49)

# IDs are sparse, require 64 bits, can be negative and are independent of the group.
_IDS = (
    np.random.default_rng(0).integers(-(2**62), 2**62, 2 * (N_USERS + N_NODES)).tolist()
)
USERS = _IDS[:N_USERS]
NODES = _IDS[N_USERS : N_USERS + N_NODES]
SPARE = _IDS[N_USERS + N_NODES :]
CRAWLER, CATCH_ALL = USERS[0], NODES[0]


def write_marketplace(output_dir: Path, empty: bool = False) -> Path:
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(N_GROUPS, 64)) / 6
    tables = {
        "clickstream": _make_clicks(rng),
        "event_codes": [(VIEW, 0), (BOOKMARK, 0), (CALL, 1), (MESSAGE, 1), (UNUSED, 1)],
        "cat_features": _make_catalogue(),
        "text_features": [
            (1, "red bicycle"),
            (1, "red bicycle"),
            (2, None),
            (3, ""),
            (4, "  диван "),
        ],
        "test_users": [
            (user,) for user in [*USERS[:150], *USERS[:5], SPARE[0], SPARE[10]]
        ],
        "user_vectors": _make_vectors([*USERS[:-12], SPARE[10]], centroids, rng),
        "node_vectors": _make_vectors([*NODES[:-12], SPARE[11]], centroids, rng),
        "candidate_lists": _make_candidates(rng),
    }
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", name, [] if empty else rows)
    return output_dir


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(SCHEMAS[table])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def _make_clicks(rng: np.random.Generator) -> list[tuple]:
    def make_click(user: int, node: int, event: int) -> tuple:
        event_time = START + timedelta(hours=int(rng.integers(49 * 24)))
        return (
            USERS[user],
            3 * node + int(rng.integers(3)),
            NODES[node],
            event,
            event_time,
        )

    rows = []
    for user in range(1, N_USERS):
        for _ in range(rng.integers(25, 50)):
            group = (
                user % N_GROUPS if rng.random() < 0.9 else int(rng.integers(N_GROUPS))
            )
            node = group + N_GROUPS * int(N_NODES // N_GROUPS * rng.random() ** 1.5)
            is_contact = rng.random() < (0.5 if node // N_GROUPS % 2 else 0.05)
            rows.append(
                make_click(
                    user,
                    node,
                    int(
                        rng.choice([CALL, MESSAGE] if is_contact else [VIEW, BOOKMARK])
                    ),
                )
            )
    rows += [(CRAWLER, 3 * node, NODES[node], VIEW, START) for node in range(N_NODES)]
    rows += [
        make_click(int(rng.integers(N_USERS)) * (i % 2), 0, VIEW)
        for i in range(len(rows) // 2)
    ]
    cutoff = END - timedelta(days=14)
    one_microsecond = timedelta(microseconds=1)
    rows += [
        (USERS[1], 1, NODES[1], UNKNOWN, START - timedelta(days=2)),
        (USERS[1], 1, NODES[1], UNKNOWN, END + timedelta(days=2)),
        (None, 4, NODES[1], CALL, END),
        (USERS[2], 4, None, CALL, START),
        (USERS[2], None, NODES[3], VIEW, cutoff),
        (USERS[2], 9, NODES[3], BOOKMARK, cutoff),
        (USERS[2], 9, NODES[3], VIEW, cutoff),
        (USERS[3], 12, NODES[4], CALL, cutoff + one_microsecond),
        (SPARE[0], 12, NODES[4], CALL, END),
        (USERS[4], -1, SPARE[1], CALL, END),
        (USERS[4], -2, SPARE[2], CALL, START),
        (None, None, None, VIEW, START),
        *rows[:200],
    ]
    return [rows[index] for index in rng.permutation(len(rows))]


def _make_catalogue() -> list[tuple]:
    rows = []
    for item in range(3 * (N_NODES - 4)):
        node = item // 3
        category = None if item % 41 == 6 else (node + (item % 17 == 0)) % N_GROUPS
        location = None if item % 53 == 0 else 100 + node % 4
        rows.append(
            (
                item,
                location,
                category,
                None if item % 5 else '[{"field":',
                None if item == 30 else NODES[node],
            )
        )
    return [*rows, (10_000, 100, 77, "", SPARE[3])]


def _make_vectors(
    ids: list[int], centroids: np.ndarray, rng: np.random.Generator
) -> list[tuple]:
    vectors = [
        (centroids[index % N_GROUPS] + rng.normal(size=64) / 10).tolist()
        for index in range(len(ids))
    ]
    valid = vectors[1]
    vectors[2:9] = [
        None,
        valid[:60],
        [0.0] * 64,
        valid,
        [np.nan, *valid[1:]],
        [-np.inf, *valid[1:]],
        [None, *valid[1:]],
    ]
    return list(zip(ids, vectors))


def _make_candidates(rng: np.random.Generator) -> list[tuple]:
    rows = []
    for user in [*USERS[::2], SPARE[10]]:
        for run, size in (("long", 130), ("Long ", int(rng.integers(30)))):
            for position, node in enumerate(rng.integers(N_NODES, size=size), 1):
                score = rng.choice(
                    [round(rng.normal(), 1), np.nan, None], p=[0.9, 0.05, 0.05]
                )
                rows.append((user, NODES[node], score, position, run))
    return [*rows, *rows[:300], (SPARE[4], SPARE[5], None, 1, "strangers only")]
