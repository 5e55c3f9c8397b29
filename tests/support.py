"""Helpers for computing expected results without Spark and comparing them with Spark output."""

import math
from collections import defaultdict
from collections.abc import Iterable
from datetime import timedelta
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from clickweave.queries import common_sql
from tests.marketplace import CALL, START, VIEW

Vectors = dict[int, np.ndarray]


class ReferenceDataset:
    """Compute reference results for a directory of Parquet tables using DuckDB and plain Python."""

    def __init__(self, path: Path):
        self.path = str(path)
        self._database = duckdb.connect()
        for table_path in Path(path).glob("*.parquet"):
            self._database.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )

    def table(self, statement: str) -> pa.Table:
        return self._database.sql(statement).to_arrow_table()

    def rows(self, query: str) -> list[tuple]:
        """Run a query that may reference the ``log``, ``train``, ``truth``, ``users`` and ``nodes`` CTEs."""
        return self._database.sql(
            f"WITH {common_sql.SPLIT}, {common_sql.VECTORS} {query}"
        ).fetchall()

    def seen(self, table: str = "log") -> dict[int, set[int]]:
        histories = self.rows(f"SELECT cookie, list(node) FROM {table} GROUP BY 1")
        return defaultdict(set, {user: set(nodes) for user, nodes in histories})

    def commonest(self, table: str, n: int) -> list[int]:
        top_nodes = self.rows(
            f"SELECT node FROM {table} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT {n}"
        )
        return [node for (node,) in top_nodes]

    @cached_property
    def users(self) -> Vectors:
        return {
            user: np.array(vector)
            for user, vector in self.rows("SELECT cookie, v FROM users")
        }

    @cached_property
    def nodes(self) -> Vectors:
        return {
            node: np.array(vector)
            for node, vector in self.rows("SELECT node, v FROM nodes")
        }

    def recall(self, recommendations: dict[int, list[int]]) -> float:
        recalls = [
            len(relevant & set(recommendations.get(user, ()))) / len(relevant)
            for user, relevant in self.seen("truth").items()
        ]
        return float(np.mean(recalls))

    def popular_recall(self) -> float:
        return self.recall(
            dict.fromkeys(self.seen("truth"), self.commonest("train", 40))
        )


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, frame.select(*(columns or frame.columns)).collect()), key=_sort_key
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring order and allowing for floating-point error."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        assert (
            pa.types.is_list(field.type) or field.type == expected[field.name].type
        ), field.name
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows, expected_rows = (
        sorted(zip(*table.select(columns).to_pydict().values()), key=_sort_key)
        for table in (actual, expected)
    )
    assert [pair for pair in zip(actual_rows, expected_rows) if not _is_close(*pair)][
        :3
    ] == []


def group_rows(rows: Iterable[Row], key: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return dict(groups)


def ranked_lists(
    rows: Iterable[Row], key_col: str = "cookie", value_col: str = "node"
) -> dict[int, list[int]]:
    """Return each key's values in rank order, asserting that ranks are consecutive and values are unique."""
    rankings = {}
    for key, entries in group_rows(
        sorted(rows, key=lambda row: row.rank), key_col
    ).items():
        rankings[key] = [entry[value_col] for entry in entries]
        assert [entry.rank for entry in entries] == list(
            range(1, len(set(rankings[key])) + 1)
        )
    return rankings


def top_n_nodes(
    user_vector: np.ndarray, nodes: Vectors, n: int, exclude: Iterable[int] = ()
) -> list[int]:
    return sorted(
        nodes.keys() - set(exclude),
        key=lambda node: (-round(user_vector @ nodes[node], 9), node),
    )[:n]


def vectors_of(frame: DataFrame) -> Vectors:
    return {row[0]: np.array(row.embedding) for row in frame.collect()}


def split_user_node_vectors(embeddings_df: DataFrame) -> tuple[Vectors, Vectors]:
    rows_by_side = group_rows(embeddings_df.collect(), "side")
    users, nodes = (
        {row.id: np.array(row.embedding) for row in rows_by_side[side]}
        for side in ("cookie", "node")
    )
    assert len(users) + len(nodes) == sum(map(len, rows_by_side.values()))
    return users, nodes


def pairwise_auc(labelled_rows: Iterable[Row]) -> float:
    scores = {
        label: np.array([row.score for row in rows])
        for label, rows in group_rows(labelled_rows, "label").items()
    }
    return float(np.mean(np.sign(scores[1][:, None] - scores[0]) + 1) / 2)


def sampled_auc(users: Vectors, nodes: Vectors, seen: dict[int, set[int]]) -> float:
    """Return the probability that a seen node scores higher than a random unseen node for the same user."""
    node_matrix = np.array(list(nodes.values()))
    win_rates = []
    for user, vector in users.items():
        scores = node_matrix @ vector
        is_seen = np.isin(list(nodes), list(seen[user]))
        if not is_seen.all():
            win_rates += list((scores[is_seen, None] > scores[~is_seen]).mean(axis=1))
    return float(np.mean(win_rates))


def make_events(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build an events DataFrame from ``(cookie, node, is_contact, day)`` tuples, using the node ID as the item ID."""
    events = [
        (
            cookie,
            node,
            node,
            CALL if is_contact else VIEW,
            START + timedelta(days=day),
            is_contact,
        )
        for cookie, node, is_contact, day in rows
    ]
    schema = "cookie long, item long, node long, event long, event_date timestamp_ntz, is_contact int"
    return spark.createDataFrame(events, schema)


def final_plan(frame: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    frame.collect()
    return frame._jdf.queryExecution().executedPlan().executedPlan().toString()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(element) for element in value]
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right
