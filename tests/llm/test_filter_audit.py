import math
import random
from collections import Counter
from itertools import compress, permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickweave.llm.decision_diagram import DecisionDiagram
from clickweave.llm.documents import LABELS_SCHEMA
from clickweave.llm.filter_audit import (
    TEXT_FILTERS,
    audit_filters,
    find_cheapest_orders,
    evaluate_text_filters,
    with_labels,
)
from tests.llm.corpus import make_documents, make_edge_case_rows, split, sorted_tuples


def reference_audit(part: str, rows: list[tuple[set, bool]], names: str) -> list[tuple]:
    """Compute the expected audit by applying the filters in every order to (failed filters, is good) rows."""
    steps, shapley = [], Counter()
    for order in permutations(names):
        remaining, already_removed = rows, []
        for step, name in enumerate(order, 1):
            removed, remaining = [row for row in remaining if name in row[0]], [
                row for row in remaining if name not in row[0]
            ]
            redundant = sum(name in failures for failures, _ in already_removed)
            unique = sum(failures == {name} for failures, _ in rows)
            counts = len(remaining), len(removed), redundant, unique
            steps.append(
                (
                    (part, list(order), step, name, *counts),
                    sum(bool(is_good) for _, is_good in removed),
                )
            )
            shapley[name], already_removed = (
                shapley[name] + len(removed),
                already_removed + removed,
            )
    return [(*step, shapley[step[3]], n_good_removed) for step, n_good_removed in steps]


@pytest.mark.parametrize("names", ["a", "abcd"])
def test_audit_matches_brute_force_for_every_filter_order(spark, names):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["x", "x", "", None]),
            *rng.choices([True, False, False, None], k=5),
        )
        for _ in range(300)
    ]
    rows += [("clean", *[False] * 5)] * 2
    df = make_documents(
        spark,
        rows,
        "mask string, a boolean, b boolean, c boolean, d boolean, part boolean",
    )
    audit_df = audit_filters(
        df, {name: F.col(name) for name in names}, "mask", {"good": F.col("part")}
    )
    expected = []
    for part in ("x", "", "clean"):
        part_rows = [
            (set(compress(names, row[1:])), row[5])
            for row in rows
            if (row[0] or "") == part
        ]
        expected += reference_audit(part, part_rows, names)
    assert sorted_tuples(audit_df.collect()) == sorted_tuples(expected)


@settings(deadline=None, max_examples=40)
@given(
    st.integers(1, 5),
    st.dictionaries(st.integers(0, 31), st.integers(1, 3), min_size=1),
)
def test_swaps_visit_every_order_and_match_rebuilt_diagram(n, counts):
    weights = {mask % 2**n: (count,) for mask, count in counts.items()}
    diagram, orders = DecisionDiagram(weights, n), []
    for order, path in diagram.every_order():
        permuted = {
            sum((mask >> f & 1) << level for level, f in enumerate(order)): w
            for mask, w in weights.items()
        }
        assert (path, diagram.widths) == (
            DecisionDiagram(permuted, n).all_pass_path(),
            DecisionDiagram(permuted, n).widths,
        )
        orders.append(order)
    assert len(orders) == len(set(orders)) == math.factorial(n)


def test_identical_subdiagrams_share_one_node():
    assert DecisionDiagram(dict.fromkeys(range(32), (7,)), 5).widths == [1] * 5


def test_text_filters_pass_at_thresholds_and_handle_edge_case_rows(spark):
    distinct = [f"w{n}" for n in range(100)]
    texts = [
        distinct,
        distinct[:99],
        distinct[:80] + ["w1"] * 20,
        distinct[:79] + ["w1"] * 21,
        ["a", "A"],
    ]
    rows = [
        *enumerate([*map(" ".join, texts), "A" + "😀" * 9, "A" + "É" * 8, *"#$%&*|<"]),
        *make_edge_case_rows(),
    ]
    rows += [(999, rows[0][1]), (None, rows[0][1]), (-1, rows[1][1])]

    def expected_failures(doc_id: int | None, text: str) -> tuple:
        tokens = split(text)
        n_uppercase = sum("A" <= character <= "Z" for character in text)
        is_duplicate = any(
            None not in (other_id, doc_id)
            and other_id < doc_id
            and (other_text or "") == text
            for other_id, other_text in rows
        )
        word_failures = len(tokens) < 100, 100 * len(set(tokens)) < 80 * len(tokens)
        return (
            *word_failures,
            100 * n_uppercase > 10 * len(text),
            bool(set(text) & set("#$%&*|")),
            is_duplicate,
        )

    flags_df = evaluate_text_filters(make_documents(spark, rows), "host")
    assert flags_df.columns == ["doc_id", "part", *TEXT_FILTERS]
    assert sorted_tuples(flags_df.collect()) == sorted_tuples(
        (i, "mine", *expected_failures(i, text or "")) for i, text in rows
    )


def test_duplicate_and_null_labels_add_no_rows(spark):
    labels = spark.createDataFrame(
        [(1, 0, 0), (1, 1, None), (2, None, 1), (None, 1, 1), (9, 1, 1)], LABELS_SCHEMA
    )
    df = spark.createDataFrame(
        [(1, "mine"), (2, "mine"), (3, "mine"), (None, "mine")],
        "doc_id long, good string",
    )
    expected = [(1, True, False), (2, None, True), (3, None, None), (None, None, None)]
    assert sorted_tuples(with_labels(df, labels).collect()) == expected


@pytest.mark.parametrize("n", [0, 9])
def test_rejects_too_few_or_too_many_filters(spark, n):
    with pytest.raises(ValueError, match="1 to 8 filters"):
        audit_filters(
            spark.range(1), {str(name): F.lit(True) for name in range(n)}, "id"
        )


def test_cheapest_order_matches_brute_force(spark):
    rng = random.Random(1)
    costs = {"a": 2, "b": 3, "c": 4}
    # Filter b ranks second to a in rows removed per unit cost, but only removes rows that a also removes.
    rows = [
        ("x", (fails_a_and_b := rng.random() < 0.6), fails_a_and_b, rng.random() < 0.3)
        for _ in range(200)
    ]
    rows += [("clean", False, False, False)] * 2
    df = spark.createDataFrame(rows, "part string, a boolean, b boolean, c boolean")
    audit_df = audit_filters(df, {name: F.col(name) for name in costs}, "part")

    def compute_row_cost(order: tuple, failures: dict) -> int:
        return sum(
            costs[name]
            for step, name in enumerate(order)
            if not any(map(failures.get, order[:step]))
        )

    expected = []
    for part in ("x", "clean"):
        part_rows = [
            dict(zip(costs, failures)) for name, *failures in rows if name == part
        ]
        totals = sorted(
            (
                sum(compute_row_cost(order, failures) for failures in part_rows),
                list(order),
            )
            for order in permutations(costs)
        )
        expected.append((part, totals[0][1], totals[0][0], totals[-1][0]))
    assert sorted_tuples(
        find_cheapest_orders(audit_df, costs).collect()
    ) == sorted_tuples(expected)
    assert [order for _, order, _, _ in expected] == [list("acb"), list("abc")]
    assert find_cheapest_orders(audit_df.limit(0), costs).collect() == []
    with pytest.raises(Exception, match="no cost is given for the filter c"):
        find_cheapest_orders(audit_df, {"a": 1, "b": 1}).collect()
