import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickweave.llm.jaccard import (
    build_bucket_entries,
    drop_similar,
    find_similar_groups,
    find_similar_pairs,
)
from clickweave.llm.segments import PigeonholeScheme
from clickweave.llm.set_screening import screen_sets
from clickweave.llm.shingles import TokenSets
from clickweave.session import clone_session
from tests.llm.corpus import (
    make_documents,
    lower,
    make_edge_case_rows,
    make_text,
    split,
    sorted_tuples,
    words,
)

FOUR_FIFTHS = PigeonholeScheme(Fraction(4, 5))


def shingles(text: str | None, n: int = 5) -> frozenset:
    tokens = split(lower(text))
    return frozenset(
        tuple(tokens[start : start + n])
        for start in range(max(len(tokens) - n + 1, bool(tokens)))
    )


def reference_groups(rows: list[tuple], n: int, threshold: Fraction) -> list[tuple]:
    sets = [shingles(text, n) for _, text in rows]
    neighbors = [[] for _ in rows]
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if (overlap := len(left & right)) and overlap >= threshold * (
            len(left) + len(right) - overlap
        ):
            neighbors[i].append(j)
            neighbors[j].append(i)

    def min_doc_id(indices) -> int | None:
        return min(
            (rows[index][0] for index in indices if rows[index][0] is not None),
            default=None,
        )

    result = []
    for index, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {index}
        while frontier:
            visited |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in neighbors[node]
            } - visited
        exact_duplicates = [
            index,
            *(
                neighbor
                for neighbor in neighbors[index]
                if sets[neighbor] == sets[index]
            ),
        ]
        result.append(
            (
                doc_id,
                len(sets[index]),
                min_doc_id(visited),
                len(neighbors[index]),
                min_doc_id(exact_duplicates),
            )
        )
    return result


def make_near_duplicates(seed: int, n_clusters: int) -> list[tuple]:
    """Generate clusters of varied-length texts by editing earlier members, so many pairs fall near the threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(n_clusters):
        members = [
            words(
                rng.choice([3, 8, 9, 12, 19, 21, 35, 37, 60, 70, 125, 135, 300]),
                cluster_id,
            )
        ]
        for _ in range(9):
            text = list(rng.choice(members))
            pos = rng.choice([0, len(text), rng.randrange(len(text) + 1)])
            n = rng.randrange(len(text) // 4 + 2)
            text[pos : pos + rng.choice([0, n])] = words(
                rng.choice([0, 1, n]), rng.random()
            )
            members.append(text)
        texts += members
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


def test_groups_match_brute_force_with_edge_case_rows_and_large_cluster(spark):
    base = words(150, 500)
    passage = make_text(120, 501)
    long_text = make_edge_case_rows()[-2][1]
    cluster = [
        (1_000 + n, " ".join([*base[:n], "other", *base[n + n % 11 :]]))
        for n in range(120)
    ]
    boilerplate = [
        (2_000 + n, f"{passage} {make_text(2 * n, 600 + n)}") for n in range(40)
    ]
    duplicates = [
        (3_000, long_text.upper()),
        (3_001, f"{long_text} and more"),
        (None, cluster[5][1]),
        *[cluster[7]] * 3,
    ]
    rows = (
        make_near_duplicates(0, 40)
        + cluster
        + boilerplate
        + duplicates
        + make_edge_case_rows()
    )
    expected = reference_groups(rows, 5, Fraction(4, 5))
    assert sorted_tuples(
        find_similar_groups(make_documents(spark, rows), block_tokens=20_000).collect()
    ) == sorted_tuples(expected)
    assert (
        max(row[3] for row in expected) > 60
        and sum(row[3] == 0 for row in expected) > 50
    )


@pytest.mark.parametrize("n, threshold", [(1, Fraction(2, 5)), (3, Fraction(9, 10))])
def test_pairs_match_brute_force_with_custom_settings_and_broadcast_disabled(
    spark, configure, n, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows, first_ids = make_near_duplicates(1, 25), {}
    for doc_id, text in rows:
        first_ids.setdefault(shingles(text, n), doc_id)
    scored_pairs = (
        (first_ids[a], first_ids[b], Fraction(len(a & b), len(a | b)))
        for a, b in combinations(first_ids, 2)
    )
    expected = [
        (left, right, float(similarity))
        for left, right, similarity in scored_pairs
        if similarity >= threshold
    ]
    pairs_df = find_similar_pairs(
        make_documents(spark, rows), n, float(threshold), block_tokens=3_000
    )
    assert len(expected) > 50 and sorted_tuples(pairs_df.collect()) == sorted_tuples(
        expected
    )


def test_groups_match_brute_force_when_aqe_switches_to_broadcast_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "500",
        }
    )
    aqe_session = clone_session(
        spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "10m"}
    )
    base = words(150, 500)
    rows = make_near_duplicates(3, 10) + [
        (1_000 + n, " ".join([*base[:n], "other", *base[n + n % 11 :]]))
        for n in range(60)
    ]
    groups_df = find_similar_groups(
        make_documents(aqe_session, rows), block_tokens=5_000
    )
    assert sorted_tuples(groups_df.collect()) == sorted_tuples(
        reference_groups(rows, 5, Fraction(4, 5))
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    base = words(129, 1)
    rows = [(3, base[:84]), (2, base[:104]), (1, base), (4, base[:67])]
    groups_df = find_similar_groups(
        make_documents(spark, [(doc_id, " ".join(text)) for doc_id, text in rows])
    )
    assert sorted(row[:4] for row in groups_df.collect()) == [
        (1, 125, 1, 1),
        (2, 100, 1, 2),
        (3, 80, 1, 1),
        (4, 63, 4, 0),
    ]


def test_screening_prunes_unrelated_texts_and_their_exact_duplicates(spark):
    rows = [
        (n, f"{make_text(20, 0)} {make_text(200, 1 + n % 50)}") for n in range(100)
    ] + [(100, make_text(200, 7))]
    _, sets = screen_sets(make_documents(spark, rows), 5, FOUR_FIFTHS)
    assert sorted(
        (row.first_id, row.n_rows) for row in sets.collect() if row.is_open
    ) == [(6, 2), (100, 1)]


def test_allocation_avoids_shared_boilerplate(spark):
    texts = [
        f"{make_text(150, 0)} {make_text(100, 1 + n // 2)} end{n}" for n in range(60)
    ]
    sets = TokenSets.of_texts(pa.array(texts), 5)
    rows = zip(range(60), sets.sizes.tolist(), sets.binary().to_pylist())
    entries = build_bucket_entries(
        spark.createDataFrame(rows, "node long, n_shingles long, tokens binary"),
        FOUR_FIFTHS,
    )
    assert tuple(
        entries.selectExpr("max(n_listed)", "count(DISTINCT node)").first()
    ) == (2, 60)


@settings(deadline=None)
@given(
    st.lists(st.text("aAb \n", max_size=30), min_size=1, max_size=6), st.integers(1, 5)
)
def test_token_sets_preserve_shingle_counts_and_overlaps(texts, n):
    sets = TokenSets.of_binary(TokenSets.of_texts(pa.array(texts), n).binary())
    tokens = [set(part) for part in np.split(sets.tokens, np.cumsum(sets.sizes))[:-1]]
    assert sets.sizes.tolist() == [len(shingles(text, n)) for text in texts]
    for (left, left_text), (right, right_text) in combinations(zip(tokens, texts), 2):
        assert len(left & right) == len(
            shingles(left_text, n) & shingles(right_text, n)
        )


@settings(deadline=None)
@given(st.integers(1, 200), st.integers(0, 99))
def test_allocation_greedily_picks_cheapest_available_unit(size, seed):
    (n_segments,) = FOUR_FIFTHS.n_segments(np.array([size.bit_length() - 1]))
    costs = np.random.default_rng(seed).permutation(2 * n_segments).reshape(-1, 2)
    expected = [0] * n_segments
    for _ in range(2 * size // 9 + 1):
        expected[
            min(
                (costs[segment, units], segment)
                for segment, units in enumerate(expected)
                if units < 2
            )[1]
        ] += 1
    assert (
        FOUR_FIFTHS.allocate(
            np.zeros(n_segments, int), np.full(n_segments, size), costs
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "options", [{"threshold": 0}, {"threshold": 1.1}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(spark, options):
    with pytest.raises(ValueError):
        find_similar_groups(make_documents(spark, []), **options)


def test_drop_similar_keeps_one_row_per_group_and_all_rows_without_words(spark):
    near_duplicates = [
        (doc_id, text) for doc_id, text in make_near_duplicates(2, 15) if text
    ]
    canonical_ids = {
        component
        for _, _, component, _, _ in reference_groups(
            near_duplicates, 5, Fraction(4, 5)
        )
    }
    null_id_duplicates = [
        (None, near_duplicates[0][1]),
        (None, near_duplicates[-1][1].upper()),
    ]
    docs = make_documents(
        spark,
        [*near_duplicates, *null_id_duplicates, *make_edge_case_rows(), (902, "")],
    )
    deduplicated_df = drop_similar(docs)
    expected = [
        *(row for row in near_duplicates if row[0] in canonical_ids),
        *set(make_edge_case_rows()),
        (902, ""),
    ]
    assert deduplicated_df.columns == docs.columns and len(canonical_ids) < len(
        near_duplicates
    )
    assert sorted_tuples(row[:2] for row in deduplicated_df.collect()) == sorted_tuples(
        expected
    )


def test_drop_similar_handles_empty_input(spark):
    assert drop_similar(make_documents(spark, [])).collect() == []
