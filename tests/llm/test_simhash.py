import numpy as np
import pyarrow as pa
import pytest
import xxhash

from clickweave.llm import simhash
from clickweave.llm.batches import rebatch_by_key
from clickweave.llm.bit_planes import find_hamming_pairs
from clickweave.llm.components import LINKS_SCHEMA, connected_components
from tests.llm.corpus import (
    make_documents,
    lower,
    make_edge_case_rows,
    make_text,
    split,
    sorted_tuples,
    words,
)


def plain_fingerprint(text: str | None) -> int:
    tokens = split(lower(text))
    shingles = [
        " ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    value = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return value - 2**64 * (value >> 63)


def hamming_distances(fingerprints) -> np.ndarray:
    bits = np.array(fingerprints, np.int64).view(np.uint64)
    return np.bitwise_count(bits[:, None] ^ bits)


def reachability_matrix(fingerprints, radius: int) -> np.ndarray:
    reachable = hamming_distances(fingerprints) <= radius
    while not np.array_equal(next_reachable := reachable @ reachable, reachable):
        reachable = next_reachable
    return reachable


def make_clustered_fingerprints(n: int) -> np.ndarray:
    """Generate unique fingerprints, each within a few bit flips of one of three cluster centres."""
    rng = np.random.default_rng(0)
    flip_masks = (np.int64(1) << rng.integers(0, 64, (n, 5))) * (
        rng.random((n, 5)) < 0.7
    )
    return np.unique(
        rng.choice(rng.integers(-(2**63), 2**63, 3), n)
        ^ np.bitwise_xor.reduce(flip_masks, axis=1)
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_comparison_matches_popcount(radius):
    fingerprints = np.random.default_rng(1).choice(
        make_clustered_fingerprints(300), 333
    )
    starts, ends = np.sort(
        np.random.default_rng(2).integers(
            0, len(fingerprints) + 1, (2, len(fingerprints))
        ),
        axis=0,
    )
    actual = sorted(
        pair
        for left, right in find_hamming_pairs(fingerprints, starts, ends, radius)
        for pair in zip(left, right)
    )
    assert actual == [
        (i, j)
        for i, j in np.argwhere(hamming_distances(fingerprints) <= radius)
        if starts[i] <= j < ends[i]
    ]


def test_rebatch_never_splits_key_across_batches():
    keys = [1, 1, 1, 1, 2, 3, 3, 3, 3, 3, 4]
    batches = pa.table({"key": keys}).to_batches(2)
    keys_by_batch = [
        table["key"].to_pylist() for table in rebatch_by_key(batches, "key")
    ]
    assert (
        sum(keys_by_batch, []) == keys
        and sum(len(set(batch_keys)) for batch_keys in keys_by_batch) == 4
    )


def test_key_block_count_grows_with_corpus_size():
    assert [
        simhash.key_block_count(n, 4) for n in (0, 10**9, 10**11, 10**12)
    ] == [2, 2, 3, 4]


@pytest.mark.parametrize("key_blocks", [2, 3])
def test_tiling_skewed_buckets_preserves_connected_components(
    spark, monkeypatch, key_blocks
):
    monkeypatch.setattr(simhash, "key_block_count", lambda *_: key_blocks)
    fingerprints = make_clustered_fingerprints(400)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    roots = dict(
        connected_components(
            simhash.find_hamming_links(fingerprints_df, tile_rows=8)
        ).collect()
    )
    expected = [fingerprints[row].min() for row in reachability_matrix(fingerprints, 4)]
    assert [
        roots.get(value, value) for value in fingerprints.tolist()
    ] == expected and 3 < len(set(expected)) < 200


def test_long_chain_forms_single_component(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    nodes = np.random.default_rng(0).permutation(200).tolist()
    links_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])], LINKS_SCHEMA
    )
    assert sorted(connected_components(links_df).collect()) == [
        (node, 0) for node in range(200)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    base_words = words(900, 1)
    edited_rows = [
        (
            10 + n,
            " ".join([*base_words[: 100 * n], "changed", *base_words[100 * n + 1 :]]),
        )
        for n in range(6)
    ]
    short_rows = [
        (1, "One"),
        (2, "one  TWO\tthree"),
        (3, "one two three"),
        (4, "É a b c d"),
        (5, "é a b c d"),
    ]
    return [
        *edited_rows,
        *short_rows,
        (None, " ".join(base_words)),
        *((100 + n, make_text(60, 2)) for n in range(30)),
        *make_edge_case_rows(5_000),
    ]


def test_near_duplicate_groups_match_brute_force_on_edge_cases(spark, rows):
    fingerprints = [plain_fingerprint(text) for _, text in rows]
    groups = [
        [rows[index][0] for index in np.flatnonzero(row)]
        for row in reachability_matrix(fingerprints, 4)
    ]
    group_ids = [
        min((doc_id for doc_id in group if doc_id is not None), default=None)
        for group in groups
    ]
    expected = [
        (doc_id, value, group_id)
        for (doc_id, _), value, group_id in zip(rows, fingerprints, group_ids)
    ]
    assert sorted_tuples(
        simhash.find_near_duplicate_groups(make_documents(spark, rows)).collect()
    ) == sorted_tuples(expected)
    assert group_ids.count(10) > 3


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs = make_documents(spark, rows)
    deduplicated_rows = simhash.drop_near_duplicates(docs).collect()
    groups = {
        tuple(np.flatnonzero(row))
        for row in reachability_matrix([plain_fingerprint(text) for _, text in rows], 4)
    }
    min_doc_ids = [
        min((rows[n][0] for n in group if rows[n][0] is not None), default=None)
        for group in groups
    ]
    assert sorted((row.doc_id for row in deduplicated_rows), key=repr) == sorted(
        min_doc_ids, key=repr
    )
    assert set(deduplicated_rows) <= set(docs.collect())
