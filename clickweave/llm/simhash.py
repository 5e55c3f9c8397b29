"""Near-duplicate detection using SimHash (Charikar, 2002), with bit-sliced fingerprint comparison."""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.arrays import concat_ranges, start_offsets, to_lists
from clickweave.llm.batches import Words, slice_texts, rebatch_by_key
from clickweave.llm.bit_planes import find_hamming_pairs, from_bits
from clickweave.llm.components import (
    LINKS_SCHEMA,
    connected_components,
    merge_trees,
    build_star_links,
)
from clickweave.llm.documents import (
    KEY_FIELDS,
    document_key,
    restore_input_columns,
    prefix_input_columns,
    text_or_empty,
)
from clickweave.operators.skew import KeyLoad, lookup_join
from clickweave.sources.scratch import store

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4

_HASH_SEED = 42

# Upper bound on the expected bucket size for uniformly random fingerprints.
_RANDOM_BUCKET_SIZE = 1_024


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every input row.

    Documents are linked if their fingerprints are within Hamming distance ``radius``, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts have fingerprint 0, so they are grouped together.
    Texts are never truncated. Rows that share an id are grouped independently by text, and duplicate rows are
    preserved. Rows with a null id are linked as usual; a group with only null ids has a null ``component_id``.
    Other columns are ignored, and empty input produces an empty result.
    """
    return _assign_groups(docs, shingle_words, radius).selectExpr(
        "doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Ties on id are broken by a hash of the text.
    If the text is also identical, an arbitrary row is kept.
    """
    canonical_keys = (
        _assign_groups(docs, shingle_words, radius)
        .where("key = leader.key")
        .select("key.*")
    )
    keyed_docs = docs.select(
        *(document_key()[field].alias(field) for field in KEY_FIELDS),
        *prefix_input_columns(docs),
    )
    return restore_input_columns(
        keyed_docs.dropDuplicates(KEY_FIELDS).join(
            canonical_keys.distinct(), KEY_FIELDS, "left_semi"
        )
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than ``shingle_words`` is one shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(texts[chunk], shingle_words)
                    for chunk in slice_texts(texts)
                ]
            )
        )

    return simhash(text)


def find_hamming_links(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, tile_rows: int = 16_384
) -> DataFrame:
    """Return ``(node, parent)`` edges that connect, possibly transitively, all distinct fingerprints within ``radius``.

    When split into ``radius + key_blocks`` bit blocks, fingerprints within the radius match on at least
    ``key_blocks`` of them, so they share a bucket for some combination of blocks. Buckets larger than ``tile_rows``
    are split into sub-buckets, and each pair of sub-buckets forms a tile. A tile emits a spanning forest of its
    matching pairs instead of every pair. ``fingerprints`` is scanned more than once.
    """
    key_blocks = key_block_count(fingerprints.count(), radius)
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in _build_block_masks(radius, key_blocks)
    ]
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    sub_buckets = KeyLoad.measure(bucketed, "bucket", tile_rows).divide(
        bucketed, "fingerprint"
    )
    tiles = sub_buckets.withColumn(
        "partner", F.expr("explode(sequence(0, pieces - 1))")
    ).selectExpr(
        "xxhash64(bucket, least(piece, partner), greatest(piece, partner)) AS tile",
        "tinyint(sign(piece - partner)) AS side",
        "fingerprint",
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", "side", "fingerprint"
    )
    return sorted_tiles.mapInArrow(partial(_link_tiles, radius=radius), LINKS_SCHEMA)


def key_block_count(n_fingerprints: int, radius: int) -> int:
    """Return the number of key blocks that keeps buckets of unrelated fingerprints small. Affects performance only."""
    return next(
        n
        for n in count(2)
        if n_fingerprints <= _RANDOM_BUCKET_SIZE * 2 ** (64 * n // (radius + n))
    )


def _assign_groups(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``fingerprint`` and ``leader`` (key and id of its group's canonical row)."""
    simhash = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprinted = store(docs.select(document_key().alias("key"), "doc_id", simhash))
    distinct_fingerprints = store(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(F.struct("key", "doc_id")).alias("first")
        )
    )
    components = connected_components(
        find_hamming_links(distinct_fingerprints, radius)
    ).withColumnRenamed("node", "fingerprint")
    members = store(components.join(distinct_fingerprints, "fingerprint"))
    with_canonical = lookup_join(
        members, members.groupBy("root").agg(F.min("first").alias("leader")), "root"
    )
    groups = distinct_fingerprints.join(
        with_canonical.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return lookup_join(
        fingerprinted,
        groups.selectExpr("fingerprint", "coalesce(leader, first) AS leader"),
        "fingerprint",
    )


def _build_block_masks(radius: int, key_blocks: int) -> list[int]:
    """Return a signed 64-bit mask for every combination of ``key_blocks`` blocks."""
    n_blocks = radius + key_blocks
    blocks = [
        2**high - 2**low
        for low, high in pairwise(64 * i // n_blocks for i in range(n_blocks + 1))
    ]
    return [
        (sum(selected) + 2**63) % 2**64 - 2**63
        for selected in combinations(blocks, key_blocks)
    ]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(lengths, words.counts - lengths + 1, 0)
    shingle_starts = concat_ranges(words.bounds[:-1], n_shingles)

    separator = pa.scalar(b" ", pa.large_binary())
    joined_words = pc.binary_join(
        to_lists(words.values(), [len(words.starts)]), separator
    )[0].as_py()
    offsets = np.append(0, np.cumsum(words.ends - words.starts + 1))
    slices = map(
        slice,
        offsets[shingle_starts].tolist(),
        (offsets[shingle_starts + np.repeat(lengths, n_shingles)] - 1).tolist(),
    )
    digests = map(
        xxhash.xxh64_intdigest,
        map(joined_words.__getitem__, slices),
        repeat(_HASH_SEED),
    )
    hash_bytes = (
        np.fromiter(digests, np.uint64, len(shingle_starts))
        .view(np.uint8)
        .reshape(-1, 8)
        .T.copy()
    )

    bit_counts = np.zeros((len(texts), 64), np.int64)
    nonempty_rows = np.flatnonzero(n_shingles)
    for bit in range(64):
        is_set = (hash_bytes[bit // 8] >> bit % 8) & 1
        bit_counts[nonempty_rows, bit] = np.add.reduceat(
            is_set, start_offsets(n_shingles)[nonempty_rows], dtype=np.int32
        )
    return from_bits(2 * bit_counts > n_shingles[:, None])


def _link_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges per tile, comparing side -1 with side 1, or each row with later rows if the tile has one sub-bucket."""
    for table in rebatch_by_key(batches, "tile"):
        tiles, sides, fingerprints = map(np.asarray, table.columns)
        indices = np.arange(len(fingerprints))
        tile_ends = np.searchsorted(tiles, tiles, "right")
        left_cumsum = np.cumsum(sides < 0)
        candidate_starts = np.where(
            sides > 0, tile_ends, indices + 1 + left_cumsum[tile_ends - 1] - left_cumsum
        )
        roots = indices
        for left, right in find_hamming_pairs(
            fingerprints, candidate_starts, tile_ends, radius
        ):
            roots = merge_trees(roots, left, right)
        yield build_star_links(
            fingerprints[roots != indices], fingerprints[roots[roots != indices]]
        )
