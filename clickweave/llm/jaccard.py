"""Exact set similarity self-join of documents, using the Jaccard similarity of their word shingles.

1. Prefilter. Deduplicate identical sets, and prune sets whose segments already rule out any match.
2. Index. For each remaining set, emit a posting for each segment's subset and for each of its one-token deletions.
3. Allocate. The cost of probing a posting list is its length. Each set allocates the probe budget required by the
   pigeonhole principle to its cheapest segments, which avoids boilerplate shared across the corpus.
4. Verify. Compute the exact intersection size of each candidate pair, tile by tile.

No step introduces false negatives. Shingles are compared by 64-bit hash, and whole sets by 128-bit hash.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.arrays import concat_ranges
from clickweave.llm.batches import slice_texts, rebatch_by_key
from clickweave.llm.components import LINKS_SCHEMA, connected_components
from clickweave.llm.documents import (
    document_key,
    restore_input_columns,
    prefix_input_columns,
    text_or_empty,
)
from clickweave.llm.segments import PigeonholeScheme
from clickweave.llm.set_screening import screen_sets
from clickweave.llm.set_tiles import assign_tiles, tile_forests, tile_pairs
from clickweave.llm.shingles import TokenSets
from clickweave.operators.skew import (
    bounded_join,
    lookup_join,
    repartition_across_cores,
)
from clickweave.sources.scratch import store, get_folder_manager, temporary_tables

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Number of tokens per candidate block. Each verification task holds two blocks in memory.
BLOCK_TOKENS = 750_000

# Sentinel segment number for the postings of guest sets, which are indexed but do not probe.
_GUEST_MARKER = -1


def find_similar_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links, representative_id)`` for every row.

    Each text is split on ASCII whitespace, lowercased (A-Z only) and converted to a set of shingles of
    ``shingle_words`` words. A shorter text forms a single shingle. Two rows are linked if the Jaccard similarity of
    their sets is at least ``threshold``. ``n_links`` is the number of other rows linked to the row.
    ``component_id`` is the smallest id in its connected component, and ``representative_id`` is the smallest id with
    an identical shingle set.

    Null and empty texts have an empty set and no links. Texts are never truncated. Rows that share an id are matched
    on their own text, and duplicate rows link to each other and are all returned. Rows with a null id link normally;
    the smallest id of a group is null only if all its ids are null. Other columns are ignored, and empty input
    returns an empty result.
    """
    join = _SimilarityJoin(docs, shingle_words, threshold, block_tokens)
    linked_sets = join.linked_sets()
    component_ids = (
        linked_sets.where("n_links > 0")
        .groupBy("root")
        .agg(F.min("first_id").alias("leader"))
    )
    linked_sets = lookup_join(linked_sets, component_ids, "root", "left")
    rows = lookup_join(
        join.members,
        linked_sets.select("set", "first_id", "leader", "n_rows", "n_links"),
        "set",
        "left",
    )
    return rows.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(leader, first_id, doc_id) AS component_id",
        "nvl(n_rows - 1, 0) + nvl(n_links, 0) AS n_links",
        "nvl(first_id, doc_id) AS representative_id",
    )


def drop_similar(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Drop near-duplicates, keeping exactly one row per ``find_similar_groups`` component with all its columns.

    The row with the smallest id is kept, with nulls sorted last. Ties on id are broken by a hash of the text, and
    ties on both are broken arbitrarily. Rows without words have no links, so they are all kept.
    """
    join = _SimilarityJoin(docs, shingle_words, threshold, block_tokens)
    linked_sets = join.linked_sets()
    canonical_keys = (
        linked_sets.groupBy("root").agg(F.min("key").alias("key")).select("key")
    )
    linked_keys = store(
        lookup_join(join.members, linked_sets.select("set"), "set", "left_semi")
        .select("key")
        .distinct()
    )
    rows = docs.select(document_key().alias("key"), *prefix_input_columns(docs))
    n_linked = linked_keys.count()
    canonical_rows = bounded_join(
        rows, canonical_keys, n_linked, "key", "left_semi"
    ).dropDuplicates(["key"])
    return restore_input_columns(
        bounded_join(rows, linked_keys, n_linked, "key", "left_anti").union(
            canonical_rows
        )
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``(left_id, right_id, similarity)`` for each similar pair of distinct sets, smaller id on the left.

    Each set is identified by its ``representative_id``; see ``find_similar_groups`` for that and for edge cases. Null
    ids sort last. Exact duplicates add no rows, but n near-duplicates can produce n (n - 1) / 2 pairs.
    """
    join = _SimilarityJoin(docs, shingle_words, threshold, block_tokens)
    schema = "one long, other long, similarity double"
    pairs = join.tiles.mapInArrow(
        partial(tile_pairs, pigeonhole=join.pigeonhole), schema
    )
    sorted_ids = F.array_sort(F.array("one", "other"))
    return pairs.select(
        sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "similarity"
    )


class _SimilarityJoin:
    """Intermediate tables: distinct ``sets`` keyed by ``node``, their rows (``members``) and candidate ``tiles``."""

    def __init__(
        self, docs: DataFrame, shingle_words: int, threshold: float, block_tokens: int
    ):
        if shingle_words < 1:
            raise ValueError("a shingle needs at least one word")
        self.pigeonhole = PigeonholeScheme(
            Fraction(threshold).limit_denominator(10_000)
        )
        self.members, sets = screen_sets(docs, shingle_words, self.pigeonhole)
        self.sets = store(sets.withColumn("node", F.monotonically_increasing_id()))
        candidate_sets = store(
            _with_tokens(self.sets.where("is_open"), docs, shingle_words)
        )
        folder_manager = get_folder_manager(docs.sparkSession)
        with temporary_tables(docs.sparkSession):
            entries = store(
                build_bucket_entries(candidate_sets, self.pigeonhole), folder_manager
            )
        self.tiles = assign_tiles(entries, candidate_sets, block_tokens)

    def linked_sets(self) -> DataFrame:
        """Return the ``sets`` that have duplicates or links, with component ``root`` and ``n_links`` to other sets."""
        verify = partial(tile_forests, pigeonhole=self.pigeonhole)
        forests = store(self.tiles.mapInArrow(verify, f"{LINKS_SCHEMA}, n_links long"))
        roots = connected_components(
            forests.where("parent < node").select("node", "parent")
        )
        link_counts = (
            forests.groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
            .join(roots, "node", "left")
        )
        matched_sets = store(
            self.sets.join(link_counts, "node", "left").where(
                "n_rows > 1 OR n_links > 0"
            )
        )
        return matched_sets.withColumn("root", F.coalesce("root", "node"))


def build_bucket_entries(sets: DataFrame, pigeonhole: PigeonholeScheme) -> DataFrame:
    """Return ``(node, bucket, n_listed, probing)`` for the buckets each set probes and the sets indexed in them.

    ``sets`` has columns ``(node, n_shingles, tokens)``. Each signature has one bucket for whole subsets and one for
    one-token deletions. For any two similar sets, the larger probes a bucket that contains the other.
    """
    schema = "signature long, node long, segment int, deleted boolean"
    postings = sets.select("node", "tokens").mapInArrow(
        partial(_emit_postings, pigeonhole=pigeonhole), schema
    )
    count_exprs = F.expr("count_if(NOT deleted) AS n_whole"), F.expr(
        "count_if(deleted) AS n_deleted"
    )
    shared_signatures = (
        postings.groupBy("signature")
        .agg(*count_exprs)
        .where("n_whole > 0 AND n_whole + n_deleted > 1")
    )
    index = store(lookup_join(postings, shared_signatures, "signature"))

    candidate_probes = index.where(F.col("segment") != _GUEST_MARKER).join(
        sets.select("node", "n_shingles"), "node"
    )
    # Keep each set in one partition. If it were split, each part would skip as many units as the whole set is allowed.
    candidate_probes = repartition_across_cores(
        candidate_probes, "node"
    ).sortWithinPartitions("node", "segment")
    probes = candidate_probes.mapInArrow(
        partial(_probe, pigeonhole=pigeonhole), candidate_probes.schema
    )
    entry_exprs = (
        "node",
        "xxhash64(signature, deleted) AS bucket",
        "if(deleted, n_deleted, n_whole) AS n_listed",
    )
    probes = store(probes.selectExpr(*entry_exprs, "true AS probing"))
    bucket_members = lookup_join(
        index.selectExpr(*entry_exprs, "false AS probing"),
        probes.select("bucket").distinct(),
        "bucket",
    )
    return probes.unionByName(bucket_members)


def _with_tokens(sets: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """Add ``tokens`` by re-reading and shingling one document per set."""

    @F.arrow_udf("binary")
    def tokenize(texts: pa.Array) -> pa.Array:
        chunks = (
            TokenSets.of_texts(texts[row_slice], shingle_words).binary()
            for row_slice in slice_texts(texts)
        )
        return pa.concat_arrays(list(chunks))

    texts = bounded_join(
        docs.select(document_key().alias("key"), "text"), sets, sets.count(), "key"
    )
    with_tokens = texts.select(
        "node",
        "n_shingles",
        "n_rows",
        "first_id",
        tokenize(text_or_empty()).alias("tokens"),
    )
    return with_tokens.dropDuplicates(["node"])


def _emit_postings(
    batches: Iterator[pa.RecordBatch], pigeonhole: PigeonholeScheme
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in filter(len, batches)
        for row_slice in slice_texts(batch["tokens"])
    ):
        for is_guest, subsets in enumerate(
            pigeonhole.subsets(TokenSets.of_binary(chunk["tokens"]))
        ):
            nodes = np.repeat(
                np.asarray(chunk["node"])[subsets.members], subsets.n_segments
            )
            segments = np.where(
                is_guest,
                _GUEST_MARKER,
                concat_ranges(0 * subsets.n_segments, subsets.n_segments),
            ).astype(np.int32)
            variants = (subsets.signatures, slice(None), False), (
                subsets.less_one(),
                subsets.places,
                True,
            )
            for signatures, indices, deleted in variants:
                columns = {
                    "signature": signatures.view(np.int64),
                    "node": nodes[indices],
                    "segment": segments[indices],
                }
                yield pa.record_batch(
                    columns | {"deleted": np.full(len(signatures), deleted)}
                )


def _probe(
    batches: Iterator[pa.RecordBatch], pigeonhole: PigeonholeScheme
) -> Iterator[pa.RecordBatch]:
    """Select each set's probe postings. In the output, ``deleted`` identifies which posting list to probe."""
    for table in rebatch_by_key(batches, "node"):
        column_names = (
            "node",
            "segment",
            "deleted",
            "n_whole",
            "n_deleted",
            "n_shingles",
        )
        nodes, segments, deleted, n_whole, n_deleted, set_sizes = (
            np.asarray(table[name]) for name in column_names
        )
        is_new_node = np.append(True, nodes[1:] != nodes[:-1])
        is_new_segment = is_new_node | (np.diff(segments, prepend=0) != 0)
        group_ids = np.cumsum(is_new_segment) - 1
        costs = np.where(deleted, 0, n_whole - 1), np.where(deleted, n_whole, n_deleted)
        costs = np.column_stack([np.bincount(group_ids, cost) for cost in costs])
        units = pigeonhole.allocate(
            np.cumsum(is_new_node)[is_new_segment] - 1, set_sizes[is_new_segment], costs
        )[group_ids]

        probes_whole = np.where(deleted, units == 2, (units > 0) & (n_whole > 1))
        probes_deleted = ~deleted & (units == 2) & (n_deleted > 0)
        for mask, target_deleted in ((probes_whole, False), (probes_deleted, True)):
            probes = table.filter(mask).drop_columns("deleted")
            probes = probes.append_column(
                "deleted", pa.repeat(target_deleted, len(probes))
            )
            yield from probes.select(table.column_names).to_batches()
