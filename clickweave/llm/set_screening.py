"""First pass of the Jaccard join: prune sets that have a zero-cost allocation.

A set with H + 1 subsets that no other set shares differs from every other set by more than H tokens, so it can skip
both probing and indexing. This holds for most of a corpus, and checking it takes one signature per segment, whereas
one-deletion neighbourhoods take one per token.

Signatures are truncated to 32 bits and packed for the shuffle. A hash collision can only keep a set in the join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clickweave.llm.batches import extract_byte_ranges, concat_text_bytes, slice_texts
from clickweave.llm.documents import document_key, text_or_empty
from clickweave.llm.segments import PigeonholeScheme
from clickweave.llm.shingles import TokenSets, splitmix64_finalize
from clickweave.session import get_compute_parallelism
from clickweave.sources.scratch import store

# Approximate input text size per reduce task, and the number of signatures combined map-side before the shuffle.
_TEXT_BYTES_PER_TASK = 32 << 20
_SIGNATURES_PER_BATCH = 500_000

# An ``owner`` identifies a (set, band) pair: the set's digest prefix, with the band in these low bits.
_BAND_BITS = 6
# Sentinel owner for a signature that is already known to be shared.
_MULTIPLE_OWNERS = -1

# A row holds document metadata, an owner's surplus (``spare``) or shared (``lost``) subset count, or packed signatures.
_ROW_SCHEMA = pa.schema(
    {
        "task": pa.int32(),
        "doc_id": pa.int64(),
        "key": pa.struct({"id": pa.int64(), "digest": pa.int64()}),
        "set": pa.struct({"high": pa.int64(), "low": pa.int64()}),
        "n_shingles": pa.int64(),
        **dict.fromkeys(["owner", "spare", "lost"], pa.int64()),
        **dict.fromkeys(["signatures", "owners"], pa.binary()),
    }
)


def screen_sets(
    docs: DataFrame, shingle_words: int, pigeonhole: PigeonholeScheme
) -> tuple[DataFrame, DataFrame]:
    """Return ``(doc_id, key, set, n_shingles)`` for each input row, and a DataFrame of distinct non-empty sets.

    Each distinct set has its ``n_shingles``, its row count ``n_rows``, its minimum document ID ``first_id``, the
    ``key`` of a representative row, and an ``is_open`` flag that is true if it may be similar to another set.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_tasks = max(
        get_compute_parallelism(docs.sparkSession),
        math.ceil(n_bytes / _TEXT_BYTES_PER_TASK),
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        document_key().alias("key"),
        text_or_empty().alias("text"),
    )
    mapped = texts.mapInArrow(
        _SignaturePartitioner(shingle_words, pigeonhole, n_tasks).send,
        from_arrow_schema(_ROW_SCHEMA),
    )
    reduced = store(
        mapped.repartitionById(n_tasks, "task").mapInArrow(
            _count_shared_signatures, mapped.schema
        )
    )

    members = reduced.where("set IS NOT NULL").select(
        "doc_id", "key", "set", "n_shingles"
    )
    surplus = (
        reduced.where("owner IS NOT NULL")
        .groupBy("owner")
        .agg(F.expr("min(spare) - sum(nvl(lost, 0)) AS spare"))
    )
    candidate_prefixes = (
        surplus.where("spare < 0")
        .select(F.shiftright("owner", _BAND_BITS).alias("start"))
        .distinct()
    )
    sets = members.where("n_shingles > 0").groupBy("set", "n_shingles")
    sets = sets.agg(
        F.count("*").alias("n_rows"),
        F.min("doc_id").alias("first_id"),
        F.min("key").alias("key"),
    )
    sets = sets.join(
        candidate_prefixes,
        F.shiftright("set.high", _BAND_BITS) == F.col("start"),
        "left",
    )
    return members, sets.withColumn("is_open", F.isnotnull("start")).drop("start")


@dataclass(frozen=True)
class _SignaturePartitioner:
    shingle_words: int
    pigeonhole: PigeonholeScheme
    n_tasks: int

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in (
            source[chunk]
            for source in filter(len, batches)
            for chunk in slice_texts(source["text"])
        ):
            sets = TokenSets.of_texts(batch["text"], self.shingle_words)
            high, low = sets.digests().T
            set_columns = {
                "set": pa.StructArray.from_arrays([high, low], ["high", "low"]),
                "n_shingles": sets.sizes,
            }
            # Salt with the document ID to avoid skew: duplicates share a digest and would land in one partition.
            tasks = (high ^ np.asarray(batch["key"].field("id"))) % self.n_tasks
            yield _rows(
                task=tasks, doc_id=batch["doc_id"], key=batch["key"], **set_columns
            )

            for subsets in self.pigeonhole.subsets(sets):
                nonempty_indices = subsets.places[
                    np.diff(subsets.places, prepend=-1) > 0
                ]
                n_nonempty = np.diff(
                    np.searchsorted(nonempty_indices, np.cumsum(subsets.n_segments)),
                    prepend=0,
                )
                owners = (
                    high[subsets.members] >> _BAND_BITS << _BAND_BITS | subsets.bands
                )
                surplus = n_nonempty - self.pigeonhole.units_against_any(
                    sets.sizes[subsets.members]
                )
                yield _rows(task=tasks[subsets.members], owner=owners, spare=surplus)
                buffer.append(
                    (
                        subsets.signatures[nonempty_indices],
                        np.repeat(owners, n_nonempty),
                    )
                )
            if (
                sum(len(signatures) for signatures, _ in buffer)
                >= _SIGNATURES_PER_BATCH
            ):
                yield from self._packed(buffer)
                buffer = []
        yield from self._packed(buffer)

    def _packed(
        self, buffer: list[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[pa.RecordBatch]:
        """Yield shared-signature counts, then one row of packed, deduplicated signatures per target partition."""
        if not any(len(signatures) for signatures, _ in buffer):
            return
        signatures, owners, (sharing_owners, n_shared) = _merge_signatures(
            *map(np.concatenate, zip(*buffer))
        )
        yield _rows(
            task=(sharing_owners >> _BAND_BITS) % self.n_tasks,
            owner=sharing_owners,
            lost=n_shared,
        )
        tasks = ((signatures >> 32) * self.n_tasks >> 32).view(np.int64)
        starts = np.flatnonzero(np.diff(tasks, prepend=-1))
        ends = np.append(starts[1:], len(tasks))
        packed = {"signatures": signatures.astype(np.uint32), "owners": owners}
        yield _rows(
            task=tasks[starts],
            **{
                name: extract_byte_ranges(array, starts, ends)
                for name, array in packed.items()
            },
        )


def _count_shared_signatures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate packed signatures into a shared-signature count per owner. Other rows pass through."""
    signatures, owners = [], []
    for batch in batches:
        yield batch.filter(batch["signatures"].is_null())
        signatures.append(
            concat_text_bytes(batch["signatures"].drop_null(), b"")[0].view(np.uint32)
        )
        owners.append(
            concat_text_bytes(batch["owners"].drop_null(), b"")[0].view(np.int64)
        )
    if any(map(len, owners)):
        *_, (sharing_owners, n_shared) = _merge_signatures(
            np.concatenate(signatures), np.concatenate(owners)
        )
        yield _rows(owner=sharing_owners, lost=n_shared)


def _merge_signatures(
    signatures: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
    """Return sorted distinct signatures, each one's owner (or ``_MULTIPLE_OWNERS``), and shared counts per owner."""
    order = np.argsort(signatures)
    signatures = signatures[order]
    owners = owners[order]
    is_first = np.append(True, signatures[1:] != signatures[:-1])
    groups = np.cumsum(is_first) - 1
    is_shared = np.zeros(groups[-1] + 1, bool)
    is_shared[groups[1:][~is_first[1:] & (owners[1:] != owners[:-1])]] = True
    shared_indices = np.flatnonzero(is_shared[groups] & (owners != _MULTIPLE_OWNERS))
    _, unique_indices = np.unique(
        splitmix64_finalize(signatures[shared_indices].astype(np.uint64)).view(np.int64)
        ^ owners[shared_indices],
        return_index=True,
    )
    shared_counts = np.unique(
        owners[shared_indices[unique_indices]], return_counts=True
    )
    return (
        signatures[is_first],
        np.where(is_shared, _MULTIPLE_OWNERS, owners[is_first]),
        shared_counts,
    )


def _rows(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a record batch matching ``_ROW_SCHEMA``, filling unspecified columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        {name: columns.get(name, pa.nulls(n_rows)) for name in _ROW_SCHEMA.names}
    ).cast(_ROW_SCHEMA)
