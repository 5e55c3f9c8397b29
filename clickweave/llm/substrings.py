"""Exact substring deduplication using seed-and-extend on winnowed anchors (Schleimer et al., 2003).

A *window* is ``min_words`` consecutive words, and its *anchor* is the n-gram within it that has the smallest
hash. Identical windows have identical anchors, so shuffling only the anchors loses no matches:

1. Seed. Join each anchor to its first occurrence in the corpus. This gives one candidate per occurrence,
   regardless of how many documents share the anchor.
2. Extend. Join the context of the first occurrence to the later document, and extend the match in both
   directions.
3. Windows that diverge from their candidate can still match each other. Hash these few windows in full and
   join them again, which makes the result exact.
4. Merge contiguous matches into maximal repeats.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.arrays import list_parent_indices, list_sizes, concat_ranges
from clickweave.llm.batches import (
    SLICE_BYTES,
    Words,
    extract_byte_ranges,
    slice_by_size,
    slice_texts,
)
from clickweave.llm.documents import (
    KEY_FIELDS,
    bind,
    document_key,
    restore_input_columns,
    prefix_input_columns,
    split_words,
    text_or_empty,
)
from clickweave.operators.skew import lookup_join
from clickweave.sources.scratch import store

MIN_WORDS = 20
ANCHOR_WORDS = 8

# Source documents are split into pages of this many words, plus a margin on both sides for match extension.
_PAGE_WORDS = 64

_KEY_TYPE = "struct<id: long, digest: long>"
_ANCHORS_SCHEMA = f"anchor long, key {_KEY_TYPE}, start int"
_FINDINGS_SCHEMA = f"key {_KEY_TYPE}, start int, end int, source {_KEY_TYPE}, source_start int, anchor long, wording long"


def find_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Return ``(doc_id, start, end, source_doc_id, source_start)`` for repeated spans of at least ``min_words`` words.

    The words in ``[start, end)`` (zero-based) match those at ``source_start`` in a document with a smaller id, or
    earlier in the same document. The spans cover every window that has an earlier occurrence, and may overlap.
    Edge cases are handled as in ``remove_repeats``, and duplicate rows are reported once.
    """
    doc_id, source_doc_id = (
        F.nullif(f"{key}.id", F.lit(2**63 - 1)) for key in ("key", "source")
    )
    return _find_maximal_repeats(docs, _Winnowing(min_words, anchor_words)).select(
        doc_id.alias("doc_id"),
        "start",
        "end",
        source_doc_id.alias("source_doc_id"),
        "source_start",
    )


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Remove the ``find_repeats`` spans from ``text``, and add ``n_words`` (before removal) and ``n_removed``.

    Words are split on ASCII whitespace and compared without normalization. Each word is removed with its trailing
    whitespace; all other formatting is preserved. Null and empty texts are unchanged, and long texts are searched
    in full. Null ids are ordered last, and ties on id are broken by a hash of the text. Rows with the same id and
    text are treated as one document and get the same result. Other columns pass through unless their name
    collides with an added column. Empty input produces an empty result.
    """
    repeats = _find_maximal_repeats(docs, _Winnowing(min_words, anchor_words))
    spans = store(
        repeats.groupBy("key").agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
    )
    keyed_docs = docs.select(
        document_key().alias("key"), *prefix_input_columns(docs)
    ).join(spans, "key", "left")
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )
    keyed_docs = keyed_docs.withColumn(
        "cut", remove_spans_udf(F.coalesce("input_text", F.lit("")), "spans")
    ).select("*", "cut.*")
    keyed_docs = keyed_docs.withColumn(
        "text", F.when(F.isnotnull("input_text"), F.col("text"))
    )
    return restore_input_columns(keyed_docs, "text", "n_words", "n_removed")


@dataclass(frozen=True)
class _Winnowing:
    """Anchor selection and match extension over Arrow batches of documents."""

    min_words: int
    anchor_words: int

    def __post_init__(self):
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must be between 1 and min_words")

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend beyond its anchor."""
        return self.min_words - self.anchor_words

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch[chunk]
            for input_batch in batches
            for chunk in slice_texts(input_batch["text"])
        ):
            words = Words.of(batch["text"])
            ngram_hashes = _hash_windows(_hash_words(words), self.anchor_words)
            _, positions = self._windows(words, ngram_hashes)
            positions = positions[np.diff(positions, prepend=-1) != 0]
            yield pa.record_batch(
                {
                    "anchor": ngram_hashes[positions],
                    **_word_position_columns(batch, words, positions),
                }
            )

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extend seeds, yielding matches (with ``source``) and unmatched seeded windows (with a ``wording`` hash)."""
        for batch in batches:
            sizes = np.asarray(
                pc.binary_length(batch["text"])
            ) + 8 * _PAGE_WORDS * list_sizes(batch["pages"])
            for chunk in slice_by_size(sizes, SLICE_BYTES):
                yield from self._extend(batch[chunk]).to_batches()

    def _extend(self, batch: pa.RecordBatch) -> pa.Table:
        pages = batch["pages"].flatten()
        seeds = pages.field("seeds").flatten()
        seed_pages = list_parent_indices(pages.field("seeds"))
        seed_docs = list_parent_indices(batch["pages"])[seed_pages]
        source_starts = np.asarray(seeds.field("source_start"))
        words = Words.of(batch["text"])
        page_words = Words.of(pages.field("words"))
        hashes = _hash_words(words)

        doc_pos = words.bounds[seed_docs] + np.asarray(seeds.field("start"))
        page_pos = (
            page_words.bounds[seed_pages]
            + source_starts
            - np.asarray(pages.field("first"))[seed_pages]
        )
        max_left = np.minimum(
            doc_pos - words.bounds[seed_docs], page_pos - page_words.bounds[seed_pages]
        )
        max_right = np.minimum(
            words.bounds[seed_docs + 1] - doc_pos,
            page_words.bounds[seed_pages + 1] - page_pos,
        )
        page_hashes = _hash_words(page_words)
        n_left = _count_matching_words(
            hashes, page_hashes, doc_pos - 1, page_pos - 1, -1, max_left
        )
        n_right = _count_matching_words(
            hashes, page_hashes, doc_pos, page_pos, 1, max_right
        )

        match_indices = np.flatnonzero(n_left + n_right >= self.min_words)
        # Deduplicate seeds from the same page that extend to the same document span.
        spans = np.column_stack([seed_pages, doc_pos - n_left, doc_pos + n_right])[
            match_indices
        ]
        match_indices = match_indices[np.diff(spans, axis=0, prepend=-1).any(axis=1)]
        starts = (doc_pos - n_left)[match_indices]
        lengths = (n_left + n_right)[match_indices]
        matches = _word_position_columns(batch, words, starts, lengths) | {
            "source": pages.field("source").take(seed_pages[match_indices]),
            "source_start": (source_starts - n_left)[match_indices].astype(np.int32),
        }

        ngram_hashes = _hash_windows(hashes, self.anchor_words)
        window_starts, anchor_starts = self._windows(words, ngram_hashes)
        is_matched = _range_coverage_mask(
            starts, starts + lengths - self.min_words + 1, len(hashes)
        )
        is_unresolved = np.isin(anchor_starts, doc_pos) & ~is_matched[window_starts]
        window_starts = window_starts[is_unresolved]
        anchor_starts = anchor_starts[is_unresolved]
        unmatched = _word_position_columns(
            batch, words, window_starts, self.min_words
        ) | {
            "anchor": ngram_hashes[anchor_starts],
            "wording": _hash_windows(hashes, self.min_words)[window_starts],
        }
        return pa.concat_tables(
            [pa.table(matches), pa.table(unmatched)], promote_options="default"
        )

    def _windows(
        self, words: Words, ngram_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of every window and its anchor. Hash ties resolve to the leftmost n-gram."""
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - self.min_words + 1, 0)
        )
        min_hashes = ngram_hashes[: max(len(ngram_hashes) - self.reach, 0)].copy()
        offsets = np.zeros(len(ngram_hashes), np.int32)
        for offset in range(1, self.reach + 1):
            candidates = ngram_hashes[offset : offset + len(min_hashes)]
            np.maximum(
                offsets[: len(min_hashes)],
                (candidates < min_hashes) * np.int32(offset),
                out=offsets[: len(min_hashes)],
            )
            np.minimum(min_hashes, candidates, out=min_hashes)
        return window_starts, window_starts + offsets[window_starts]


def _find_maximal_repeats(docs: DataFrame, winnowing: _Winnowing) -> DataFrame:
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    anchors = store(texts.mapInArrow(winnowing.anchors, _ANCHORS_SCHEMA))
    seeds = _join_first_occurrence(anchors, ["anchor"])
    seeded_texts = _join_source_pages(texts, seeds, winnowing)
    extensions = store(seeded_texts.mapInArrow(winnowing.extend, _FINDINGS_SCHEMA))

    unmatched = extensions.where("wording IS NOT NULL").drop("source", "source_start")
    matches = extensions.where("wording IS NULL").unionByName(
        _join_first_occurrence(unmatched, ["anchor", "wording"])
    )
    return _merge_diagonals(matches)


def _join_first_occurrence(occurrences: DataFrame, on: list[str]) -> DataFrame:
    """Return all but the first occurrence of each join key, with ``source`` and ``source_start`` pointing to the first."""
    # Count first: it needs no sort, so only the few duplicate keys have to be sorted.
    duplicate_keys = occurrences.groupBy(*on).count().where("count > 1").drop("count")
    duplicates = store(lookup_join(occurrences, duplicate_keys, on, "left_semi"))
    location = F.struct(
        F.col("key").alias("source"), F.col("start").alias("source_start")
    )
    first_occurrences = duplicates.groupBy(*on).agg(F.min(location).alias("earliest"))
    later_occurrences = lookup_join(duplicates, first_occurrences, on).where(
        location != F.col("earliest")
    )
    return later_occurrences.select(*occurrences.columns, "earliest.*")


def _join_source_pages(
    texts: DataFrame, seeds: DataFrame, winnowing: _Winnowing
) -> DataFrame:
    """Return the texts that have seeds, joined to the source ``pages`` those seeds reference.

    Each page is extracted once, however many documents reference it. A text requests at most one page per anchor.
    """
    page = F.expr(f"int(source_start div {_PAGE_WORDS})").alias("page")
    sorted_seeds = F.sort_array(F.collect_set(F.struct("start", "source_start")))
    requests = store(
        seeds.groupBy("key", "source", page).agg(sorted_seeds.alias("seeds"))
    )

    def extract_page(words, page_number):
        start = F.greatest(page_number * _PAGE_WORDS - winnowing.reach, F.lit(0))
        length = (page_number + 1) * _PAGE_WORDS + winnowing.min_words - 1 - start
        page_text = F.concat_ws(" ", F.slice(words, start + 1, length))
        return F.struct(
            page_number.alias("page"), start.alias("first"), page_text.alias("words")
        )

    # Both joins on texts below reuse the shuffle from this deduplication.
    texts = texts.select("key.*", "text").dropDuplicates(KEY_FIELDS)
    requested_pages = requests.groupBy("source.id", "source.digest").agg(
        F.collect_set("page").alias("numbers")
    )
    page_structs = bind(
        split_words(F.col("text")),
        lambda words: F.transform("numbers", lambda n: extract_page(words, n)),
    )
    pages = texts.join(requested_pages, KEY_FIELDS).select(
        F.struct(*KEY_FIELDS).alias("source"), F.inline(page_structs)
    )
    grouped_pages = requests.join(pages, ["source", "page"]).groupBy(
        "key.id", "key.digest"
    )
    pages_by_doc = grouped_pages.agg(
        F.collect_list(F.struct("source", "first", "words", "seeds")).alias("pages")
    )
    return texts.join(pages_by_doc, KEY_FIELDS).select(
        F.struct(*KEY_FIELDS).alias("key"), "text", "pages"
    )


def _merge_diagonals(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches that have the same document pair and relative offset."""
    diagonal = Window.partitionBy("key", "source", "shift").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        diagonal.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("shift", F.col("source_start") - F.col("start"))
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("repeat", F.count_if("after_gap").over(diagonal))
        .groupBy("key", "source", "shift", "repeat")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("source_start").alias("source_start"),
        )
    )


def _hash_words(words: Words) -> np.ndarray:
    encoded = pc.dictionary_encode(words.values())
    vocab_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return vocab_hashes.view(np.int64)[np.asarray(encoded.indices)]


def _hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` words as a weighted sum of word hashes, with an odd multiplier per position."""
    if len(hashes) < length:
        return hashes[:0]
    multipliers = np.array(
        [xxhash.xxh64_intdigest(b"", position) | 1 for position in range(length)],
        np.uint64,
    )
    return sliding_window_view(hashes, length) @ multipliers.view(np.int64)


def _count_matching_words(
    doc_hashes: np.ndarray,
    page_hashes: np.ndarray,
    doc_pos: np.ndarray,
    page_pos: np.ndarray,
    step: int,
    limits: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching words from each pair of positions in direction ``step``, capped at ``limits``."""
    counts = np.zeros(len(doc_pos), np.int64)
    active = np.flatnonzero(limits > 0)
    while len(active):
        offsets = step * counts[active]
        active = active[
            doc_hashes[doc_pos[active] + offsets]
            == page_hashes[page_pos[active] + offsets]
        ]
        counts[active] += 1
        active = active[counts[active] < limits[active]]
    return counts


def _range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _word_position_columns(
    batch: pa.RecordBatch,
    words: Words,
    positions: np.ndarray,
    lengths: np.ndarray | int | None = None,
) -> dict:
    """Convert batch-level word positions to columns holding the document key and offsets within that document."""
    doc_indices = np.searchsorted(words.bounds, positions, "right") - 1
    starts = (positions - words.bounds[doc_indices]).astype(np.int32)
    end_column = {} if lengths is None else {"end": (starts + lengths).astype(np.int32)}
    return {"key": batch["key"].take(doc_indices), "start": starts, **end_column}


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_from_slice(texts[chunk], spans[chunk])
            for chunk in slice_texts(texts)
        ]
    )


def _remove_spans_from_slice(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    starts, ends = (
        words.bounds[list_parent_indices(spans)] + np.asarray(offsets)
        for offsets in spans.flatten().flatten()
    )
    removed = np.flatnonzero(_range_coverage_mask(starts, ends, len(words.starts)))
    doc_indices = words.owners[removed]
    text_ends = words.text_bounds[1:] - 1
    next_word_starts = np.append(words.starts, len(words.data))[removed + 1]
    n_bytes = (
        np.minimum(next_word_starts, text_ends[doc_indices]) - words.starts[removed]
    )

    remaining_bytes = np.delete(
        words.data, concat_ranges(words.starts[removed], n_bytes)
    )
    byte_shifts = np.append(
        0, np.cumsum(np.bincount(doc_indices, n_bytes, len(texts)))
    ).astype(np.int64)
    cleaned_texts = extract_byte_ranges(
        remaining_bytes,
        (words.text_bounds - byte_shifts)[:-1],
        text_ends - byte_shifts[1:],
    ).cast(pa.string())
    columns = [
        cleaned_texts,
        words.counts,
        np.bincount(doc_indices, minlength=len(texts)),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
