"""Benchmark decontamination with spaced seeds, using built-in Spark functions.

Seeds from the training texts are joined to benchmark seeds, and each hit is verified by comparing the surrounding
tokens. A size-limited Bloom filter is applied before the join, so only the few candidate seeds are shuffled,
regardless of benchmark size.

Items that share a token sequence (a *wording*) form a *class*, and each hit is verified per class rather than per item.
Items generated from one template also share seeds across many wordings, making those seeds hot keys. A hit on a hot
seed is not compared with every wording. Instead, the distinct windows around it are joined again, on seeds long enough
that a hit guarantees an overlap. Both paths find the same matches, so results do not depend on the benchmark size or
on ``max_wordings``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.documents import (
    typed_literal,
    document_key,
    restore_input_columns,
    prefix_input_columns,
)
from clickweave.llm.spaced_seeds import SpacedSeeds, tokens
from clickweave.operators.skew import KeyLoad, bounded_join, lookup_join
from clickweave.sources.scratch import store

# The Bloom filter has one 64-bit cell per benchmark seed, up to this limit (64 MB including cell ids).
_MAX_FILTER_CELLS = 2**22


@dataclass(frozen=True)
class ClassOverlaps:
    """Overlaps grouped by item class, which stay compact when many documents match a template shared by many items.

    ``spans`` has the document ``key``, an ``item_class``, and the ``start`` and ``end`` of the tokens that overlap
    each item in the class. ``members`` maps ``item_class`` to ``item_id``. An item can belong to multiple classes.
    """

    spans: DataFrame
    members: DataFrame


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add ``contaminated`` and ``overlaps``: an ``(item_id, start, end)`` for every benchmark item found in the text.

    ``benchmark`` has ``item_id`` and ``text``. Tokens are lowercased runs of letters, marks and digits, or single
    characters in scripts without spaces. ``start`` and ``end`` are zero-based token offsets spanning all overlaps with
    the item. Items with identical text are all reported. Rows sharing an ``item_id``, including null, count as one item.

    Null or empty text on either side never matches, and long texts are not truncated. Each row is checked using
    its own text, so ids may be null or duplicated. Other columns pass through unless an added column has the same
    name. An empty corpus returns an empty result, and an empty benchmark flags no documents.
    """
    class_overlaps = find_class_overlaps(docs, benchmark, seeds)
    spans = _merge_spans(
        lookup_join(class_overlaps.spans, class_overlaps.members, "item_class"),
        "item_id",
    )
    overlaps = F.sort_array(F.collect_list(F.struct("item_id", "start", "end")))
    doc_overlaps = store(spans.groupBy("key").agg(overlaps.alias("overlaps")))
    n_spans = doc_overlaps.agg(F.sum(F.size("overlaps"))).first()[0] or 0
    joined_df = bounded_join(
        docs.select(*prefix_input_columns(docs), document_key().alias("key")),
        doc_overlaps,
        n_spans,
        "key",
        "left",
    )
    joined_df = joined_df.withColumns(
        {
            "contaminated": F.isnotnull("overlaps"),
            "overlaps": F.coalesce("overlaps", F.array()),
        }
    )
    return restore_input_columns(joined_df, "contaminated", "overlaps")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows that ``find_overlaps`` would not flag, unchanged. Avoids expanding classes into their items."""
    contaminated_keys = store(
        find_class_overlaps(docs, benchmark, seeds).spans.select("key").distinct()
    )
    keyed_docs = docs.select(*prefix_input_columns(docs), document_key().alias("key"))
    return restore_input_columns(
        bounded_join(
            keyed_docs, contaminated_keys, contaminated_keys.count(), "key", "left_anti"
        )
    )


def find_class_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> ClassOverlaps:
    """Return the same overlaps as ``find_overlaps``, grouped by item class."""
    items = benchmark.select("item_id", "text").where(
        F.size(tokens()) >= max(seeds.min_tokens, 1)
    )
    lengths = [
        row[0]
        for row in items.select(F.least(F.size(tokens()), F.lit(seeds.window)))
        .distinct()
        .collect()
    ]
    masks = sorted(
        {mask for length in lengths or [seeds.window] for mask in seeds.rule(length)[1]}
    )
    mask_flags_by_length = [
        [mask in seeds.rule(length)[1] for mask in masks]
        for length in range(seeds.window + 1)
    ]
    is_applicable_mask = typed_literal(mask_flags_by_length, "array<array<boolean>>")[
        F.col("needed")
    ][F.col("mask")]
    benchmark_seeds = store(seeds.seeds(items, masks).where(is_applicable_mask))
    index, members = _build_item_classes(benchmark_seeds, "seed", "needed", "around")
    seed_load = KeyLoad.measure(index, "seed", seeds.max_wordings)
    doc_seeds = _apply_bloom_filter(
        seeds.seeds(docs.select(document_key().alias("key"), "text"), masks),
        index,
        seed_load.n_keys,
    )
    if not seed_load.n_hot:
        return ClassOverlaps(
            _merge_spans(_verify_seed_hits(doc_seeds, index, seeds), "item_class"),
            members,
        )

    def join_hot_seeds(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return bounded_join(df, seed_load.hot, seed_load.n_hot, "seed", how)

    doc_seeds = store(doc_seeds)
    doc_windows, benchmark_windows = (
        seeds.windows(join_hot_seeds(side), masks, lengths)
        for side in (doc_seeds, benchmark_seeds)
    )
    window_overlaps = _find_window_overlaps(
        doc_windows, benchmark_windows.where("length = needed"), seeds
    )
    spans = _verify_seed_hits(
        join_hot_seeds(doc_seeds, "left_anti"), index, seeds
    ).unionByName(window_overlaps.spans)
    return ClassOverlaps(
        _merge_spans(spans, "item_class"),
        members.unionByName(window_overlaps.members).distinct(),
    )


def _verify_seed_hits(
    doc_seeds: DataFrame, index: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return a span for each seed hit whose surrounding tokens overlap the token sequence of an item class."""
    index = index.withColumnRenamed("around", "theirs")
    hits = lookup_join(
        doc_seeds.selectExpr("seed", "key", "position", "around AS ours"), index, "seed"
    )
    hits = hits.select(
        "key",
        "item_class",
        "position",
        "needed",
        F.inline(F.array(seeds.overlap_around())),
    )
    context_start = f"position - {seeds.window - 1}"
    span_exprs = (
        f"{context_start} + first AS start",
        f"{context_start} + last + needed AS end",
    )
    return hits.where("first IS NOT NULL").selectExpr("key", "item_class", *span_exprs)


def _find_window_overlaps(
    doc_windows: DataFrame, benchmark_windows: DataFrame, seeds: SpacedSeeds
) -> ClassOverlaps:
    """Find overlaps between document and benchmark windows. Windows are deduplicated so each is looked up once."""
    index, members = _build_item_classes(
        seeds.blanked(benchmark_windows.select("item_id", "tokens").distinct()), "seed"
    )
    doc_windows = store(doc_windows.select("key", "start", "tokens").distinct())
    candidates = _apply_bloom_filter(
        seeds.blanked(doc_windows.select("tokens").distinct()), index, index.count()
    )
    matches = (
        lookup_join(candidates, index, "seed").select("tokens", "item_class").distinct()
    )
    spans = lookup_join(doc_windows, matches, "tokens").selectExpr(
        "key", "item_class", "start", "start + size(tokens) AS end"
    )
    return ClassOverlaps(spans, members)


def _build_item_classes(
    entries: DataFrame, *key_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct key with its ``item_class`` (a hash of the item ids sharing it), and the class members."""
    entries = entries.select(*key_cols, "item_id").distinct()
    index = store(
        entries.groupBy(*key_cols).agg(
            F.bit_xor(F.xxhash64("item_id")).alias("item_class")
        )
    )
    return (
        index,
        lookup_join(entries, index, list(key_cols))
        .select("item_class", "item_id")
        .distinct(),
    )


def _merge_spans(spans: DataFrame, group_col: str) -> DataFrame:
    return spans.groupBy("key", group_col).agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )


def _apply_bloom_filter(df: DataFrame, index: DataFrame, n_seeds: int) -> DataFrame:
    """Keep rows whose ``seed`` is in ``index``, plus a few false positives. Each seed sets four bits in one cell."""
    cell = F.pmod(
        F.shiftright("seed", 24), F.lit(min(n_seeds + 1, _MAX_FILTER_CELLS))
    ).alias("cell")
    seed_bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
    )
    bloom_filter = index.groupBy(cell).agg(F.bit_or(seed_bits).alias("bits"))
    with_bits = df.withColumn("cell", cell).join(F.broadcast(bloom_filter), "cell")
    return with_bits.where(F.col("bits").bitwiseAND(seed_bits) == seed_bits).drop(
        "cell", "bits"
    )
