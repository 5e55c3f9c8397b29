"""Spaced seeds (Ma, Tromp and Li, 2002) as column expressions.

A seed hashes only the tokens at the 1 positions of a mask, so it tolerates substitutions at the 0 positions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.documents import (
    bind,
    typed_literal,
    window_starts,
    split_words,
    text_or_empty,
)

# Texts are split into overlapping chunks so that each seed row carries at most roughly this many tokens.
_CHUNK_TOKENS = 256

# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}"


@dataclass(frozen=True)
class SpacedSeeds:
    """Seeding scheme for finding overlaps: ``window`` aligned tokens with at most ``substitutions`` mismatches.

    ``masks`` must be lossless: at least one must match for any placement of the substitutions. An item shorter
    than the window must match over its full length. It may have one mismatch if one of the ``short_masks`` is
    lossless at that length, which by default holds for seven or more tokens. Items shorter than ``min_tokens`` are
    ignored; increase it if a benchmark has items as short as "yes". A seed is a hot key if it occurs in more than
    ``max_wordings`` contexts in the benchmark.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")
    short_masks: tuple[str, ...] = ("1110111", "11011")
    min_tokens: int = 1
    max_wordings: int = 128

    def __post_init__(self):
        if (
            uncovered := _find_uncovered_substitutions(
                self.masks, self.window, self.substitutions
            )
        ) is not None:
            raise ValueError(
                f"the masks miss an overlap with substitutions at {uncovered}"
            )

    def rule(self, length: int) -> tuple[int, Sequence[str]]:
        """Return the allowed substitution count and the masks to use for an overlap of ``length`` tokens."""
        if length == self.window:
            return self.substitutions, self.masks
        lossless_masks = [
            mask
            for mask in self.short_masks
            if self.substitutions
            and _find_uncovered_substitutions([mask], length, 1) is None
        ]
        return (1, lossless_masks[:1]) if lossless_masks else (0, ["1" * length])

    def seeds(self, texts: DataFrame, masks: Sequence[str]) -> DataFrame:
        """Explode ``text`` into one ``seed`` row per token ``position`` and index of a ``mask`` that fits there.

        ``around`` holds the hashes of all tokens that can share a window with the seed's first token, null-padded
        at the text boundaries. ``needed`` is the required overlap length when the text is a benchmark item.
        """
        margin = self.window - 1
        passthrough_cols = texts.drop("text").columns
        padding = F.array_repeat(F.lit(None).cast("long"), margin)

        def split_into_chunks(padded: Column) -> Column:
            n_tokens = F.size(padded) - 2 * margin

            def build_chunk(start: Column) -> Column:
                hashes = F.slice(padded, start + 1, _CHUNK_TOKENS + 2 * margin)
                return F.struct(
                    n_tokens.alias("n_tokens"),
                    start.alias("offset"),
                    hashes.alias("stretch"),
                )

            chunk_starts = F.sequence(F.lit(0), n_tokens - 1, F.lit(_CHUNK_TOKENS))
            return F.when(n_tokens > 0, F.transform(chunk_starts, build_chunk))

        def compute_seed(mask: str) -> Column:
            selected_hashes = [
                F.col("stretch")[F.col("place") + offset]
                for offset in _mask_offsets(mask)
            ]
            return F.when(
                selected_hashes[-1].isNotNull(),
                F.xxhash64(F.lit(int(mask, 2)), *selected_hashes),
            )

        padded = F.concat(
            padding, F.transform(tokens(), lambda token: F.xxhash64(token)), padding
        )
        positions = texts.select(
            *passthrough_cols, F.inline(bind(padded, split_into_chunks))
        )
        positions = positions.withColumn(
            "place",
            F.explode(F.sequence(F.lit(margin), F.size("stretch") - margin - 1)),
        )
        seed_rows = positions.select(
            "*", F.posexplode(F.array(*map(compute_seed, masks))).alias("mask", "seed")
        )
        return seed_rows.where("seed IS NOT NULL").selectExpr(
            *(*passthrough_cols, "mask", "seed"),
            f"offset + place - {margin} AS position",
            f"slice(stretch, place - {margin} + 1, {2 * margin + 1}) AS around",
            f"least(n_tokens, {self.window}) AS needed",
        )

    def overlap_around(self) -> Column:
        """Return the ``first`` and ``last`` start offsets of a ``needed``-token overlap between ``ours`` and ``theirs``."""
        required_length = F.col("needed")
        max_mismatches = F.lit(
            [self.rule(length)[0] for length in range(self.window + 1)]
        )[required_length]

        def find_overlap_starts(mismatches: Column) -> Column:
            def is_overlap(start: Column) -> Column:
                terms = (
                    F.when(
                        required_length > offset, mismatches[start + offset]
                    ).otherwise(0)
                    for offset in range(self.window)
                )
                return reduce(add, terms) <= max_mismatches

            return F.filter(window_starts(mismatches, required_length), is_overlap)

        # The mismatch flag is null outside either text, so any window that crosses a text boundary sums to null.
        starts = bind(
            F.zip_with(
                "ours", "theirs", lambda left, right: (left != right).cast("int")
            ),
            find_overlap_starts,
        )
        return bind(
            starts,
            lambda offsets: F.struct(
                F.array_min(offsets).alias("first"), F.array_max(offsets).alias("last")
            ),
        )

    def windows(
        self, seeds: DataFrame, masks: Sequence[str], lengths: Sequence[int]
    ) -> DataFrame:
        """Explode each seed into the windows of the given lengths that it can match, adding ``start`` and ``tokens``."""
        margin = self.window - 1
        placements = [
            [
                {"first": start, "length": length}
                for length in lengths
                if mask in self.rule(length)[1]
                for start in range(margin + len(mask) - length, margin + 1)
            ]
            for mask in masks
        ]
        mask_placements = typed_literal(
            placements, "array<array<struct<first: int, length: int>>>"
        )[F.col("mask")]
        candidates = seeds.select("*", F.inline(mask_placements))
        in_bounds = candidates.where(
            "around[first] IS NOT NULL AND around[first + length - 1] IS NOT NULL"
        )
        window_exprs = (
            f"position + first - {margin} AS start",
            "slice(around, first + 1, length) AS tokens",
        )
        return in_bounds.selectExpr("*", *window_exprs)

    def blanked(self, windows: DataFrame) -> DataFrame:
        """Explode each window into one ``seed`` per way of masking as many ``tokens`` as it may have substitutions.

        Two windows overlap if and only if they share one of these seeds.
        """
        combos_by_length = (
            combinations(range(length), self.rule(length)[0])
            for length in range(self.window + 1)
        )
        wildcard_masks = [
            [sum(2**position for position in combo) for combo in combos]
            for combos in combos_by_length
        ]
        masked_tokens = (
            F.expr(f"if(blanks & {2**position} = 0, get(tokens, {position}), NULL)")
            for position in range(self.window)
        )
        exploded = windows.withColumn(
            "blanks",
            F.explode(
                typed_literal(wildcard_masks, "array<array<long>>")[F.size("tokens")]
            ),
        )
        return exploded.withColumn(
            "seed", F.explode(F.array(F.xxhash64("blanks", *masked_tokens)))
        ).drop("blanks")


def tokens() -> Column:
    """Tokenize ``text`` into lowercase runs of letters, marks and digits, or by character for scripts without spaces."""
    text = F.lower(text_or_empty())
    spaced_text = F.regexp_replace(
        text, rf"([{_UNSPACED_SCRIPT_RANGES}]\p{{M}}*)", " $1 "
    )
    return split_words(
        F.when(text_or_empty().rlike(r"[^\x00-\u0DFF]"), spaced_text).otherwise(text),
        r"[^\p{L}\p{M}\p{N}]",
    )


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _find_uncovered_substitutions(
    masks: Sequence[str], length: int, substitutions: int
) -> tuple[int, ...] | None:
    """Return substitution positions within ``length`` tokens for which no mask matches, or None if the masks are lossless."""
    placements = [
        {start + offset for offset in _mask_offsets(mask)}
        for mask in masks
        for start in range(length - len(mask) + 1)
    ]
    for positions in combinations(range(length), substitutions) if length else [()]:
        if not any(placement.isdisjoint(positions) for placement in placements):
            return positions
    return None
