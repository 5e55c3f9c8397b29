"""Language identification with span labelling for mixed-language text.

A word's script determines its candidate languages. Each candidate is scored by naive Bayes over the word's hashed
character n-grams. Viterbi decoding then finds the label sequence that maximizes the sum of word scores, minus a
penalty for each language switch.

This picks the best-fitting trained language even when none fits well. The score is therefore reduced when few of the
text's longest n-grams are common in that language, as with gibberish, encoded data or an unseen language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.arrays import concat_ranges, start_offsets, to_lists
from clickweave.llm.batches import SLICE_BYTES, slice_texts
from clickweave.llm.documents import (
    restore_input_columns,
    prefix_input_columns,
    text_or_empty,
)
from clickweave.llm.scripts import N_SCRIPTS, ScriptWords, script_table
from clickweave.sources.scratch import store

UNDETERMINED = "und"

# The model takes five bytes per n-gram bucket per language, so these limits cap it at 320 MB.
MAX_LANGUAGES = 512
_BUCKET_BITS = 17
_N_BUCKETS = 2**_BUCKET_BITS

_MAX_NGRAM_LENGTH = 4

# Weight for interpolating an n-gram's per-language probability with its mean probability across all languages.
_SMOOTHING = 0.01

# A language is a candidate for a script if at least this fraction of its training words use that script.
_MIN_SCRIPT_SHARE = 0.02

# A language's rarest n-grams, up to this fraction of its training text, are excluded from its common n-grams.
_RARE_SHARE = 0.005

# A text is not penalized if its common n-gram coverage reaches this fraction of its language's expected coverage.
_MIN_COVERAGE_RATIO = 0.7

_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


@dataclass(frozen=True)
class _LanguageModel:
    """Model with log probabilities in ``weights[bucket, language]`` and a candidate mask ``writes[script, language]``.

    ``usual_shares[language]`` is roughly the minimum fraction of unseen text's longest n-grams that are ``common``.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    writes: np.ndarray
    common: np.ndarray
    usual_shares: np.ndarray
    scripts: np.ndarray
    switch_penalty: float = 12.0

    def identify(self, texts: pa.Array) -> pa.StructArray:
        words = ScriptWords.of(texts, self.scripts)
        unknown_id = len(self.languages)
        is_candidate = self.writes[words.type_scripts]
        ngrams = list(_hash_ngrams(words))
        type_scores = sum(
            _sum_by_word(self.weights, buckets, ngrams_per_word)
            for buckets, ngrams_per_word in ngrams
        )
        type_scores[~is_candidate] = -np.inf

        known_indices = np.flatnonzero(is_candidate.any(axis=1)[words.types])
        scores = type_scores.take(words.types[known_indices], axis=0)
        text_indices = words.owners[known_indices]
        labels = np.full(len(words.types), unknown_id)
        labels[known_indices] = viterbi_decode(
            scores, np.bincount(text_indices, minlength=len(texts)), self.switch_penalty
        )

        flat_indices = words.owners * (unknown_id + 1) + labels
        letter_counts = np.bincount(
            flat_indices, words.lengths, len(texts) * (unknown_id + 1)
        ).reshape(len(texts), unknown_id + 1)
        predictions = np.full(len(texts), unknown_id)
        confidence = np.zeros(len(texts))
        if self.languages:
            predictions = np.where(
                letter_counts.any(axis=1),
                letter_counts[:, :unknown_id].argmax(axis=1),
                unknown_id,
            )
            letter_share = letter_counts[:, :unknown_id].max(axis=1) / np.maximum(
                letter_counts.sum(axis=1), 1
            )
            is_dominant = labels[known_indices] == predictions[text_indices]
            log_likelihoods = np.array(
                [
                    np.bincount(
                        text_indices, np.where(is_dominant, column, 0), len(texts)
                    )
                    for column in scores.T
                ]
            )
            coverage = self._familiarity(
                *ngrams[-1],
                words.types[known_indices][is_dominant],
                text_indices[is_dominant],
                predictions,
            )
            confidence = (
                letter_share
                * coverage
                / np.exp(log_likelihoods - log_likelihoods.max(axis=0)).sum(axis=0)
            )

        label_names = pa.array([*self.languages, UNDETERMINED])
        columns = [
            label_names.take(predictions),
            confidence,
            _build_language_spans(words, labels, label_names, len(texts)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "spans"])

    def _familiarity(
        self,
        buckets: np.ndarray,
        ngrams_per_word: np.ndarray,
        word_types: np.ndarray,
        text_indices: np.ndarray,
        predictions: np.ndarray,
    ) -> np.ndarray:
        """Return each text's ratio of observed to required common n-grams for its predicted language, capped at 1.

        Only words in ``word_types`` are counted. Both counts are smoothed by the number of n-grams that one wrong
        letter affects, so a typo does not cause a short text to be rejected.
        """
        language_ids = predictions[text_indices]
        observed = _sum_by_word(self.common, buckets, ngrams_per_word)[
            word_types, language_ids
        ]
        required = (
            _MIN_COVERAGE_RATIO
            * self.usual_shares[language_ids]
            * ngrams_per_word[word_types]
        )
        observed, required = (
            np.bincount(text_indices, counts, len(predictions)) + _MAX_NGRAM_LENGTH
            for counts in (observed, required)
        )
        return np.minimum(observed / required, 1)


class LanguageIdentifier(_LanguageModel):
    """Spark interface for training the language model and applying it to a corpus."""

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageIdentifier":
        """Train on the full ``text`` of every row whose ``lang`` is neither null nor ``und``.

        Rows are not deduplicated. Languages are ordered by descending training word count, then by name. Raises
        ``ValueError`` if there are more than ``MAX_LANGUAGES``, before any n-gram counts are collected to the driver.
        """
        scripts = script_table()
        labelled = docs.where(F.col("lang") != UNDETERMINED).select(
            "lang", text_or_empty().alias("text")
        )
        partial_counts = labelled.mapInArrow(
            partial(_count_ngrams_and_scripts, scripts=scripts),
            "lang string, slot long, n double",
        )
        counts = store(
            partial_counts.groupBy("lang", "slot").agg(F.sum("n").alias("n"))
        )
        word_counts = (
            counts.where(F.col("slot") >= _N_BUCKETS)
            .groupBy("lang")
            .agg(F.sum("n").alias("n"))
        )
        languages = tuple(
            row.lang
            for row in word_counts.orderBy(F.desc("n"), "lang").take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

        packed = counts.groupBy("lang").applyInArrow(
            _pack_counts, "lang string, counts binary"
        )
        count_matrix = np.zeros((_N_BUCKETS + N_SCRIPTS, len(languages)), np.float32)
        for language, buffer in packed.toLocalIterator():
            count_matrix[:, languages.index(language)] = np.frombuffer(
                buffer, np.float32
            )
        weights, script_counts = np.split(count_matrix, [_N_BUCKETS])
        coverage_stats = _find_common_ngrams(weights)
        # Convert counts to weights in place to avoid a second copy of the matrix.
        weights /= weights.sum(axis=0, dtype=np.float64)
        background = (
            weights.sum(axis=1, keepdims=True) / max(len(languages), 1)
            + np.finfo(np.float32).tiny
        )
        weights *= (1 - _SMOOTHING) / background
        weights += _SMOOTHING
        np.log(weights, out=weights)
        weights /= _MAX_NGRAM_LENGTH
        return cls(
            languages,
            weights,
            script_counts / script_counts.sum(axis=0) >= _MIN_SCRIPT_SHARE,
            *coverage_stats,
            scripts,
        )

    def label(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``spans``, computed from the full ``text`` only.

        ``spans`` are single-language character ranges (0-based, ``end`` exclusive). ``lang_pred`` is the language
        with the most letters, with ties broken by the amount of training text. ``score`` (0 to 1) is the product of
        its share of the letters, its posterior probability on them and their common n-gram coverage. Words in an
        unsupported script get ``und`` spans; a text with only such words gets the most frequent training language
        and score 0. Null texts and texts without letters are ``und`` with score 0, as is every text if the model is
        empty. Rows are labelled independently, so ids may be null or duplicated. Other columns pass through unless
        an added column has the same name. Empty input returns an empty result.
        """
        rows = docs.select(
            *prefix_input_columns(docs), self.verdict(text_or_empty()).alias("verdict")
        )
        return restore_input_columns(
            rows.select("*", "verdict.*"), "lang_pred", "score", "spans"
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows whose ``label`` score is at least ``min_score``, without adding columns.

        Texts without letters are always dropped. An empty model cannot score the remaining texts, so all are kept.
        """
        with_letters = docs.where(text_or_empty().rlike(r"\p{L}"))
        return (
            with_letters.where(self.verdict(text_or_empty()).score >= min_score)
            if self.languages
            else with_letters
        )

    def verdict(self, text: Column) -> Column:
        """Return the prediction columns of ``label`` as a struct. ``text`` must not be null."""
        slice_bytes = 24 * SLICE_BYTES // max(len(self.languages), 8)
        # Broadcast only the fields, since executors without this package cannot unpickle its classes from a broadcast.
        broadcast_fields = SparkSession.active().sparkContext.broadcast(vars(self))

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def identify_language(texts: pa.Array) -> pa.Array:
            model = _LanguageModel(**broadcast_fields.value)
            return pa.concat_arrays(
                [
                    model.identify(texts[row_slice])
                    for row_slice in slice_texts(texts, slice_bytes)
                ]
            )

        return identify_language(text)


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi label (column index) of each row of ``scores``, split into sequences of the given lengths.

    Sequences are decoded as one batch, sorted longest first, so each step is one operation on contiguous rows.
    Ties prefer not switching labels, then the lowest column index.
    """
    if not len(scores):
        return np.zeros(0, np.int64)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))
    step_starts = start_offsets(batch_sizes)
    row_indices = start_offsets(lengths)[longest_first][
        concat_ranges(0 * batch_sizes, batch_sizes)
    ] + np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    steps = list(zip(step_starts.tolist(), batch_sizes.tolist()))

    # Normalize path scores so that the best at each step is 0 and a switch scores exactly ``-penalty``.
    path_scores = np.ascontiguousarray(scores.take(row_indices, axis=0).T)
    previous = np.zeros_like(path_scores[:, : batch_sizes[0]])
    for start, batch_size in steps:
        current = path_scores[:, start : start + batch_size]
        current += np.maximum(previous[:, :batch_size], -penalty)
        current -= np.maximum.reduce(current)
        previous = current

    best_labels = path_scores.argmax(axis=0)
    keeps_label = path_scores >= -penalty
    positions = np.arange(len(row_indices))
    next_labels = best_labels[:0]
    for start, batch_size in reversed(steps):
        continued = slice(start, start + len(next_labels))
        np.copyto(
            best_labels[continued],
            next_labels,
            where=keeps_label[next_labels, positions[continued]],
        )
        next_labels = best_labels[start : start + batch_size]
    labels = np.empty_like(best_labels)
    labels[row_indices] = best_labels
    return labels


def _hash_ngrams(words: ScriptWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash buckets of the distinct words' n-grams and the n-gram count per word.

    Words are padded with a boundary marker at both ends. The marker alone does not count as a unigram.
    """
    padded = np.append(
        np.insert(words.type_letters, start_offsets(words.type_lengths), 0), 0
    ).astype(np.uint32)
    word_starts = start_offsets(words.type_lengths + 1)
    hashes = np.ones(len(padded), np.uint32)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        last_chars = padded[length - 1 :]
        hashes = hashes[: len(last_chars)]
        hashes = ((hashes ^ (hashes >> 15)) + last_chars) * np.uint32(0x9E3779B1)
        ngrams_per_word = (
            words.type_lengths
            if length == 1
            else np.maximum(words.type_lengths + 3 - length, 0)
        )
        yield hashes[concat_ranges(word_starts + (length == 1), ngrams_per_word)] >> (
            32 - _BUCKET_BITS
        ), ngrams_per_word


def _sum_by_word(
    table: np.ndarray, buckets: np.ndarray, ngrams_per_word: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``table`` indexed by each distinct word's ``_hash_ngrams`` buckets for one n-gram length."""
    sums = np.zeros((len(ngrams_per_word), table.shape[1]), np.float32)
    has_ngrams = ngrams_per_word > 0
    sums[has_ngrams] = np.add.reduceat(
        table.take(buckets, axis=0),
        start_offsets(ngrams_per_word)[has_ngrams],
        dtype=np.float32,
    )
    return sums


def _find_common_ngrams(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each language's common buckets and their expected coverage of unseen text's longest n-grams.

    The rate of rare n-grams in unseen text is a leave-one-out estimate (Good, 1953). All rare n-grams are attributed
    to the longest length, so languages with little training text get a low expected coverage.
    """
    is_common = np.zeros(counts.shape, bool)
    expected_coverage = np.zeros(counts.shape[1])
    for language, column in enumerate(counts.T):
        sorted_counts = np.sort(column)
        cumulative_shares = np.cumsum(sorted_counts, dtype=np.float64) / column.sum(
            dtype=np.float64
        )
        min_count = sorted_counts[np.searchsorted(cumulative_shares, _RARE_SHARE)]
        is_common[:, language] = column >= min_count
        expected_coverage[language] = max(
            1
            - _MAX_NGRAM_LENGTH
            * cumulative_shares[np.searchsorted(sorted_counts, min_count, "right") - 1],
            0,
        )
    return is_common, expected_coverage


def _count_ngrams_and_scripts(
    batches: Iterator[pa.RecordBatch], scripts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count n-grams by bucket and words by script, per batch and language. Script slots follow the bucket slots."""
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = np.zeros(_N_BUCKETS + N_SCRIPTS)
            for row_slice in slice_texts(texts):
                words = ScriptWords.of(texts[row_slice], scripts)
                word_counts = np.bincount(words.types)
                counts[_N_BUCKETS:] += np.bincount(
                    words.type_scripts, word_counts, N_SCRIPTS
                )
                for buckets, ngrams_per_word in _hash_ngrams(words):
                    counts[:_N_BUCKETS] += np.bincount(
                        buckets, np.repeat(word_counts, ngrams_per_word), _N_BUCKETS
                    )
            slots = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(slots)),
                    "slot": slots,
                    "n": counts[slots],
                }
            )


def _pack_counts(counts: pa.Table) -> pa.Table:
    """Pack one language's counts into a single row as a dense float32 buffer."""
    packed = (
        np.bincount(counts["slot"], counts["n"], _N_BUCKETS + N_SCRIPTS)
        .astype(np.float32)
        .tobytes()
    )
    return pa.table({"lang": counts["lang"][:1], "counts": [packed]})


def _build_language_spans(
    words: ScriptWords, labels: np.ndarray, label_names: pa.Array, n_texts: int
) -> pa.Array:
    span_keys = words.owners * len(label_names) + labels
    first = np.flatnonzero(np.diff(span_keys, prepend=-1))
    last = np.flatnonzero(np.diff(span_keys, append=-1))
    starts = words.starts[first]
    ends = words.starts[last] + words.lengths[last]
    columns = [
        starts.astype(np.int32),
        ends.astype(np.int32),
        label_names.take(labels[first]),
    ]
    spans = pa.StructArray.from_arrays(columns, ["start", "end", "lang"])
    return to_lists(spans, np.bincount(words.owners[first], minlength=n_texts))
