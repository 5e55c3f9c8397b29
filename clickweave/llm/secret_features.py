"""Feature extraction for distinguishing real credentials from false positives."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.arrays import from_matrix
from clickweave.llm.batches import concat_text_bytes, slice_texts
from clickweave.llm.counting import WORD_FEATURES, count_features
from clickweave.llm.documents import typed_literal, split_words
from clickweave.operators.skew import lookup_join
from clickweave.sources.scratch import store

# Tokenises a value into subwords at case changes and non-letter characters.
_SUBWORD_PATTERN = r"\p{Lu}\p{Ll}{2,}|\p{Ll}{3,}|\p{Lu}{3,}(?!\p{Ll})"

# Surprisal, in bits, assigned to character bigrams that never occur in the dictionary.
_MAX_SURPRISAL = 12.0

_CONTEXT_WORDS = 3

# Character class of each byte: 1 for digits, 2 for a-z, 3 for A-Z and 0 otherwise.
_CHAR_CLASSES = np.array(
    [
        b.isdigit() + 2 * b.islower() + 3 * b.isupper()
        for b in (bytes([n]) for n in range(256))
    ]
)

# Each pattern groups related keywords or formats into one feature, so the random forest generalises across them.
_ASSIGNMENT_SUFFIX = r"[^\s:=]*\s*(?:[:=>]+\s*)?[\"']?$"
CUE_PATTERNS = {
    "before": [
        rf"(?i)(?:pass|pwd){_ASSIGNMENT_SUFFIX}|://[^\s/]*:$",
        rf"(?i)(?:secret|token|credential|auth|bearer|basic|private key-----){_ASSIGNMENT_SUFFIX}",
        rf"(?i)key{_ASSIGNMENT_SUFFIX}",
        rf"(?i)(?:public|pub|publishable|sort|cache|primary|foreign|partition|page|eos|pad).?(?:key|token){_ASSIGNMENT_SUFFIX}",
        r"(?i)(?:ssh-\w+|nistp\d+|public key-----|certificate-----)\s+$|base64,$",
        rf"(?i)(?:sha\d*|md5|hash|digest|checksum|commit|revision|etag|integrity|nonce|id){_ASSIGNMENT_SUFFIX}",
        r"://[^\s=]*[./]$",
        r"[\"']$",
    ],
    "value": [
        # Prefixes of well-known providers' API keys and of JWTs.
        r"^(?:gh[pousr]_|github_pat_|glpat-|[sr]k_live_|sk-|xox[abp]-|AIza|A[KS]IA|hf_|npm_|eyJ)",
        r"(?i)your|example|sample|dummy|change.?(?:me|it)|replace|insert|placeholder|redacted|todo|xxxx|[*.]{3}",
        r"(?i)pass(?:word|wd)|secret|token|key",
        r"^(?:[$%<{]|[A-Za-z_.]+[(\[]|[A-Za-z_]+\.[A-Za-z_]|[~.]?/\w+/)",
        r"^(?:sha\d+-|AAAA[BCE])",
        r"^\p{XDigit}+$",
        r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){4}",
        " ",
    ],
    "path": [
        r"(?i)test|spec|fixture|mock|example|sample",
        r"(?i)lock|\.sum$|\.pub$|locale|i18n",
        r"(?i)env|conf|prod",
    ],
}


@dataclass(frozen=True)
class Dictionary:
    """A ``word`` vocabulary and its bigram model: ``surprise[a, b]`` is the surprisal in bits of byte b after a."""

    words: DataFrame
    surprise: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, extra_words: Sequence[str] = ()) -> "Dictionary":
        """Fit on all words of at least three letters. There is no frequency cutoff, so no tie-breaking is needed."""
        corpus_words = count_features(docs, WORD_FEATURES, F.lit(True)).select(
            F.col("feature").cast("string").alias("word")
        )
        extra = docs.sparkSession.range(1, numPartitions=1).select(
            F.explode(typed_literal([*extra_words], "array<string>"))
        )
        words = (
            corpus_words.union(extra)
            .where(F.col("word").rlike(r"^\p{L}{3,}$"))
            .select(F.lower("word").alias("word"))
        )
        words = store(words.distinct())

        bigrams = words.select(
            F.explode(F.regexp_extract_all("word", F.lit("(?=([a-z]{2}))"))).alias(
                "pair"
            )
        )
        counts = np.zeros((256, 256))
        surprisal = np.full((256, 256), _MAX_SURPRISAL)
        for bigram, n in bigrams.groupBy("pair").count().collect():
            counts[tuple(bigram.encode())] = n
        first, second = counts.nonzero()
        surprisal[first, second] = np.minimum(
            np.log2(counts.sum(axis=1)[first] / counts[first, second]), _MAX_SURPRISAL
        )
        return cls(words, surprisal)


def extract_features(findings: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Add ``numbers`` (shape features, dictionary coverage and ``CUE_PATTERNS`` matches) and ``terms``.

    ``terms`` holds the words in the path and around the value. ``findings`` must not contain nulls and is read twice.
    """
    surprisal = dictionary.surprise

    @F.arrow_udf("array<double>")
    def shape_features(values: pa.Array) -> pa.Array:
        return from_matrix(
            np.vstack(
                [
                    compute_shape_features(values[chunk], surprisal)
                    for chunk in slice_texts(values)
                ]
            ),
            np.float64,
        )

    def extract_terms(column: str) -> Column:
        spaced = F.regexp_replace(
            column, r"(?<=\p{Ll})(?=\p{Lu})|(?=[=:])|(?<=[=:])", " "
        )
        words = split_words(F.lower(spaced), r"[^\p{L}=:]")
        return F.transform(words, lambda word: F.concat(F.lit(f"{column} "), word))

    findings = findings.withColumn("value_hash", F.xxhash64("value"))
    subword = F.explode(
        F.regexp_extract_all("value", F.lit(_SUBWORD_PATTERN), 0)
    ).alias("piece")
    subwords = (
        findings.dropDuplicates(["value_hash"])
        .select("value_hash", subword)
        .withColumn("word", F.lower("piece"))
    )
    covered_chars = (
        subwords.join(dictionary.words, "word")
        .groupBy("value_hash")
        .agg(F.expr("sum(length(word)) AS covered"))
    )

    coverage = F.expr("nvl(covered / length(value), 0)")
    cues = [
        F.col(column).rlike(pattern).cast("double")
        for column, patterns in CUE_PATTERNS.items()
        for pattern in patterns
    ]
    before = F.slice(F.reverse(extract_terms("before")), 1, _CONTEXT_WORDS)
    after = F.slice(extract_terms("after"), 1, _CONTEXT_WORDS)
    # Include an empty term so that the vocabulary is non-empty even when no finding has any context.
    context = F.concat(F.array(F.lit("")), extract_terms("path"), before, after)
    feature_columns = {
        "numbers": F.concat(shape_features("value"), F.array(coverage, *cues)),
        "terms": context,
    }
    return lookup_join(findings, covered_chars, "value_hash", "left").withColumns(
        feature_columns
    )


def compute_shape_features(values: pa.Array, surprisal: np.ndarray) -> np.ndarray:
    """Return one row per value: its length in UTF-8 bytes, followed by byte-level features normalised by length.

    The features are the rate of character class changes, the rate of adjacent bytes differing by at most 1, the
    lowercased bigram surprisal, the entropy, and the fraction of bytes in each character class.
    """
    data, offsets = concat_text_bytes(values, b"")
    n, sizes = len(values), np.diff(offsets)
    row_ids = np.repeat(np.arange(n), sizes)
    classes = _CHAR_CLASSES[data]
    lowered = data + 32 * (classes == 3)
    is_same_row = row_ids[1:] == row_ids[:-1]
    bigram_features = (
        np.diff(classes) != 0,
        np.abs(np.diff(data.astype(np.int16))) <= 1,
        surprisal[lowered[:-1], lowered[1:]],
    )
    transitions = [
        np.bincount(row_ids[1:], is_same_row * feature, n)
        for feature in bigram_features
    ]

    row_byte_keys, counts = np.unique(row_ids * 256 + data, return_counts=True)
    entropy = np.bincount(
        row_byte_keys // 256, counts * np.log2(sizes[row_byte_keys // 256] / counts), n
    )
    class_counts = np.bincount(row_ids * 4 + classes, minlength=4 * n).reshape(n, 4)
    return np.column_stack(
        [
            sizes,
            np.column_stack([*transitions, entropy, class_counts])
            / np.maximum(sizes, 1)[:, None],
        ]
    )
