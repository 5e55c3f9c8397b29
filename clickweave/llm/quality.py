"""Document-level and host-level quality filtering using built-in Spark functions.

Each host's failure rate is shrunk towards a beta prior fitted to all hosts. This rejects hosts with many failing
documents, while avoiding rejections based on a sample of only one or two.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.documents import bind, window_starts, split_words, text_or_empty
from clickweave.operators.skew import bounded_join
from clickweave.sources.scratch import store

REPEAT_WINDOW = 8

# Each rule is a SQL predicate on the ``text_signals`` that is true when a document fails.
RULES = {
    "too_short": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "symbols": "10 * n_symbols > n_words",
    "capitals": "2 * n_capitals > word_chars",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}

# Minimum and maximum effective sample size of the prior, in documents.
_PRIOR_STRENGTH = (2.0, 1e6)


@dataclass(frozen=True)
class BetaPrior:
    """Beta distribution of failure rates across ``n_hosts`` hosts."""

    alpha: float
    beta: float
    n_hosts: int

    @classmethod
    def fit(cls, host_counts: DataFrame) -> "BetaPrior":
        """Fit to per-host ``n_docs`` and ``n_failed`` by the beta-binomial method of moments (Kleinman, 1973).

        Hosts are weighted equally, so a large host cannot dominate the prior. The between-host variance is
        estimated by subtracting the sampling variance from the observed variance of the rates.
        """
        moments = [
            "count(*)",
            "avg(n_failed / n_docs)",
            "var_samp(n_failed / n_docs)",
            "avg(1 / n_docs)",
        ]
        n_hosts, mean, variance, sampling_noise = host_counts.selectExpr(
            *moments
        ).first()
        strength, max_strength = _PRIOR_STRENGTH
        if n_hosts > 1 and 0 < mean < 1 and sampling_noise < 1:
            correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
                1 - sampling_noise
            )
            strength = max(strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)
        return cls((mean or 0) * strength, (1 - (mean or 0)) * strength, n_hosts)

    def shrunk_rate(self) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (F.col("n_failed") + self.alpha) / (
            F.col("n_docs") + self.alpha + self.beta
        )


def evaluate_quality(
    docs: DataFrame,
    host: str | Column,
    rules: Mapping[str, str] = RULES,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``host``, ``text_signals``, ``failed_rules``, ``host_rate``, ``host_rejected`` and ``kept``.

    A host is rejected if its posterior failure rate exceeds ``max_host_rate``. A document is kept if it passes every
    rule and its host is not rejected. Documents without a host have a null ``host_rate`` and are evaluated on the
    rules alone. Null and empty texts have zero words, and long texts are not truncated. Every row is counted and
    returned, including duplicates and rows with a null id. Other columns are ignored, and empty input gives an
    empty result.
    """
    failed_rules = F.array_compact(
        F.array(*(F.when(F.expr(rule), name) for name, rule in rules.items()))
    )
    host = (F.col(host) if isinstance(host, str) else host).alias("host")
    signals = docs.select(
        "doc_id", host, F.inline(F.array(text_signals(text_or_empty())))
    )
    evaluated = store(signals.withColumn("failed_rules", failed_rules)).withColumn(
        "host_key", F.unhex(F.md5("host"))
    )

    host_counts = evaluated.where("host IS NOT NULL").groupBy("host_key")
    host_counts = host_counts.agg(
        F.count("*").alias("n_docs"),
        F.count_if(F.size("failed_rules") > 0).alias("n_failed"),
    )
    prior = BetaPrior.fit(host_counts)
    host_rates = host_counts.select("host_key", prior.shrunk_rate().alias("host_rate"))
    return (
        bounded_join(evaluated, host_rates, prior.n_hosts, "host_key", "left")
        .withColumn(
            "host_rejected", (F.col("host_rate") > max_host_rate).eqNullSafe(True)
        )
        .withColumn("kept", (F.size("failed_rules") == 0) & ~F.col("host_rejected"))
        .drop("host_key")
    )


def extract_domain(url: str | Column) -> Column:
    """Return a URL's lower-cased host name without a leading ``www.`` or ``m.``, or null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www\d*|m)\.", ""
    )


def text_signals(text: Column) -> Column:
    """Compute a struct of quality signals for a non-null text. Words are split on ASCII whitespace.

    Fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals``,
    ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in
    repeated 8-grams, including the first occurrence).
    """

    def compute_signals(parts: Column) -> Column:
        counts = {
            "n_words": F.size(parts.words),
            "word_chars": F.length(F.concat_ws("", parts.words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(parts.lines),
            "n_dup_lines": F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
            "n_repeat_words": _count_repeated_words(parts.words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(
        F.struct(split_words(text).alias("words"), lines.alias("lines")),
        compute_signals,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. A hash check skips the exact sort for the many texts with no repeats."""
    starts = window_starts(words, REPEAT_WINDOW)

    def all_ngrams_unique(word_hashes: Column) -> Column:
        ngram_hashes = F.transform(
            starts,
            lambda start: F.xxhash64(F.slice(word_hashes, start + 1, REPEAT_WINDOW)),
        )
        return F.size(F.array_distinct(ngram_hashes)) > F.size(words) - REPEAT_WINDOW

    def build_ngram(start: Column) -> Column:
        ngram_text = F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return F.struct(ngram_text.alias("wording"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram.wording.isin(
                F.get(ngrams, index - 1).wording, F.get(ngrams, index + 1).wording
            )

        return F.sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(dup_starts: Column) -> Column:
        lengths = F.transform(
            dup_starts,
            lambda start, index: F.least(
                F.get(dup_starts, index + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    exact_count = bind(
        bind(F.sort_array(F.transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    return F.when(
        bind(F.transform(words, lambda word: F.xxhash64(word)), all_ngrams_unique), 0
    ).otherwise(exact_count)
