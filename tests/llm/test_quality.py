import random
from collections import Counter

import numpy as np
import pytest

from clickweave.llm.quality import BetaPrior, extract_domain, evaluate_quality
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    make_text,
    split,
    sorted_tuples,
)

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_signals(text: str | None) -> tuple[int, ...]:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    random_rows = [
        (n, "".join(rng.choices(["a ", "b\n", "#\r\n", " "], [9, 5, 1, 1], k=3 * n)))
        for n in range(60)
    ]
    rows = [
        *random_rows,
        *make_edge_case_rows(),
        (910, "again " * 30_000),
        (911, "x " * 8),
        (912, "x " * 9),
    ]
    quality_df = evaluate_quality(make_documents(spark, rows), "host").select(
        "doc_id", *SIGNALS
    )
    assert sorted_tuples(quality_df.collect()) == sorted_tuples(
        (doc_id, *reference_signals(text)) for doc_id, text in rows
    )


def test_host_rejection_requires_sufficient_sample_size(spark):
    good_text = make_text(40, 1)
    bad_text = "too short"
    counts_by_url = {f"https://site{n}.example/": (28, 2) for n in range(20)}
    counts_by_url |= {
        "http://WWW.spam.example/a": (2, 20),
        "http://m.spam.example/b": (1, 20),
        "http://new.example": (1, 2),
    }
    counts_by_url |= {None: (1, 30), "not a url": (1, 0)}
    rows = [
        (url, text)
        for url, (n_good, n_bad) in counts_by_url.items()
        for text in [good_text] * n_good + [bad_text] * n_bad
    ]
    docs = make_documents(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, url string, text string",
    )
    quality_rows = evaluate_quality(docs, extract_domain("url")).collect()
    assert {row.host for row in quality_rows if row.host_rejected} == {"spam.example"}
    assert {row.doc_id for row in quality_rows if row.kept} == {
        n
        for n, (url, text) in enumerate(rows)
        if text == good_text and "spam" not in (url or "")
    }
    rates = {row.host: row.host_rate for row in quality_rows}
    assert (
        rates[None] is None
        and 2 / 30 < rates["site0.example"] < rates["new.example"] < 0.5
    )


def test_host_at_threshold_is_not_rejected(spark):
    docs = make_documents(spark, [(1, make_text(40, 1)), (2, "too short")])
    quality_df = evaluate_quality(docs, "host").select("doc_id", "host_rate", "kept")
    assert sorted_tuples(quality_df.collect()) == [(1, 0.5, True), (2, 0.5, False)]


def test_each_rule_flags_only_its_own_violation(spark):
    clean_text = make_text(60, 1)
    texts_by_rule = {
        "": clean_text,
        "too_short": make_text(19, 1),
        "repeated_words": f"{clean_text} {make_text(12, 1)}",
        "repeated_lines": f"{clean_text}" + "\nread more" * 4,
        "symbols": clean_text.replace(" ", "$$ "),
        "capitals": clean_text.upper(),
        "word_length": clean_text.replace(" ", "abcdefghijkl "),
    }
    quality_rows = evaluate_quality(
        make_documents(spark, list(enumerate(texts_by_rule.values()))), "host"
    ).collect()
    assert [
        ",".join(row.failed_rules)
        for row in sorted(quality_rows, key=lambda row: row.doc_id)
    ] == list(texts_by_rule)


def test_beta_prior_fit_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = np.append(rng.integers(1, 60, 5_000), 100_000)
    host_stats = list(
        zip(
            doc_counts.tolist(),
            rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
        )
    )
    prior = BetaPrior.fit(
        spark.createDataFrame(host_stats, "n_docs long, n_failed long")
    )
    assert (prior.alpha, prior.beta) == pytest.approx((2, 8), rel=0.15)
