import math
import random
import string
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from clickweave.llm.secret_candidates import find_candidates
from clickweave.llm.secret_features import Dictionary, extract_features
from clickweave.llm.secret_scan import SecretScanner
from tests.llm.corpus import make_documents, make_edge_case_rows, make_text

FILE_SCHEMA = "doc_id long, text string, path string"
PLACEHOLDER_WORDS = (
    "your example secret value here change insert token password please".split()
)


def made_up_file(number: int) -> tuple[int, str, str | None]:
    """Generate a file row with one synthetic secret candidate, treated as a true secret if ``number`` is even."""
    rng = random.Random(number)
    token = "7x" + "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(22, 40))
    )
    line = f'{rng.choice(["api_key", "token", "password"])} = "{token}"'
    path = rng.choice(
        ["src/app.py", "deploy/values.yaml", ".env", "lib/client.js", None]
    )
    if number % 6 == 1:
        line = f"commit {token}"
    elif number % 6 == 3:
        line = line.replace(token, "_".join(rng.sample(PLACEHOLDER_WORDS, 4)))
    elif number % 6 == 5:
        path = "tests/fixtures/sample.py"
    return number, f"{make_text(5, number)}\n{line}\n{make_text(5, -number)}", path


@pytest.fixture(scope="module")
def scanner(spark) -> SecretScanner:
    candidates_df = find_candidates(
        spark.createDataFrame(list(map(made_up_file, range(400))), FILE_SCHEMA), "path"
    )
    labelled_df = candidates_df.withColumn(
        "is_secret", F.when(F.col("doc_id") > 5, F.col("doc_id") % 2 == 0)
    )
    return SecretScanner.fit(
        labelled_df,
        Dictionary.fit(make_documents(spark, []), PLACEHOLDER_WORDS),
        max_findings=300,
        n_trees=15,
    )


def test_filters_false_positives_in_held_out_files(spark, scanner):
    files = list(map(made_up_file, range(1_000, 1_120)))
    report = {
        row.doc_id: row
        for row in scanner.scan(
            make_documents(spark, files, FILE_SCHEMA), "path"
        ).collect()
    }
    assert all(row.n_candidates == 1 for row in report.values())
    assert (
        sum(row.n_secrets == (doc_id % 2 == 0) for doc_id, row in report.items()) >= 118
    )
    (span,), text = report[1_000].secrets, files[0][1]
    assert text[span.start : span.end] == text.split('"')[1]


def test_scans_each_edge_case_row_in_full(spark, scanner):
    secret_text = f"😀 {make_text(30_000, 1)} {made_up_file(2_000)[1]}"
    docs = make_documents(
        spark,
        [
            *make_edge_case_rows(),
            (None, secret_text),
            (905, secret_text),
            (905, secret_text),
        ],
    )
    report = scanner.scan(docs, F.lit(None).cast("string")).collect()
    assert len(report) == len(make_edge_case_rows()) + 3
    assert sorted(
        (str(row.doc_id), secret_text[row.secrets[0].start - 1])
        for row in report
        if row.n_candidates
    ) == [
        ("905", '"'),
        ("905", '"'),
        ("None", '"'),
    ]


def test_corpus_without_candidates_has_no_secrets(spark, scanner):
    assert scanner.scan(
        make_documents(spark, [(1, make_text(9, 1))]), "host"
    ).collect() == [(1, 0, 0, [])]


def test_finds_each_candidate_type(spark):
    # These credentials are synthetic test data.
    texts_by_secret = {
        "hunter22": "PASSWORD: 'hunter22';",
        "pa55": "postgres://app:pa55@db.example/x",
        "TWFkZSB1cA==\n": "-----BEGIN PRIVATE KEY-----\nTWFkZSB1cA==\n-----END PRIVATE KEY-----",
        "abcdefghijklmnopqrs1": "see abcdefghijklmnopqrs1. Not internationalizations or 12345678901234567890123",
    }
    candidates_df = find_candidates(
        make_documents(spark, list(enumerate(texts_by_secret.values()))), "host"
    )
    assert [row.value for row in candidates_df.collect()] == list(texts_by_secret)


def test_features_match_reference_with_full_dictionary(spark):
    docs = make_documents(
        spark,
        [(1, "Your secret, your SECRET secret here here 42 42 once Été an"), (2, None)],
    )
    words = ["here", "once", "secret", "your", "été"]
    dictionary = Dictionary.fit(docs)
    assert sorted(row.word for row in dictionary.words.collect()) == words
    bigram_counts = Counter(
        pair for word in words[:-1] for pair in pairwise(word.encode())
    )
    prefix_counts = Counter(prefix for prefix, _ in bigram_counts.elements())

    def reference_features(value: bytes) -> list[float]:
        char_classes = [
            (48 <= byte <= 57) + 2 * (97 <= byte <= 122) + 3 * (65 <= byte <= 90)
            for byte in value
        ]
        totals = [
            sum(left != right for left, right in pairwise(char_classes)),
            sum(abs(left - right) <= 1 for left, right in pairwise(value)),
            sum(
                (
                    math.log2(prefix_counts[pair[0]] / bigram_counts[pair])
                    if pair in bigram_counts
                    else 12
                )
                for pair in pairwise(value.lower())
            ),
            sum(n * math.log2(len(value) / n) for n in Counter(value).values()),
            *map(char_classes.count, range(4)),
        ]
        return [len(value), *(total / max(len(value), 1) for total in totals)]

    coverage = {
        "your_secret_here": 14 / 16,
        "q7Zx0Kp2Vb9Lm4Tw": 0,
        "SECRETOnceÉtéAbc": 13 / 16,
    }
    coverage |= {"": 0, "here-" * 9_999: 0.8}
    rows = [("", "", value, "") for value in [*coverage, "your_secret_here"]]
    feature_rows = extract_features(
        spark.createDataFrame(rows, ["path", "before", "value", "after"]), dictionary
    ).collect()
    assert len(feature_rows) == len(rows)
    for row in feature_rows:
        assert row.numbers[:10] == pytest.approx(
            [*reference_features(row.value.encode()), coverage[row.value]]
        )


def test_untrained_scanner_reports_all_candidates(spark):
    docs = spark.createDataFrame([made_up_file(1)], FILE_SCHEMA)
    empty_train_df = find_candidates(docs.limit(0), "path").withColumn(
        "is_secret", F.lit(True)
    )
    untrained_scanner = SecretScanner.fit(empty_train_df, Dictionary.fit(docs.limit(0)))
    assert untrained_scanner.scan(docs, "path").first().n_secrets == 1
    assert untrained_scanner.scan(docs.limit(0), "path").count() == 0
