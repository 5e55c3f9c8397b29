import math
from collections import Counter
from itertools import accumulate, count

import pytest
import xxhash
from pyspark.sql import functions as F

from clickweave.llm.mixing import mix_sources, poisson_quantile, compute_source_rates
from tests.llm.corpus import make_documents, make_edge_case_rows
from tests.support import group_rows


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = "CASE WHEN id < 6000 THEN 'web' WHEN id < 7995 THEN 'books' WHEN id < 7997 THEN 'rare' END AS source"
    return spark.range(8_000).selectExpr(
        "id AS doc_id", "repeat('x', 20 + id % 10) AS text", source_expr
    )


def reference_quantile(mean: float, probability: float) -> int:
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return (
        next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)
        if mean
        else 0
    )


def reference_hash(*values: str | int) -> int:
    """Return the chained XXH64 hash of the values, using each hash as the seed for the next."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(
            value.encode() if isinstance(value, str) else value.to_bytes(8, "little"),
            state,
        )
    return state


def test_mix_matches_per_document_poisson_sampling(docs):
    rows = docs.collect()
    sizes = Counter()
    expected = []
    for _, text, source in rows:
        sizes[source] += len(text) + 1
    scale = 1.5 * sizes.total() / sum(map(math.sqrt, sizes.values()))
    for doc_id, text, source in rows:
        key = doc_id, reference_hash(text)
        n_copies = reference_quantile(
            scale / math.sqrt(sizes[source]),
            (reference_hash("copies:3", *key) >> 11) / 2**53,
        )
        expected += [
            ((reference_hash("order:3", *key, copy) >> 11) / 2**53, doc_id, copy)
            for copy in range(n_copies)
        ]
    assert mix_sources(docs, epochs=1.5, seed=3).select(
        "position", "doc_id", "copy"
    ).collect() == sorted(expected)


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (mean, probability)
        for mean in (0.0, 0.01, 1.0, 7.5, 499.0, 501.0, 2e4)
        for probability in (1e-9, 0.3, 0.5, 0.999999)
    ]
    df = spark.createDataFrame(cases, "mean double, share double")
    quantiles_df = df.select(poisson_quantile(F.col("mean"), F.col("share")))
    assert [row[0] for row in quantiles_df.collect()] == [
        reference_quantile(*case) for case in cases
    ]


def test_mix_matches_weights_with_deterministic_global_order(spark, docs):
    weights = {"web": 2, "books": 5, "rare": 3, "absent": 10}
    mix = mix_sources(docs, weights).collect()
    sizes = {
        source: sum(len(row.text) + 1 for row in rows)
        for source, rows in group_rows(mix, "source").items()
    }
    assert sizes == pytest.approx(
        {source: weights[source] / 10 * 8_000 * 25.5 for source in sizes}, rel=0.07
    )
    assert sizes.keys() == {"web", "books", "rare"}
    for copies in group_rows(mix, "doc_id").values():
        assert sorted(row.copy for row in copies) == list(range(copies[0].n_copies))
    assert [row.position for row in mix] == sorted(row.position for row in mix)
    assert Counter(row.source for row in mix[:1_000]) == pytest.approx(
        {"web": 200, "books": 500, "rare": 300}, abs=60
    )
    assert (
        mix_sources(docs.repartition(7), weights).collect()
        == mix
        != mix_sources(docs, weights, seed=1).collect()
    )


def test_default_target_shares_are_proportional_to_sqrt_of_source_size(spark, docs):
    rates = compute_source_rates(docs, epochs=2).collect()
    assert len(rates) == 4 and sum(
        row.rate * row.n_bytes for row in rates
    ) == pytest.approx(2 * 8_000 * 25.5)
    assert (
        len({round(row.target_share / math.sqrt(row.n_bytes), 12) for row in rates})
        == 1
    )
    with pytest.raises(ValueError, match="negative"):
        compute_source_rates(docs, {"web": -1})


def test_mix_handles_edge_case_rows(spark):
    docs = make_documents(spark, make_edge_case_rows(2_000)).withColumn(
        "source", F.when(F.col("doc_id") > 903, "web")
    )
    mix = (
        mix_sources(docs, epochs=20)
        .select("doc_id", "text", "n_copies", "row")
        .collect()
    )
    sampled_counts = Counter(row[:2] for row in mix)
    input_counts = Counter(make_edge_case_rows(2_000))
    assert sampled_counts.keys() == input_counts.keys()
    assert all(
        sampled_counts[row[:2]] == input_counts[row[:2]] * row.n_copies
        and row.row == "mine"
        for row in mix
    )
    assert mix_sources(docs, {"absent": 1}).count() == 0
