import math
from fractions import Fraction

import numpy as np
import pytest

from clickweave.llm.documents import EMBEDDINGS_SCHEMA
from clickweave.llm.queries import whitening_report
from clickweave.llm.whitening import QuantizationGrid, Whitening, polarised_covariance
from tests.llm.corpus import make_documents


def make_correlated_vectors(
    n: int, dim: int, scale: float = 1.0, mean: float = 0.0
) -> list[list[float]]:
    rng = np.random.default_rng(0)
    return (
        (mean + scale * rng.normal(size=(n, dim)) @ rng.normal(size=(dim, dim)))
        .astype(np.float32)
        .tolist()
    )


def integers(vectors: list[list[float]]) -> np.ndarray:
    return np.array(
        [
            [math.floor(1_024 * value) + 100_000 for value in vector]
            for vector in vectors
        ],
        object,
    )


def test_report_matches_pca_of_valid_rows(spark, tmp_path):
    valid_vectors = make_correlated_vectors(2_500, 10, mean=3.0)
    valid_vectors += valid_vectors[:2]
    invalid_vectors = [
        None,
        [],
        valid_vectors[0][:9],
        *(
            [value, *valid_vectors[0][1:]]
            for value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    df = spark.createDataFrame(
        list(enumerate(valid_vectors + invalid_vectors)), EMBEDDINGS_SCHEMA
    )
    df.coalesce(2).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = sorted(whitening_report(spark, str(tmp_path)).collect())

    x, n = integers(valid_vectors), len(valid_vectors)
    centred = (x - x.sum(axis=0) / n).astype(float)
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    expected = centred @ axes[:8].T / (singular_values[:8] / math.sqrt(n))
    whitened = np.reshape([row.whitened for row in rows], (n, 8))
    assert [row[:3] for row in rows] == [
        (vec_id, component, n) for vec_id in range(n) for component in range(1, 9)
    ]
    assert [row.deviation for row in rows[::8]] == ((n * x - x.sum(axis=0)) ** 2).sum(
        axis=1
    ).tolist()
    np.testing.assert_allclose(
        whitened, expected * np.sign(whitened[0] * expected[0]), atol=1e-9
    )
    np.testing.assert_allclose(
        [row.explained for row in rows[:8]],
        singular_values[:8] ** 2 / (singular_values**2).sum(),
    )
    (error,) = {row.identity_error for row in rows}
    assert 0 < error < 1e-12


@pytest.mark.parametrize("scale, mean", [(1.0, -200.0), (0.01, 20_000.0), (1e30, 0.0)])
def test_covariance_is_correctly_rounded_for_large_values(spark, scale, mean):
    vectors = make_correlated_vectors(50, 3, scale, mean)
    x = integers(vectors)
    df = spark.createDataFrame(list(enumerate(vectors)), EMBEDDINGS_SCHEMA)
    centred = x - x.sum(axis=0) * Fraction(1, 50)
    assert polarised_covariance(df, QuantizationGrid(), 50, x.sum(axis=0)).tolist() == (
        (centred.T @ centred / 50).astype(float).tolist()
    )


def test_fit_is_partition_invariant_and_transform_preserves_extra_columns(spark):
    rows = [
        (None if n % 7 == 0 else n // 2, vector)
        for n, vector in enumerate(make_correlated_vectors(40, 4))
    ]
    df = make_documents(spark, rows, EMBEDDINGS_SCHEMA).selectExpr(
        "*", "'old' AS whitened", "'mine' AS added"
    )
    model = Whitening.fit(df)
    repartitioned_model = Whitening.fit(df.repartition(3))
    assert (
        model.axes.tolist() == repartitioned_model.axes.tolist()
        and model.explained == repartitioned_model.explained
    )
    result = model.transform(df).collect()
    assert [(row.vec_id, len(row.whitened), row.added) for row in result] == [
        (vec_id, 4, "mine") for vec_id, _ in rows
    ]


@pytest.mark.parametrize(
    "vectors, n_rows, explained",
    [
        ([None, [math.nan]], 0, []),
        ([[1.0, 2.0]] * 3, 3, []),
        ([[1.0, 2.0, 5.0], [2.0, 4.0, 5.0], [3.0, 6.0, 5.0]], 3, [1.0]),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 4, [0.5, 0.5]),
        ([[1.0], [3e38], [1.0, 2.0], [3.0, 4.0]], 2, [1.0]),
    ],
    ids=[
        "nothing usable",
        "no variance",
        "on a line",
        "equal eigenvalues",
        "two widths",
    ],
)
def test_drops_zero_variance_components_for_degenerate_inputs(
    spark, vectors, n_rows, explained
):
    df = spark.createDataFrame(list(enumerate(vectors)), EMBEDDINGS_SCHEMA)
    model = Whitening.fit(df)
    transformed_df = model.transform(df)
    assert (
        model.explained == pytest.approx(explained)
        and model.identity_error(transformed_df) < 1e-12
    )
    assert [len(row.whitened) for row in transformed_df.collect()] == [
        len(explained)
    ] * n_rows


@pytest.mark.parametrize(
    "vectors",
    [make_correlated_vectors(30, 4), make_correlated_vectors(30, 4, 1e30), [None]],
    ids=["plain", "sums beyond 64 bits", "no vectors"],
)
def test_saved_model_round_trips_exactly_and_whitens_new_vectors(
    spark, tmp_path, vectors
):
    fitted = Whitening.fit(
        spark.createDataFrame(list(enumerate(vectors)), EMBEDDINGS_SCHEMA),
        3,
        QuantizationGrid(256, 7),
    )
    fitted.save(spark, str(tmp_path / "model.json"))
    restored = Whitening.load(spark, str(tmp_path / "model.json"))
    np.testing.assert_equal(vars(restored), vars(fitted))

    new_vectors = make_correlated_vectors(5, 4, mean=2.0)
    actual = [
        row.whitened
        for row in restored.transform(
            spark.createDataFrame(enumerate(new_vectors), EMBEDDINGS_SCHEMA)
        ).collect()
    ]
    expected = []
    if fitted.n:
        centred = (
            np.floor(256 * np.array(new_vectors))
            + 7
            - (fitted.sums / fitted.n).astype(float)
        )
        expected = centred @ fitted.axes / np.sqrt(fitted.variances)
    np.testing.assert_allclose(actual, expected)
