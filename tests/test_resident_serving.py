"""Tests for serving a model trained with resident (partition-local) ALS."""

import pytest

from clickweave.models.presets import load_model, preset
from clickweave.training import als
from tests.support import collect_sorted_rows


def test_loaded_resident_model_matches_shuffled_als_recommendations(
    spark, monkeypatch, tmp_path
):
    columns = (
        "id % 60 AS cookie",
        "pmod(xxhash64(id), 30) AS node",
        "int(id % 7 = 0) AS is_contact",
    )
    events = spark.range(500).selectExpr(*columns)
    estimator = preset("als", width=4, iterations=1)
    expected = collect_sorted_rows(estimator.fit(events).recommend(events, 3))
    monkeypatch.setattr(als, "_MAX_CARRIED_PAIRS", 0)
    monkeypatch.setattr(als, "_MIN_BLOCK_PAIRS", 200)
    estimator.fit(events).save(str(tmp_path / "model"))
    actual = collect_sorted_rows(
        load_model(spark, str(tmp_path / "model"), "als").recommend(events, 3)
    )
    assert len(actual) == 180 and actual == [
        pytest.approx(row, abs=1e-5) for row in expected
    ]
