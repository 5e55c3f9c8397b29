"""Tests for the evaluation job with resident (partition-local) ALS training."""

import pytest

from clickweave.plans.candidates import train_candidates
from clickweave.training import als


def test_job_records_same_loss_and_recall_for_resident_and_shuffled_als(
    spark, market, monkeypatch, tmp_path
):
    settings = {"width": 4, "iterations": 1}
    expected = train_candidates(
        spark, "als", market.path, "carried", tmp_path, settings=settings
    ).record
    monkeypatch.setattr(als, "_MAX_CARRIED_PAIRS", 0)
    monkeypatch.setattr(als, "_MIN_BLOCK_PAIRS", 100)
    record = train_candidates(
        spark, "als", market.path, "in-place", tmp_path, settings=settings
    ).record
    assert record["history"]["loss"] == pytest.approx(expected["history"]["loss"])
    assert record["recall"] == pytest.approx(expected["recall"])
