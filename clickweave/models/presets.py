"""Production presets for first-stage models, and loading of saved models by type."""

from dataclasses import replace

from pyspark.sql import SparkSession

from clickweave.models.base import Estimator, Recommender
from clickweave.models.factors import (
    Als,
    AlsWithBackfill,
    Bpr,
    HardNegativeTuning,
    LogisticTwoTower,
    SoftmaxTwoTower,
    VectorModel,
    Warp,
)
from clickweave.models.knn import ItemKnn, NeighbourModel
from clickweave.models.popular import (
    SegmentPopularModel,
    Popular,
    PopularBySegment,
    PopularModel,
)
from clickweave.operators.popularity import TOP_NODES

_TWO_TOWER_DEFAULTS = {
    "width": 64,
    "epochs": 12,
    "batch_size": 4_096,
    "top_nodes": TOP_NODES,
}

PRESETS: dict[str, tuple[Estimator, type[Recommender]]] = {
    estimator.model_type: (estimator, model_class)
    for estimator, model_class in [
        (Popular(), PopularModel),
        (PopularBySegment(), SegmentPopularModel),
        (ItemKnn(), NeighbourModel),
        (Als(width=64, top_nodes=TOP_NODES), VectorModel),
        (AlsWithBackfill(width=120, top_nodes=TOP_NODES), VectorModel),
        (Bpr(), VectorModel),
        (Warp(width=64, epochs=10, top_nodes=TOP_NODES), VectorModel),
        (
            LogisticTwoTower(
                negatives=200, negative_weight=0.01, **_TWO_TOWER_DEFAULTS
            ),
            VectorModel,
        ),
        (SoftmaxTwoTower(**_TWO_TOWER_DEFAULTS), VectorModel),
        (HardNegativeTuning(), VectorModel),
    ]
}


def preset(name: str, **overrides) -> Estimator:
    """Return the named preset's estimator with ``overrides`` applied."""
    return replace(_get_preset(name)[0], **overrides)


def load_model(spark: SparkSession, path: str, model_type: str) -> Recommender:
    """Load a saved model. It serves from its own tables and does not need the event log it was fitted on."""
    return _get_preset(model_type)[1].load(spark, path, model_type)


def _get_preset(name: str) -> tuple[Estimator, type[Recommender]]:
    if name not in PRESETS:
        raise ValueError(
            f"unknown model type {name!r}; choose from {', '.join(PRESETS)}"
        )
    return PRESETS[name]
