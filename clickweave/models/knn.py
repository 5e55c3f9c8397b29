"""Item-based k-nearest-neighbours recommender."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from clickweave.functions.columns import PAIR_COLUMNS
from clickweave.models.base import Estimator, Recommender
from clickweave.operators.interactions import (
    NEIGHBOUR_CONTACT_WEIGHT,
    event_weight,
    interaction_max,
    interaction_sum,
)
from clickweave.operators.lists import pad_from_all_nodes
from clickweave.operators.neighbours import NEIGHBOURS, item_neighbours, knn_scores
from clickweave.operators.popularity import node_weights
from clickweave.sources.scratch import materialize


@dataclass(frozen=True, kw_only=True)
class NeighbourModel(Recommender):
    """Recommends unseen neighbours of a user's nodes, backfilled with other unseen nodes ranked by total weight.

    Users without training events get no recommendations.
    """

    interactions: DataFrame
    neighbours: DataFrame
    totals: DataFrame

    def _recommend(self, users, n):
        known_users = users.join(
            self.interactions.select("cookie").distinct(), "cookie", "left_semi"
        )
        recommendations = knn_scores(users, self.interactions, self.neighbours, n)
        return pad_from_all_nodes(
            known_users,
            recommendations,
            self.totals,
            self.interactions.select(*PAIR_COLUMNS),
            n,
        )


@dataclass(frozen=True, kw_only=True)
class ItemKnn(Estimator):
    """Item-kNN estimator. A pair's weight is its maximum event weight if ``dedupe`` is set, otherwise the sum."""

    neighbours: int = NEIGHBOURS
    contact_weight: float = NEIGHBOUR_CONTACT_WEIGHT
    dedupe: bool = True
    weighting: str = "tfidf"
    model_type = "tfidf"

    def fit(self, events: DataFrame) -> NeighbourModel:
        aggregate = interaction_max if self.dedupe else interaction_sum
        interactions = materialize(aggregate(events, event_weight(self.contact_weight)))
        return NeighbourModel(
            interactions=interactions,
            neighbours=materialize(
                item_neighbours(interactions, self.neighbours, self.weighting)
            ),
            totals=node_weights(interactions),
            **self._identity(),
        )
