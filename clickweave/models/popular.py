"""Popularity baselines: global popularity, and popularity within the segments a user has visited."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.columns import PAIR_COLUMNS, score_sort_key
from clickweave.models.base import Estimator, Recommender
from clickweave.operators.events import drop_null_ids
from clickweave.operators.interactions import seen_pairs
from clickweave.operators.lists import top_n_by_score, pad_lists, assign_global_list
from clickweave.operators.ordering import with_row_number
from clickweave.operators.popularity import POOL_SIZE, popular_nodes
from clickweave.operators.skew import expand_range, lookup_join
from clickweave.sources.scratch import materialize, store

# Page size for storing and fetching a segment's ranked nodes.
_NODES_PER_PAGE = 64


@dataclass(frozen=True, kw_only=True)
class PopularModel(Recommender):
    """Recommends the nodes with the most events to every user, known or not. Seen nodes are not excluded."""

    pool: DataFrame

    def _recommend(self, users, n):
        if n > self.settings["size"]:
            raise ValueError(
                f"{n} nodes were requested from a model fitted with size={self.settings['size']}"
            )
        return assign_global_list(
            users, self.pool.withColumn("score", F.col("n_events").cast("double")), n
        )


@dataclass(frozen=True, kw_only=True)
class Popular(Estimator):
    """Global popularity estimator. ``size`` is the maximum number of recommendations per user."""

    size: int = POOL_SIZE
    model_type = "popular"

    def fit(self, events: DataFrame) -> PopularModel:
        return PopularModel(
            pool=popular_nodes(drop_null_ids(events), self.size), **self._identity()
        )


@dataclass(frozen=True, kw_only=True)
class SegmentPopularModel(Recommender):
    """Scores a node by the maximum, over segments, of its visit share times the user's visit count in that segment.

    Seen nodes are excluded. Short lists and lists for unknown users are backfilled with globally popular nodes.
    """

    user_places: DataFrame
    place_pages: DataFrame
    seen: DataFrame
    pool: DataFrame

    def _recommend(self, users, n):
        seen = store(lookup_join(self.seen, users, "cookie", "left_semi"))
        # Give seen pairs an infinite sentinel score so they can be filtered out without an anti join.
        candidates = self.votes(seen, n).unionByName(
            seen.withColumn("score", F.lit(math.inf))
        )
        scores = (
            candidates.groupBy(*PAIR_COLUMNS)
            .agg(F.max("score").alias("score"))
            .where(F.col("score") < math.inf)
        )
        return pad_lists(users, top_n_by_score(scores, n), self.pool, seen, n)

    def votes(self, seen: DataFrame, n: int) -> DataFrame:
        """Return per-segment ``(cookie, node, score)`` candidates that could rank in the top ``n`` excluding ``seen``.

        A segment's top ``n`` + (number seen) nodes include at least ``n`` unseen ones. These outrank the rest of that
        segment and all lower-scoring candidates from other segments, so pruning those keeps the top ``n`` exact.
        """
        depths = seen.groupBy("cookie").agg((F.count("*") + n).alias("depth"))
        visits = store(lookup_join(self.user_places, depths, "cookie"))
        cutoff_pages = visits.where("depth <= n_nodes").withColumn(
            "page", F.expr(f"(depth - 1) div {_NODES_PER_PAGE}")
        )
        cutoff_score = score_sort_key(
            F.expr(f"visits * entries[int((depth - 1) % {_NODES_PER_PAGE})].share")
        )
        thresholds = lookup_join(
            cutoff_pages, self.place_pages, ["place", "page"]
        ).groupBy("cookie")
        thresholds = store(thresholds.agg(F.max(cutoff_score).alias("floor")))
        visits = lookup_join(visits, thresholds, "cookie", "left").fillna(
            -math.inf, "floor"
        )

        last_page = F.expr(f"(least(depth, n_nodes) - 1) div {_NODES_PER_PAGE}")
        pages = lookup_join(
            expand_range(visits, F.lit(0), last_page, "page"),
            self.place_pages,
            ["place", "page"],
        )
        pages = pages.where(
            score_sort_key(F.expr("visits * entries[0].share")) >= F.col("floor")
        )
        entries_expr = f"inline(slice(entries, 1, int(least(depth - page * {_NODES_PER_PAGE}, {_NODES_PER_PAGE}))))"
        candidates = pages.selectExpr(
            "cookie", "visits", "floor", entries_expr
        ).withColumn("score", F.expr("visits * share"))
        return candidates.where(score_sort_key("score") >= F.col("floor")).select(
            *PAIR_COLUMNS, "score"
        )


@dataclass(frozen=True, kw_only=True)
class PopularBySegment(Estimator):
    """Estimates popularity per segment (the ``place`` column): a category, a location, or a combination of both.

    Fits on events enriched with the item's ``location`` and ``category``, or on ``place_counts``. A visit is a
    distinct user-node pair, so repeated clicks count once. Each segment keeps all its nodes, and ``smoothing``
    is added to its total visit count to down-weight sparse segments.
    """

    smoothing: float = 50.0
    model_type = "popular-by-place"

    def fit(self, events: DataFrame) -> SegmentPopularModel:
        n_events = F.sum(
            "n_events" if "n_events" in events.columns else F.lit(1)
        ).alias("count")
        event_counts = materialize(
            drop_null_ids(events)
            .groupBy(*PAIR_COLUMNS, "location", "category")
            .agg(n_events)
        )
        location = "'location=' || location"
        category = "'category=' || category"
        segment_expr = f"explode(array({location}, {category}, {location} || '/' || {category})) AS place"
        visits = materialize(
            event_counts.selectExpr(*PAIR_COLUMNS, segment_expr)
            .where("place IS NOT NULL")
            .distinct()
        )

        # Rank with a global row number so that a very large segment is not shuffled into a single task.
        visit_counts = visits.groupBy("place", "node").agg(F.count("*").alias("visits"))
        visit_counts = materialize(
            with_row_number(visit_counts, ["place", F.desc("visits"), "node"], "number")
        )
        aggregations = (
            F.count("*").alias("n_nodes"),
            F.min("number").alias("first"),
            F.sum("visits").alias("size"),
        )
        segment_stats = materialize(visit_counts.groupBy("place").agg(*aggregations))
        entry = F.struct(
            "number",
            "node",
            (F.col("visits") / (F.col("size") + self.smoothing)).alias("share"),
        )
        page = F.expr(f"(number - first) div {_NODES_PER_PAGE}").alias("page")
        pages = lookup_join(visit_counts, segment_stats, "place").groupBy("place", page)
        user_segments = visits.groupBy("cookie", "place").agg(
            F.count("*").alias("visits")
        )
        return SegmentPopularModel(
            user_places=lookup_join(
                user_segments, segment_stats.select("place", "n_nodes"), "place"
            ),
            place_pages=pages.agg(F.sort_array(F.collect_list(entry)).alias("entries")),
            seen=seen_pairs(event_counts),
            pool=popular_nodes(event_counts, count="count"),
            **self._identity(),
        )
