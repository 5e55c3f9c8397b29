"""Estimators that learn user and node embeddings, and the model that serves recommendations from them."""

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.columns import PAIR_COLUMNS, VECTOR_WIDTH
from clickweave.models.base import Estimator, Recommender
from clickweave.operators.batches import (
    BATCH_SIZE,
    IN_BATCH_NEGATIVES,
    NEGATIVE_WEIGHT,
    hard_negatives,
    labelled_union,
)
from clickweave.operators.embeddings import (
    Embeddings,
    normalize,
    init_random_embeddings,
    warm_start,
)
from clickweave.operators.events import drop_null_ids
from clickweave.operators.interactions import (
    CONTACT_WEIGHT,
    pair_counts,
    seen_pairs,
    training_examples,
    training_matrix,
)
from clickweave.operators.lists import LIST_SIZE
from clickweave.operators.losses import ALS_REGULARIZATION, TEMPERATURE
from clickweave.operators.metrics import roc_auc
from clickweave.operators.popularity import keep_top_nodes, popular_nodes
from clickweave.operators.retrieval import (
    OVERFETCH,
    SearchConfig,
    nearest_nodes,
    recommend_with_padding,
)
from clickweave.operators.sampling import VALIDATION_USERS, validation_pairs
from clickweave.operators.skew import expand_range
from clickweave.sources.scratch import materialize, materialize_all, store
from clickweave.training import objectives
from clickweave.training.als import factorise
from clickweave.training.descent import TrainingHistory, run_gradient_descent
from clickweave.training.optimisers import Adagrad, Adam, Optimiser
from clickweave.training.schedule import Schedule

# Model type for standalone exported embeddings.
VECTORS = "vectors"


@dataclass(frozen=True, kw_only=True)
class VectorModel(Recommender):
    """Recommends the nodes nearest to a user's embedding. Users without an embedding get no recommendations.

    If ``seen`` is set, those pairs are excluded. If ``pool`` is also set, only the top ``overfetch * n`` nodes
    are retrieved, and lists left short by the exclusion are backfilled with popular nodes.
    """

    user_vectors: DataFrame
    node_vectors: DataFrame
    width: int = VECTOR_WIDTH
    seen: DataFrame | None = None
    pool: DataFrame | None = None
    metric: str = "dot"
    overfetch: int = OVERFETCH
    search_recall: float = 1.0

    @classmethod
    def of(
        cls, embeddings: Embeddings, model_type: str = VECTORS, **options
    ) -> "VectorModel":
        return cls(
            user_vectors=embeddings.users,
            node_vectors=embeddings.nodes,
            model_type=model_type,
            **options
        )

    @property
    def embeddings(self) -> Embeddings:
        return Embeddings(self.user_vectors, self.node_vectors)

    def _recommend(self, users, n):
        user_vectors = self.embeddings.for_users(users)
        search_config = SearchConfig(self.metric, self.search_recall)
        if self.pool is None:
            return nearest_nodes(
                user_vectors, self.node_vectors, n, search_config, self.seen
            )
        return recommend_with_padding(
            user_vectors,
            self.node_vectors,
            self.seen,
            self.pool,
            n,
            search_config,
            self.overfetch,
        )


@dataclass(frozen=True, kw_only=True)
class Als(Estimator):
    """Implicit-feedback ALS. Serves the exact top nodes per user, excluding pairs in the training matrix."""

    width: int = 60
    iterations: int = 10
    regularization: float = ALS_REGULARIZATION
    contact_weight: float = CONTACT_WEIGHT
    min_pair_events: int = 1
    dedupe: bool = False
    top_nodes: int | None = None
    boost_recent: bool = False
    seed: int = 0
    model_type = "als"

    def fit(self, events: DataFrame) -> VectorModel:
        matrix = materialize(
            training_matrix(
                events,
                contact_weight=self.contact_weight,
                min_pair_events=self.min_pair_events,
                dedupe=self.dedupe,
                top_nodes=self.top_nodes,
                boost_recent=self.boost_recent,
            )
        )
        result = factorise(
            matrix, self.width, self.iterations, self.regularization, self.seed
        )
        history = {
            "loss": result.losses,
            "zero_loss": [result.zero_loss] * len(result.losses),
        }
        sizes = {"n_pairs": result.n_pairs, "total_weight": result.total_weight}
        options = {"width": self.width, "history": history, "sizes": sizes}
        return VectorModel.of(
            result.embeddings,
            **options,
            **self._serving(events, matrix),
            **self._identity()
        )

    def _serving(self, events: DataFrame, matrix: DataFrame) -> dict[str, DataFrame]:
        return {"seen": matrix.select(*PAIR_COLUMNS)}


@dataclass(frozen=True, kw_only=True)
class AlsWithBackfill(Als):
    """ALS served with over-fetching and popularity backfill. Seen and popular nodes come from the unfiltered events."""

    model_type = "als-backfill"

    def _serving(self, events, matrix):
        return {
            "seen": seen_pairs(events),
            "pool": popular_nodes(drop_null_ids(events)),
        }


@dataclass(frozen=True, kw_only=True)
class GradientEstimator(Estimator):
    """Base class for estimators trained by gradient descent, with support for continuing an earlier run.

    Embeddings are updated ``steps_per_epoch`` times per epoch, or after every batch if it is ``None``. Each step
    shuffles them twice. Learning rates are tuned for the default step count; lower them if using many more steps.
    """

    width: int = VECTOR_WIDTH
    epochs: int = 5
    steps_per_epoch: int | None = 8
    batch_size: int = BATCH_SIZE
    learning_rate: float = 0.001
    top_nodes: int | None = None
    metric: str = "dot"
    seed: int = 0

    @abstractmethod
    def objective(self) -> objectives.Objective: ...

    def optimiser(self) -> Optimiser:
        return Adam(self.learning_rate)

    @abstractmethod
    def fit(
        self,
        events: DataFrame,
        initial_embeddings: Embeddings | None = None,
        checkpoint_path: str | None = None,
    ) -> VectorModel:
        """Fit on flagged events, warm-starting ids that have a valid vector in ``initial_embeddings``.

        If ``checkpoint_path`` is set, each epoch is saved there and an interrupted fit resumes from the last one.
        """

    def _descend(
        self,
        examples: DataFrame,
        initial_embeddings: Embeddings | None,
        checkpoint_path: str | None,
        watched: DataFrame | None = None,
    ) -> TrainingHistory:
        if initial_embeddings is None:
            initial_embeddings = init_random_embeddings(examples, self.width, self.seed)
        else:
            initial_embeddings = warm_start(
                examples, initial_embeddings, self.width, self.seed
            )
        schedule = Schedule(
            self.epochs,
            self.batch_size,
            self.optimiser(),
            self.steps_per_epoch,
            self.seed,
        )
        return run_gradient_descent(
            examples,
            initial_embeddings,
            self.objective(),
            schedule,
            watched is not None,
            checkpoint_path,
            watched,
        )

    def _model(
        self, embeddings: Embeddings, history: dict, **serving_tables: DataFrame | None
    ) -> VectorModel:
        options = {"width": self.width, "metric": self.metric, "history": history}
        return VectorModel.of(
            embeddings, **options, **serving_tables, **self._identity()
        )


@dataclass(frozen=True, kw_only=True)
class Bpr(GradientEstimator):
    """BPR with Adagrad: ranks each seen node above a random unseen one. Serves seen nodes unless ``exclude_seen``.

    The history records the training ROC AUC on a sample of ``validation_users`` users; set it to 0 to disable this.
    """

    width: int = 30
    steps_per_epoch: int | None = 2
    learning_rate: float = 0.3
    damping: float = 0.1
    exclude_seen: bool = False
    validation_users: int = VALIDATION_USERS
    model_type = "bpr"

    def objective(self):
        return objectives.Bpr()

    def optimiser(self):
        return Adagrad(self.learning_rate, self.damping)

    def fit(self, events, initial_embeddings=None, checkpoint_path=None):
        pairs = self.positives(events)
        if self.validation_users:
            result, scores = self.validated_descent(
                pairs, initial_embeddings, checkpoint_path
            )
            history = {
                "auc": [
                    auc
                    for _, auc in sorted(
                        roc_auc(scores, ["epoch"]).select("epoch", "auc").collect()
                    )
                ]
            }
        else:
            result = self._descend(pairs, initial_embeddings, checkpoint_path)
            history = {"loss": result.losses}
        return self._model(
            result.embeddings, history, seen=pairs if self.exclude_seen else None
        )

    def positives(self, events: DataFrame) -> DataFrame:
        return materialize(
            training_matrix(events, top_nodes=self.top_nodes).select(*PAIR_COLUMNS)
        )

    def validated_descent(
        self,
        pairs: DataFrame,
        initial_embeddings: Embeddings | None = None,
        checkpoint_path: str | None = None,
    ) -> tuple[TrainingHistory, DataFrame]:
        """Train the embeddings and score a fixed sample of labelled pairs after every epoch."""
        sample = materialize(validation_pairs(pairs, self.validation_users, self.seed))
        result = self._descend(
            pairs, initial_embeddings, checkpoint_path, watched=sample
        )
        return result, materialize(result.scores(sample))


@dataclass(frozen=True, kw_only=True)
class Warp(Bpr):
    """Like ``Bpr``, but samples for a negative that outranks the positive, to improve precision at the top ranks."""

    learning_rate: float = 0.1
    damping: float = 5.0
    max_draws: int = 10
    model_type = "warp"

    def objective(self):
        return objectives.Warp(self.max_draws)


@dataclass(frozen=True, kw_only=True)
class TwoTower(GradientEstimator):
    """Trains with Adam on in-batch negatives. Seen and popular nodes come from the training examples."""

    contact_weight: float = CONTACT_WEIGHT
    dedupe: bool = True

    def fit(self, events, initial_embeddings=None, checkpoint_path=None):
        examples = store(
            training_examples(
                events,
                contact_weight=self.contact_weight,
                dedupe=self.dedupe,
                top_nodes=self.top_nodes,
            )
        )
        result = self._descend(examples, initial_embeddings, checkpoint_path)
        seen = examples.select(*PAIR_COLUMNS) if self.dedupe else seen_pairs(examples)
        embeddings = self._for_serving(result.embeddings, examples)
        return self._model(
            embeddings, {"loss": result.losses}, seen=seen, pool=popular_nodes(examples)
        )

    def _for_serving(self, embeddings: Embeddings, examples: DataFrame) -> Embeddings:
        return embeddings


@dataclass(frozen=True, kw_only=True)
class LogisticTwoTower(TwoTower):
    """Two-tower model trained with logistic loss and ``negatives`` in-batch negatives per example."""

    learning_rate: float = 0.01
    negatives: int = IN_BATCH_NEGATIVES
    negative_weight: float = NEGATIVE_WEIGHT
    model_type = "two-tower-bce"

    def objective(self):
        return objectives.InBatchLogistic(self.negatives, self.negative_weight)


@dataclass(frozen=True, kw_only=True)
class SoftmaxTwoTower(TwoTower):
    """Two-tower model trained with in-batch softmax over cosine similarities. Event weights are ignored.

    The loss constrains only directions, which carry no popularity signal because a node is sampled as a negative as
    often as it is a positive (Yi et al., 2019). Each node embedding's norm is therefore set to its example count raised
    to ``popularity_power``. This leaves the loss unchanged and restores the popularity signal in the dot product.
    Use ``None`` to keep the norms from training.
    """

    learning_rate: float = 0.01
    temperature: float = TEMPERATURE
    popularity_power: float | None = 0.25
    model_type = "two-tower-softmax"

    def objective(self):
        return objectives.InBatchSoftmax(self.temperature)

    def _for_serving(self, embeddings, examples):
        if self.popularity_power is None:
            return embeddings
        target_norms = examples.groupBy("node").agg(
            F.pow(F.count("*"), self.popularity_power).alias("length")
        )
        scaled = F.zip_with(
            "embedding",
            F.array_repeat("length", self.width),
            lambda x, y: (x * y).cast("float"),
        )
        nodes = (
            normalize(embeddings.nodes)
            .join(target_norms, "node")
            .select("node", scaled.alias("embedding"))
        )
        return Embeddings(embeddings.users, materialize(nodes))


@dataclass(frozen=True, kw_only=True)
class HardNegativeTuning(GradientEstimator):
    """Fine-tunes pretrained embeddings with Adam on hard negatives (high-scoring unseen nodes), mined once up front.

    Every event whose ids have embeddings is a positive. To avoid skew from hot pairs, events are counted per pair
    before any shuffle, then expanded again and assigned to batches individually.
    """

    negatives: int = LIST_SIZE
    negative_weight: float = NEGATIVE_WEIGHT
    model_type = "hard-negatives"

    def objective(self):
        return objectives.LabelledLogistic()

    def fit(self, events, initial_embeddings=None, checkpoint_path=None):
        if initial_embeddings is None:
            raise ValueError("hard-negative tuning needs the vectors of an earlier run")
        initial_embeddings = initial_embeddings.require_width(self.width)
        pairs = initial_embeddings.covering(pair_counts(events))
        pairs = materialize(
            keep_top_nodes(pairs, self.top_nodes, "n_events")
            if self.top_nodes
            else pairs
        )
        initial_embeddings = initial_embeddings.restricted_to(pairs)
        initial_embeddings = Embeddings(
            *materialize_all(initial_embeddings.users, initial_embeddings.nodes)
        )
        result = self._descend(
            materialize(self.examples(pairs, initial_embeddings)),
            initial_embeddings,
            checkpoint_path,
        )
        pool = popular_nodes(pairs, count="n_events")
        return self._model(
            result.embeddings,
            {"loss": result.losses},
            seen=pairs.select(*PAIR_COLUMNS),
            pool=pool,
        )

    def examples(self, pairs: DataFrame, initial_embeddings: Embeddings) -> DataFrame:
        """Return each positive pair repeated ``n_events`` times, numbered by ``copy``, plus the mined negatives."""
        labelled = labelled_union(
            pairs,
            hard_negatives(pairs, initial_embeddings, self.negatives),
            self.negative_weight,
            "n_events",
        )
        is_positive = F.col("target") == 1
        n_copies = F.when(is_positive, F.col("weight")).otherwise(1).cast("long")
        expanded = expand_range(labelled, F.lit(1), n_copies, "copy")
        return expanded.withColumn(
            "weight", F.when(is_positive, 1.0).otherwise(F.col("weight"))
        )
