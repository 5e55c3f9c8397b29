"""Run tracking: output paths and a record of each run's settings, metrics and timings."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.metrics import recall_at_k
from clickweave.sources import versions
from clickweave.sources.files import validate_folder_name, join_path
from clickweave.sources.scratch import new_scratch_path

_log = logging.getLogger(__name__)

_RUN_RECORD_FILE = "run.json"


class Run:
    """A named run that writes to ``output_dir``, by default a new directory in the cluster's shared scratch space.

    ::

        models/<type>-<run>      fitted models
        embeddings/<run>         exported embeddings
        snapshots/<run>          per-epoch checkpoints of a resumable run
        recommendations/<run>    evaluated or served recommendations
        runs/<run>               run record
    """

    def __init__(self, spark: SparkSession, name: str, output_dir: str | None = None):
        self.spark = spark
        self.name = validate_folder_name(name)
        self.output_dir = str(output_dir or new_scratch_path(spark))
        self.record: dict[str, Any] = {"run_name": name, "seconds": {}}

    def path(self, artifact_type: str) -> str:
        return join_path(self.output_dir, artifact_type, self.name)

    def model_path(self, model_type: str) -> str:
        return join_path(self.output_dir, "models", f"{model_type}-{self.name}")

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Time a stage of the job."""
        start_time = time.perf_counter()
        yield
        self.record["seconds"][name] = seconds = round(
            time.perf_counter() - start_time, 3
        )
        _log.info("run %s: %s took %.1f s", self.name, name, seconds)

    def finish(self, **metadata: Any) -> dict[str, Any]:
        """Add ``metadata`` to the run record, then publish and return the record."""
        self.record.update(metadata)
        versions.publish_json(
            self.spark, self.path("runs"), _RUN_RECORD_FILE, self.record
        )
        return self.record

    def stored_record(self) -> dict[str, Any]:
        return versions.read_json(self.spark, self.path("runs"), _RUN_RECORD_FILE)


@dataclass(frozen=True)
class Evaluation:
    """Saved recommendations, their macro recall (``None`` if the ground truth is empty) and the run record."""

    recommendations: DataFrame
    recall: float | None
    record: dict[str, Any]

    def report(self) -> DataFrame:
        """Return the recommendations with a constant ``recall`` column."""
        recommendations = self.recommendations.select("cookie", "rank", "node", "score")
        return recommendations.withColumn("recall", F.lit(self.recall).cast("double"))


def measure_recall(
    truth: DataFrame, recommendations: DataFrame, k: int
) -> float | None:
    """Return macro recall at ``k`` as a scalar, or ``None`` if the ground truth is empty."""
    return recall_at_k(truth, recommendations, [k]).first().recall
