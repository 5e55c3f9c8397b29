"""Base classes for candidate generators: ``fit`` returns a model that can recommend and be saved."""

import json
from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass, field, fields, replace
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweave.operators.lists import LIST_SIZE
from clickweave.session import run_concurrently
from clickweave.sources import files, versions

_MANIFEST_FILE = "model.json"


@dataclass(frozen=True, kw_only=True)
class Recommender(ABC):
    """A fitted model. DataFrame fields are stored as Parquet and all other fields as JSON.

    ``settings`` holds the estimator's hyperparameters, ``history`` maps each metric to its per-epoch values, and
    ``sizes`` holds size statistics for the training data.
    """

    model_type: str
    settings: dict[str, Any] = field(default_factory=dict)
    history: dict[str, list[float | None]] = field(default_factory=dict)
    sizes: dict[str, float] = field(default_factory=dict)

    def recommend(self, users: DataFrame, n: int = LIST_SIZE) -> DataFrame:
        """Return up to ``n`` rows of ``(cookie, rank, node, score)`` for each distinct ``cookie`` in ``users``."""
        distinct_users = users.select("cookie").where("cookie IS NOT NULL").distinct()
        return self._recommend(distinct_users, n).select(
            "cookie", "rank", "node", "score"
        )

    @abstractmethod
    def _recommend(self, users: DataFrame, n: int) -> DataFrame: ...

    def history_table(self, spark: SparkSession) -> DataFrame:
        """Return the training history with one row per ``epoch`` (1-based) and one column per metric."""
        metric_columns = (
            F.lit(values).cast("array<double>").alias(name)
            for name, values in self.history.items()
        )
        epochs = spark.range(1, numPartitions=1).select(
            F.posexplode(F.arrays_zip(*metric_columns))
        )
        return epochs.selectExpr("pos + 1 AS epoch", "col.*")

    def save(self, path: str) -> Self:
        """Save the model as a new version under ``path`` and return a copy backed by the saved tables."""
        field_values = {
            model_field.name: getattr(self, model_field.name)
            for model_field in fields(self)
        }
        tables = {
            name: value
            for name, value in field_values.items()
            if isinstance(value, DataFrame)
        }
        spark = next(iter(tables.values())).sparkSession
        version_path = versions.new_version_path(spark, path)
        write_tasks = (
            partial(versions.write_table, table, files.join_path(version_path, name))
            for name, table in tables.items()
        )
        saved_tables = dict(zip(tables, run_concurrently(spark, *write_tasks)))
        manifest = {
            "values": {
                name: value
                for name, value in field_values.items()
                if name not in tables
            },
            "tables": {
                name: table.schema.jsonValue() for name, table in saved_tables.items()
            },
        }
        files.write_text(
            spark,
            files.join_path(version_path, _MANIFEST_FILE),
            json.dumps(manifest, indent=2),
        )
        versions.mark_complete(spark, version_path)
        return replace(self, **saved_tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str, model_type: str) -> Self:
        version_path = versions.require_version(spark, path)
        manifest = json.loads(
            files.read_text(spark, files.join_path(version_path, _MANIFEST_FILE))
        )
        if manifest["values"]["model_type"] != model_type:
            raise ValueError(
                f"{path} holds a {manifest['values']['model_type']!r} model, not {model_type!r}"
            )
        tables = {
            name: spark.read.schema(StructType.fromJson(schema)).parquet(
                files.join_path(version_path, name)
            )
            for name, schema in manifest["tables"].items()
        }
        return cls(**manifest["values"], **tables)


@dataclass(frozen=True, kw_only=True)
class Estimator(ABC):
    """Holds a model's hyperparameters. Each subclass defines the ``model_type`` its models are saved under."""

    @property
    @abstractmethod
    def model_type(self) -> str: ...

    @abstractmethod
    def fit(self, events: DataFrame) -> Recommender:
        """Fit a model on flagged events, ignoring those with a null user or node."""

    def _identity(self) -> dict[str, Any]:
        return {"model_type": self.model_type, "settings": asdict(self)}
