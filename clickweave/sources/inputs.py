"""Access to the input tables in a data folder and the derived DataFrames that most jobs use."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators.embeddings import Embeddings
from clickweave.operators.events import (
    flag_contacts,
    drop_null_ids,
    min_event_time,
    with_week,
)
from clickweave.operators.split import HOLDOUT_DAYS, Split, time_split
from clickweave.session import run_concurrently
from clickweave.sources.tables import read_table


class Inputs:
    """Lazily reads and validates each table in ``data_dir`` on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, str(data_dir)
        self._tables: dict[str, DataFrame] = {}

    def read(self, *names: str) -> list[DataFrame]:
        """Read and validate the named tables. Jobs call this first to fail fast on invalid input."""
        unloaded_names = [name for name in names if name not in self._tables]
        readers = (
            lambda name=name: read_table(self.spark, self.data_dir, name)
            for name in unloaded_names
        )
        self._tables.update(zip(unloaded_names, run_concurrently(self.spark, *readers)))
        return [self._tables[name] for name in names]

    def table(self, name: str) -> DataFrame:
        return self.read(name)[0]

    @property
    def catalogue(self) -> DataFrame:
        return self.table("cat_features")

    @property
    def candidates(self) -> DataFrame:
        return self.table("candidate_lists")

    @property
    def requested_users(self) -> DataFrame:
        return self.table("test_users").distinct()

    @cached_property
    def flagged(self) -> DataFrame:
        """Events that have a known event code, with an ``is_contact`` flag. IDs may be null."""
        return flag_contacts(*self.read("clickstream", "event_codes"))

    @cached_property
    def events(self) -> DataFrame:
        """Flagged events with non-null user and node IDs."""
        return drop_null_ids(self.flagged)

    @cached_property
    def embeddings(self) -> Embeddings:
        """Valid embeddings saved to ``data_dir`` by a previous run."""
        return Embeddings(*self.read("user_vectors", "node_vectors")).usable()

    def with_week(self, events: DataFrame) -> DataFrame:
        """Add a week index relative to the start of the raw log, which includes rows with unknown event codes."""
        return with_week(events, self._log_start)

    def split(self, holdout_days: int = HOLDOUT_DAYS) -> Split:
        return time_split(self.flagged, holdout_days)

    @cached_property
    def _log_start(self):
        return min_event_time(self.table("clickstream"))
