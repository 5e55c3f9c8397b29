"""Mapping of sparse ids to contiguous indices."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.operators.ordering import with_row_number


@dataclass(frozen=True)
class IdIndex:
    """A one-to-one mapping between the values of column ``key`` and contiguous 0-based indices.

    The mapping is checkpointed, so recomputation after a failure cannot change it.
    """

    key: str
    table: DataFrame

    @classmethod
    def build(cls, df: DataFrame, key: str, order: Column | None = None) -> "IdIndex":
        """Index the distinct non-null ids, sorted by ``order`` and then by id."""
        ids = df.select(key).where(F.isnotnull(key)).distinct()
        return cls(
            key,
            with_row_number(
                ids, [key] if order is None else [order, key], f"{key}_idx"
            ),
        )

    @property
    def column(self) -> str:
        return f"{self.key}_idx"

    def size(self) -> int:
        return self.table.count()

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the index column, dropping rows with an unknown id."""
        return df.join(self.table, self.key)

    def decode(self, df: DataFrame) -> DataFrame:
        """Add the original id column, dropping rows with an unknown index."""
        return df.join(self.table, self.column)
