"""Validation, scoring and initialisation of user and node embeddings, stored as DataFrames keyed by id."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.arrays import from_matrix, to_matrix
from clickweave.functions.columns import (
    PAIR_COLUMNS,
    VECTOR_WIDTH,
    dot,
    is_valid_vector,
    norm,
    random_vector,
)
from clickweave.operators.reduction import tree_sum
from clickweave.operators.skew import repartition_across_cores
from clickweave.session import run_concurrently

# Approximate L2 norm of randomly initialised vectors.
_INIT_NORM = 0.1


@dataclass(frozen=True)
class Embeddings:
    """Embedding tables ``users`` (cookie, embedding) and ``nodes`` (node, embedding), with one row per id."""

    users: DataFrame
    nodes: DataFrame

    def map(self, func: Callable[[DataFrame, str], DataFrame]) -> "Embeddings":
        """Apply ``func(df, key_column)`` to the user and node tables."""
        return Embeddings(func(self.users, "cookie"), func(self.nodes, "node"))

    def usable(self, width: int = VECTOR_WIDTH) -> "Embeddings":
        """Filter to vectors with exactly ``width`` finite values. Vectors are never truncated or padded."""
        return self.map(lambda df, _: df.where(is_valid_vector("embedding", width)))

    def require_width(self, width: int) -> "Embeddings":
        """Validate the embedding width and return ``usable(width)``.

        Raises ``ValueError`` if a table has vectors but none of that width, meaning it is from another model.
        """

        def validate_width(df: DataFrame, side: str) -> None:
            widths = df.where("embedding IS NOT NULL").select(
                F.size("embedding").alias("width")
            )
            if widths.where(F.col("width") == width).isEmpty() and (
                actual := widths.agg(F.mode("width")).first()[0]
            ):
                raise ValueError(
                    f"the {side} vectors are {actual} wide, but {width} is expected"
                )

        run_concurrently(
            self.users.sparkSession,
            partial(validate_width, self.users, "user"),
            partial(validate_width, self.nodes, "node"),
        )
        return self.usable(width)

    def for_users(self, users: DataFrame) -> DataFrame:
        """Return the embeddings of the given users, ignoring duplicates in ``users``."""
        return self.users.join(users.select("cookie").distinct(), "cookie", "left_semi")

    def restricted_to(self, pairs: DataFrame) -> "Embeddings":
        """Filter the embeddings to the users and nodes present in ``pairs``."""
        return self.map(
            lambda df, key: df.join(pairs.select(key).distinct(), key, "left_semi")
        )

    def covering(self, pairs: DataFrame) -> DataFrame:
        """Filter ``pairs`` to rows whose user and node both have an embedding."""
        matched = pairs.join(self.nodes, "node", "left_semi").join(
            self.users, "cookie", "left_semi"
        )
        return matched.select(*pairs.columns)

    def attach(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Join the embeddings onto ``pairs`` as ``user_vector`` and ``node_vector``."""
        users = self.users.select("cookie", F.col("embedding").alias("user_vector"))
        nodes = self.nodes.select("node", F.col("embedding").alias("node_vector"))
        return pairs.join(users, "cookie", how).join(nodes, "node", how)

    def stacked(self) -> DataFrame:
        """Union the user and node tables, keyed by ``side`` ('cookie' or 'node') and ``id``."""
        tagged = self.map(
            lambda df, key: df.select(
                F.lit(key).alias("side"), F.col(key).alias("id"), "*"
            ).drop(key)
        )
        return tagged.users.unionByName(tagged.nodes)


def score_pairs(pairs: DataFrame, embeddings: Embeddings) -> DataFrame:
    """Add the dot product of the user and node vectors as ``score``, or null if either is missing."""
    with_vectors = embeddings.attach(pairs, "left")
    return with_vectors.select(
        *pairs.columns, dot("user_vector", "node_vector").alias("score")
    )


def normalize(vectors: DataFrame) -> DataFrame:
    """Add ``norm`` and scale ``embedding`` to unit length. Zero vectors stay zero."""
    divisor = F.when(F.col("norm") > 0, F.col("norm")).otherwise(1.0)
    other_columns = [column for column in vectors.columns if column != "embedding"]
    scaled = F.transform("embedding", lambda value: value / divisor).alias("embedding")
    return vectors.withColumn("norm", norm("embedding")).select(
        *other_columns, "norm", scaled
    )


def gram_matrix(vectors: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the Gram matrix (the sum of the vectors' outer products) and the vector count."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        matrix = to_matrix(batch["embedding"])
        return np.append(matrix.T @ matrix, len(matrix))

    total = tree_sum(vectors.select("embedding"), aggregate_batch, (width * width + 1,))
    return total[:-1].reshape(width, width), int(total[-1])


def init_random_embeddings(
    pairs: DataFrame, width: int = VECTOR_WIDTH, seed: int = 0
) -> Embeddings:
    """Initialise small-norm random embeddings for the users and nodes in ``pairs``."""
    return Embeddings(
        *(
            _distinct_ids(pairs, key).withColumn(
                "embedding", _init_vector(key, width, seed)
            )
            for key in PAIR_COLUMNS
        )
    )


def init_orthonormal_embeddings(
    pairs: DataFrame, width: int = VECTOR_WIDTH, seed: int = 0
) -> Embeddings:
    """Initialise random user and node embedding matrices for ``pairs``, each with orthonormal columns.

    A matrix with fewer than ``width`` rows has orthonormal rows instead.
    """
    initial = init_random_embeddings(pairs, width, seed)
    tasks = (
        partial(_orthonormalize, vectors, width)
        for vectors in (initial.users, initial.nodes)
    )
    return Embeddings(*run_concurrently(pairs.sparkSession, *tasks))


def warm_start(
    pairs: DataFrame, saved: Embeddings, width: int = VECTOR_WIDTH, seed: int = 0
) -> Embeddings:
    """Initialise embeddings for ``pairs`` from valid saved vectors, falling back to small-norm random ones.

    The ``source`` column is 'saved' or 'new' accordingly.
    """

    def init_table(vectors: DataFrame, key: str) -> DataFrame:
        source = F.when(F.isnull("embedding"), "new").otherwise("saved").alias("source")
        embedding = F.coalesce("embedding", _init_vector(key, width, seed)).alias(
            "embedding"
        )
        return (
            _distinct_ids(pairs, key)
            .join(vectors, key, "left")
            .select(key, source, embedding)
        )

    return saved.require_width(width).map(init_table)


def _distinct_ids(pairs: DataFrame, key: str) -> DataFrame:
    return repartition_across_cores(pairs.select(key).distinct(), key)


def _init_vector(key: str, width: int, seed: int) -> Column:
    return random_vector(seed, key, key, width, _INIT_NORM * math.sqrt(3 / width))


def _orthonormalize(vectors: DataFrame, width: int) -> DataFrame:
    """Multiply by the inverse square root of the Gram matrix, which avoids collecting the embedding matrix."""
    gram, n_vectors = gram_matrix(vectors, width)
    eigvals, eigvecs = np.linalg.eigh(gram)
    top_components = slice(width - min(n_vectors, width), None)
    whitening = (
        eigvecs[:, top_components]
        / np.sqrt(eigvals[top_components])
        @ eigvecs[:, top_components].T
    )

    @F.arrow_udf("array<float>")
    def whiten(embedding: pa.Array) -> pa.Array:
        return from_matrix(to_matrix(embedding) @ whitening)

    return vectors.withColumn("embedding", whiten("embedding"))
