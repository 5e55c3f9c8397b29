"""Export and import of a run's user and node embeddings, as two Parquet tables keyed by id."""

from pyspark.sql import SparkSession

from clickweave.functions.columns import VECTOR_WIDTH
from clickweave.operators.embeddings import Embeddings
from clickweave.session import run_concurrently
from clickweave.sources import versions
from clickweave.sources.files import join_path
from clickweave.sources.tables import read_table


def export_embeddings(
    embeddings: Embeddings, path: str, width: int = VECTOR_WIDTH
) -> None:
    """Export the embeddings that have ``width`` finite values. Both tables are published atomically as one version."""
    spark = embeddings.users.sparkSession
    valid_embeddings = embeddings.usable(width)
    folder = versions.new_version_path(spark, path)
    run_concurrently(
        spark,
        lambda: valid_embeddings.users.select("cookie", "embedding").write.parquet(
            join_path(folder, "user_vectors")
        ),
        lambda: valid_embeddings.nodes.select("node", "embedding").write.parquet(
            join_path(folder, "node_vectors")
        ),
    )
    versions.mark_complete(spark, folder)


def import_embeddings(
    spark: SparkSession, path: str, width: int = VECTOR_WIDTH
) -> Embeddings:
    """Load the valid embeddings from an export, or from any folder with user_vectors and node_vectors tables.

    Invalid vectors are dropped. Raises an error if a table has no vector of length ``width``.
    """
    folder = versions.find_current_version(spark, path) or path
    vector_tables = run_concurrently(
        spark,
        lambda: read_table(spark, folder, "user_vectors"),
        lambda: read_table(spark, folder, "node_vectors"),
    )
    return Embeddings(*vector_tables).require_width(width)
