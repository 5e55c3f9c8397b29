"""Corpus table readers and column expressions shared by the operators. All of them run in the JVM."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweave.sources.tables import read_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"

# The fields of ``document_key``. Joining on them can reuse an aggregate's partitioning; joining on the struct cannot.
KEY_FIELDS = ["id", "digest"]

WHITESPACE = r"[\x20\x09-\x0D]"

_INPUT_PREFIX = "input_"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "documents", StructType.fromDDL(DOCUMENTS_SCHEMA)
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "benchmark", StructType.fromDDL(BENCHMARK_SCHEMA)
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels", StructType.fromDDL(LABELS_SCHEMA))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "embeddings", StructType.fromDDL(EMBEDDINGS_SCHEMA)
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def split_words(text: Column, separator: str = WHITESPACE) -> Column:
    """Split ``text`` on the regex character class ``separator`` and drop empty tokens."""
    return F.array_remove(F.split(text, f"{separator}+"), "")


def document_key() -> Column:
    """Return a non-null join key that rows share only if they have the same id and text.

    Keys sort by id with nulls last, then by a hash of the text.
    """
    return F.struct(
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"),
        F.xxhash64(text_or_empty()).alias("digest"),
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def prefix_input_columns(docs: DataFrame) -> list[Column]:
    """Return all columns prefixed with ``input_`` to avoid name collisions with intermediate columns."""
    return [_quoted_column(name).alias(_INPUT_PREFIX + name) for name in docs.columns]


def restore_input_columns(df: DataFrame, *added_cols: str) -> DataFrame:
    """Undo ``prefix_input_columns`` and also select ``added_cols``, which replace input columns of the same name."""
    input_names = [
        name.removeprefix(_INPUT_PREFIX)
        for name in df.columns
        if name.startswith(_INPUT_PREFIX)
    ]
    columns = {
        name.lower(): _quoted_column(_INPUT_PREFIX + name).alias(name)
        for name in input_names
    } | dict(zip(added_cols, added_cols))
    return df.select(*columns.values())


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row.

    Otherwise Spark inlines the expression into the lambdas that use it and re-evaluates it for every element.
    """
    return F.transform(F.array(value), body)[0]


def window_starts(array: Column, length: int | Column = 1) -> Column:
    """Return the zero-based start index of every sliding window of ``length`` elements in the array."""
    last_start = F.size(array) - length
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of the given type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _quoted_column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
