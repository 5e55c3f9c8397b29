"""Path resolution, schema validation and null profiling for the input tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from clickweave.sources import files


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_VECTOR = ArrayType(FloatType())

SCHEMAS = {
    "clickstream": _build_schema(
        cookie=_ID, item=_ID, node=_ID, event=_ID, event_date=TimestampNTZType()
    ),
    "event_codes": _build_schema(event=_ID, is_contact=_INT),
    "cat_features": _build_schema(
        item=_ID, location=_ID, category=_ID, clean_params=_TEXT, node=_ID
    ),
    "text_features": _build_schema(item=_ID, title=_TEXT),
    "test_users": _build_schema(cookie=_ID),
    "user_vectors": _build_schema(cookie=_ID, embedding=_VECTOR),
    "node_vectors": _build_schema(node=_ID, embedding=_VECTOR),
    "candidate_lists": _build_schema(
        cookie=_ID, node=_ID, score=DoubleType(), slot=_INT, run_name=_TEXT
    ),
}

CORE_TABLES = (
    "clickstream",
    "event_codes",
    "cat_features",
    "text_features",
    "test_users",
)

# File names that a table may have besides NAME.parquet, NAME.pq and NAME.
_TABLE_FILE_ALIASES = {"event_codes": ("events.pq",)}

# A stored type is accepted, and cast, if it is in the same family as the declared one.
_TYPE_FAMILIES = (
    IntegralType,
    (FloatType, DoubleType),
    (TimestampType, TimestampNTZType),
)


class InputError(ValueError):
    """An input table is missing, or lacks a column of the declared type."""


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of the table's file or folder in ``data_dir``."""
    for file_name in (
        f"{name}.parquet",
        f"{name}.pq",
        name,
        *_TABLE_FILE_ALIASES.get(name, ()),
    ):
        path = files.join_path(data_dir, file_name)
        if files.exists(spark, path):
            return path
    raise InputError(f"table {name} is missing from {data_dir}")


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table, validate its schema and cast it to the declared one. Extra columns are dropped.

    Pass ``schema`` to override the declared types, for example to use string user ids.
    """
    schema = schema or SCHEMAS[name]
    raw_df = spark.read.parquet(table_path(spark, data_dir, name))
    validate_schema(name, raw_df.schema, schema)
    return conform_to_schema(raw_df, schema)


def conform_to_schema(frame: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    if frame.schema == schema:
        return frame
    return frame.select(
        *(F.col(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )


def validate_schema(name: str, actual: StructType, expected: StructType) -> None:
    """Raise an ``InputError`` naming the first column that is missing or has an incompatible type."""
    actual_types = {field.name.lower(): field.dataType for field in actual}
    for field in expected:
        if field.name not in actual_types:
            raise InputError(f"column {name}.{field.name} is missing")
        if not _is_compatible_type(actual_types[field.name], field.dataType):
            raise InputError(
                f"column {name}.{field.name} is {actual_types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and null counts for every column of every table, scanning each table once."""
    return reduce(
        DataFrame.unionByName,
        (_profile_table(name, table) for name, table in tables.items()),
    )


def _profile_table(name: str, table: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(column)).alias("n_null"),
        )
        for column in table.columns
    ]
    return table.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    same_family = any(
        isinstance(actual, family) and isinstance(expected, family)
        for family in _TYPE_FAMILIES
    )
    return same_family or actual == expected
