"""Streaming Parquet file source for the clickstream."""

import re

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators.events import flag_contacts
from clickweave.sources import files
from clickweave.sources.tables import (
    SCHEMAS,
    validate_schema,
    conform_to_schema,
    read_table,
    table_path,
)

# A large backlog is processed and committed in micro-batches of at most this size.
MAX_BATCH_BYTES = 100 * 2**30


def read_click_stream(
    spark: SparkSession, data_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the clickstream table in ``data_dir``, validating its schema and casting it to the declared one."""
    path = table_path(spark, data_dir, "clickstream")
    expected_schema = SCHEMAS["clickstream"]
    actual_schema = (
        spark.read.parquet(path).schema
        if files.list_names(spark, path)
        else expected_schema
    )
    validate_schema("clickstream", actual_schema, expected_schema)
    rate_limit = {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    if max_files_per_batch:
        rate_limit = {"maxFilesPerTrigger": max_files_per_batch}
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so convert a single file's path to a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return conform_to_schema(
        spark.readStream.schema(actual_schema).options(**rate_limit).parquet(path),
        expected_schema,
    )


def read_event_stream(
    spark: SparkSession, data_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the clicks that have a known event code, adding the ``is_contact`` flag."""
    clicks = read_click_stream(spark, data_dir, max_files_per_batch)
    return flag_contacts(clicks, read_table(spark, data_dir, "event_codes"))
