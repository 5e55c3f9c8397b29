"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but the last preserve
the input columns. Each stage's operator documents how it handles nulls, empty and long texts, duplicate rows and
extra columns. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import decontamination, mixing, pii, simhash
from clickweave.llm.documents import (
    read_benchmark,
    read_documents,
    restore_input_columns,
    prefix_input_columns,
)
from clickweave.llm.language import LanguageIdentifier
from clickweave.sources.files import TempFolderManager
from clickweave.sources.scratch import store, get_folder_manager, temporary_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents, and drop texts that are not mostly in a known language.

    Gibberish, null texts and texts without letters are dropped. A null ``lang`` only excludes a document from training.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with similar SimHash fingerprints, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item of the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, read_benchmark(spark, sf_dir))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. All rows are kept, and ``n_chars`` is recomputed for modified texts."""
    replaced = pii.replace_personal_data(
        docs.select("text", *prefix_input_columns(docs)), pii.get_surrogate_key(spark)
    )
    n_chars = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(
        F.col("input_n_chars")
    )
    return restore_input_columns(
        replaced.withColumn("n_chars", n_chars), "text", "n_chars"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents so each source's share of bytes is proportional to the square root of its size.

    A null source is treated as its own source. Rows with null, empty or long texts or null ids are included. Duplicate
    rows get the same random draws and tie in position. The columns ``copy``, ``n_copies``, ``rate`` and ``position``
    are added or replaced.
    """
    return mixing.mix_sources(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``documents`` in ``sf_dir``. Each stage reads the previous stage's Parquet output.

    A stage's temporary tables and intermediate input are deleted once its output is written, so only the PII stage's
    output remains in the shared directory. The mix is returned for the caller to write, since writing it here and
    reading it back would lose its row order.
    """
    docs = read_documents(spark, sf_dir)
    temp_managers = [TempFolderManager(spark) for _ in STAGES[:-1]]
    try:
        for (_, stage), input_manager, output_manager in zip(
            STAGES, temp_managers, [*temp_managers[1:], get_folder_manager(spark)]
        ):
            with temporary_tables(spark):
                docs = store(stage(spark, docs, sf_dir), output_manager)
            input_manager.remove_all()
    finally:
        for output_manager in temp_managers:
            output_manager.remove_all()
    return STAGES[-1][1](spark, docs, sf_dir)
