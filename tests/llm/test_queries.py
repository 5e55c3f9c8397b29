import math
import re
from collections import Counter
from zlib import crc32

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from clickweave.llm import queries
from clickweave.llm.documents import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    EMBEDDINGS_SCHEMA,
    LABELS_SCHEMA,
)
from tests.llm.corpus import lower, split
from tests.llm.test_simhash import plain_fingerprint, reachability_matrix
from tests.support import assert_same_rows

NATIVE_QUERIES = [
    queries.license_report,
    queries.pseudonymised_documents,
    queries.quality_report,
    queries.source_mix,
    queries.contamination_report,
]
OTHER_QUERIES = [
    queries.near_duplicate_report,
    queries.secret_report,
    queries.language_model_report,
    queries.language_report,
    queries.repeated_passage_report,
    queries.similarity_report,
    queries.filter_interaction_report,
    queries.whitening_report,
]
TABLES = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
    "labels": LABELS_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}


@pytest.fixture(scope="module")
def database(sample):
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{sample.path}/{name}.parquet'"
        )
    return connection


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("no-documents")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.license_report, queries.LICENSE_PHRASES_SQL),
        (queries.quality_report, queries.TEXT_SIGNALS_SQL),
        (queries.repeated_passage_report, queries.UNREPEATED_WORDS_SQL),
        (queries.similarity_report, queries.SIMILAR_GROUPS_SQL),
        (queries.filter_interaction_report, queries.FILTER_STEPS_SQL),
        (
            queries.whitening_report,
            f"SELECT vec_id, n, deviation FROM ({queries.DEVIATIONS_SQL}), range(8)",
        ),
    ],
    ids=["licences", "quality", "passages", "similarity", "filters", "whitening"],
)
def test_reports_match_reference_sql(spark, sample, database, query, statement):
    expected = database.sql(statement).to_arrow_table()
    assert_same_rows(
        query(spark, sample.path).select(*expected.column_names).toArrow(), expected
    )


@pytest.fixture(scope="module")
def texts(database) -> dict[int, str]:
    return dict(
        database.sql("SELECT doc_id, text FROM documents ORDER BY 1").fetchall()
    )


def test_near_duplicate_report_matches_reference_hex_fingerprints_and_groups(
    spark, sample, texts
):
    fingerprints = list(map(plain_fingerprint, texts.values()))
    doc_ids = list(texts)
    group_ids = [
        doc_ids[reachable.argmax()]
        for reachable in reachability_matrix(fingerprints, 4)
    ]
    expected = [
        (doc_id, f"{value % 2**64:016x}", group_id)
        for doc_id, value, group_id in zip(doc_ids, fingerprints, group_ids)
    ]
    assert (
        sorted(queries.near_duplicate_report(spark, sample.path).collect()) == expected
    )


def test_unigram_baseline_trains_on_six_of_seven_folds(spark, sample, texts):
    tokens = {doc_id: [*split(lower(text)), None] for doc_id, text in texts.items()}
    held_out_ids = {doc_id for doc_id in texts if crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        token for doc_id in texts.keys() - held_out_ids for token in tokens[doc_id]
    )
    rows = sorted(queries.language_model_report(spark, sample.path).collect())
    total = counts.total()
    assert [row.doc_id for row in rows] == list(texts)
    for row in rows:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / (total + len(counts) + 1)) for c in token_counts)
        )


def test_secret_report_matches_token_spans_exactly(spark, sample, texts):
    report = queries.secret_report(spark, sample.path).collect()
    token_pattern = re.compile(r'(?i)(?<=token = ")[0-9a-f]{40}')
    assert {row.doc_id: [secret[:2] for secret in row.secrets] for row in report} == {
        doc_id: [match.span() for match in token_pattern.finditer(text)]
        for doc_id, text in texts.items()
    }


def test_language_predictions_are_accurate_on_held_out_documents(
    spark, sample, database
):
    labels = dict(database.sql("SELECT doc_id, lang FROM documents").fetchall())
    held_out_rows = (
        queries.language_report(spark, sample.path).where("held_out").collect()
    )
    assert {row.doc_id for row in held_out_rows} == {
        doc_id for doc_id in labels if crc32(b"%d" % doc_id) % 5 == 0
    }
    assert sum(
        row.lang_pred == labels[row.doc_id] for row in held_out_rows
    ) > 0.98 * len(held_out_rows)


def test_quality_filter_agrees_with_labels(spark, sample, database):
    kept_by_id = dict(
        queries.quality_report(spark, sample.path).select("doc_id", "kept").collect()
    )
    labels = database.sql("SELECT doc_id, quality = 1 FROM labels").fetchall()
    assert sum(
        kept_by_id[doc_id] == is_good for doc_id, is_good in labels
    ) > 0.93 * len(labels)


def test_flags_documents_containing_benchmark_items(spark, sample, database):
    def build_normalize_expr(column: str) -> str:
        return rf"trim(regexp_replace(lower({column}), '[^\pL\pN]+', ' ', 'g'))"

    contamination_sql = f"""
        WITH d AS MATERIALIZED (SELECT doc_id, {build_normalize_expr("text")} AS text FROM documents),
             b AS MATERIALIZED (SELECT {build_normalize_expr("text")} AS item FROM benchmark)
        SELECT DISTINCT doc_id FROM d JOIN b ON contains(text, item)"""
    expected = set(database.sql(contamination_sql).fetchall())
    flagged = set(
        queries.contamination_report(spark, sample.path)
        .where("contaminated")
        .select("doc_id")
        .collect()
    )
    assert expected <= flagged and len(flagged) <= 1.1 * len(expected)


@pytest.mark.parametrize(
    "query", NATIVE_QUERIES + OTHER_QUERIES, ids=lambda query: query.__name__
)
def test_empty_input_returns_empty_report_and_native_plans_avoid_python(
    spark, empty_folder, monkeypatch, query
):
    written_dfs = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_dfs.append(writer._df)
        or original_write(writer, path),
    )
    report_df = query(spark, empty_folder)
    assert report_df.collect() == []
    plans = "".join(
        df._jdf.queryExecution().sparkPlan().toString()
        for df in [*written_dfs, report_df]
    )
    assert bool(re.search("Python|Pandas|Arrow|RDD", plans)) == (
        query not in NATIVE_QUERIES
    )
