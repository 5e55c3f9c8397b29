from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clickweave.llm.documents import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA
from clickweave.sources.scratch import get_checkpoint_dir, store
from tests.llm.corpus import make_documents, make_edge_case_rows, make_text
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Create a data directory with one benchmark item and an empty documents table."""
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(1, make_text(25, 500))], BENCHMARK_SCHEMA).write.parquet(
        str(path / "benchmark.parquet")
    )
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(path / "documents.parquet")
    )
    return str(path)


def test_each_stage_handles_dirty_documents_and_preserves_clean_ones(spark, folder):
    clean_rows = [
        (n, make_text(2_000 if n == 0 else 80, n, language), language)
        for n, language in enumerate(["en", "de"] * 6)
    ]
    dirty_rows = [
        (20, "1234 5678 !!!", "en"),
        (21, clean_rows[1][1], "de"),
        (22, clean_rows[0][1] + " thing", "en"),
        (23, f"{make_text(50, 23)} {make_text(25, 500)}", "en"),
        # The email address is synthetic test data.
        (24, f"{make_text(50, 24)} someone@example.com", "en"),
    ]
    edge_case_rows = [
        (doc_id, text, None)
        for doc_id, text in make_edge_case_rows(5_000)
        if doc_id != 908
    ]
    rows = [
        (*row, "web" if row[2] else None, None)
        for row in clean_rows + dirty_rows + edge_case_rows
    ]
    docs, ids_by_stage = make_documents(spark, rows, DOCUMENTS_SCHEMA), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, store(stage(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )

    assert ids_by_stage[0] == [None, *range(12), 21, 22, 23, 24, 905, 905, 905, 907]
    assert ids_by_stage[1] == [None, *range(12), 23, 24, 905, 905, 907]
    assert ids_by_stage[2] == ids_by_stage[3] == [None, *range(12), 24, 905, 905, 907]
    (changed_row,) = (row for row in docs.collect() if row[:5] not in rows)
    assert (
        changed_row.doc_id == 24
        and "someone" not in changed_row.text
        and changed_row.n_chars == len(changed_row.text)
    )
    mixed_rows = corpus_pipeline.mix_sources(spark, docs, folder).collect()
    assert mixed_rows and {row[:5] for row in mixed_rows} <= {
        row[:5] for row in docs.collect()
    }


def test_run_leaves_no_pii_in_checkpoint_dir(spark, tmp_path):
    # The email address is synthetic test data.
    rows = [
        (n, f"{make_text(80, n)} someone@example.com", "en", "web", None)
        for n in range(8)
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([], BENCHMARK_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    new_files = set(checkpoint_dir.rglob("*.parquet")) - existing_files
    assert mixed_df.count() and len({path.parent for path in new_files}) == 2
    assert not any(
        "someone" in str(pq.read_table(path).to_pylist()) for path in new_files
    )


def test_empty_corpus_returns_empty_mix(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []
