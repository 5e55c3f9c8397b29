from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from clickweave.plans.runs import Run
from clickweave.sources import scratch, versions
from clickweave.sources.files import TempFolderManager
from clickweave.sources.outputs import write_output, write_outputs
from clickweave.sources.tables import SCHEMAS, InputError, read_table
from tests.support import collect_sorted_rows


def test_extra_columns_and_narrower_types_are_accepted(spark, tmp_path):
    table = pa.table(
        {
            "note": ["x"],
            "is_contact": pa.array([1], pa.int8()),
            "event": pa.array([7], pa.int32()),
        }
    )
    pq.write_table(table, tmp_path / "events.pq")
    codes = read_table(spark, tmp_path, "event_codes")
    assert codes.schema == SCHEMAS["event_codes"]
    assert collect_sorted_rows(codes) == [(7, 1)]


@pytest.mark.parametrize(
    "columns, message",
    [
        (None, "table event_codes is missing"),
        ({"event": [1]}, "event_codes.is_contact is missing"),
        (
            {"event": ["view"], "is_contact": [0]},
            "event_codes.event is string, expected bigint",
        ),
    ],
)
def test_input_error_identifies_invalid_table_or_column(
    spark, tmp_path, columns, message
):
    if columns:
        pq.write_table(pa.table(columns), tmp_path / "event_codes.parquet")
    with pytest.raises(InputError, match=message):
        read_table(spark, tmp_path, "event_codes")


def test_rerun_replaces_parquet_output_without_deleting_files(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("keep")
    write_output(spark.range(3), tmp_path)
    assert collect_sorted_rows(write_output(spark.range(5, 7), tmp_path)) == [
        (5,),
        (6,),
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [(5,), (6,)]
    assert sorted(pq.read_table(tmp_path)["id"].to_pylist()) == [5, 6]
    assert (tmp_path / "_notes.txt").read_text() == "keep" and pq.read_table(
        tmp_path / "_replaced"
    ).num_rows == 3


def test_failed_job_leaves_all_outputs_unchanged(spark, tmp_path):
    first_path = str(tmp_path / "first")
    second_path = str(tmp_path / "second")
    write_outputs({first_path: spark.range(1), second_path: spark.range(2)})
    paths_before = sorted(tmp_path.glob("*/*"))
    with pytest.raises(PySparkException):
        write_outputs(
            {
                first_path: spark.range(9),
                second_path: spark.range(1, numPartitions=1).selectExpr(
                    "id div 0 AS id"
                ),
            }
        )
    assert (
        sorted(tmp_path.glob("*/*")) == paths_before
        and pq.read_table(first_path).num_rows == 1
    )


def test_write_and_remove_reject_unmanaged_directory(spark, tmp_path):
    pq.write_table(pa.table({"id": [1]}), tmp_path / "theirs.parquet")
    with pytest.raises(FileExistsError):
        write_output(spark.range(1), tmp_path)
    with pytest.raises(KeyError):
        TempFolderManager(spark).remove(str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["theirs.parquet"]


def test_republishing_replaces_output(spark, tmp_path):
    path = tmp_path / "new" / "folder"
    versions.VersionPublisher(spark, path).publish(spark.range(3))
    versions.VersionPublisher(spark, path).publish(spark.range(5, 7))
    assert collect_sorted_rows(versions.read_published(spark, path)) == [(5,), (6,)]


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    versions.VersionPublisher(spark, tmp_path).publish(spark.range(2))
    failing_df = spark.range(4).selectExpr("if(id = 3, raise_error('lost'), id) AS id")
    with pytest.raises(PySparkException):
        versions.VersionPublisher(spark, tmp_path).publish(failing_df)
    assert collect_sorted_rows(versions.read_published(spark, tmp_path)) == [(0,), (1,)]


def test_read_published_ignores_uncommitted_version(spark, tmp_path):
    spark.range(2).write.parquet(versions.new_version_path(spark, tmp_path))
    with pytest.raises(FileNotFoundError):
        versions.read_published(spark, tmp_path)


def test_publishing_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    versions.VersionPublisher(spark, tmp_path).publish(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("name", ["", "../other", "a/b", "_hidden", "a*"])
def test_run_rejects_path_unsafe_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        Run(spark, name, tmp_path)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    paths_before = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = scratch.materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - paths_before
    assert materialized_df.count() == 3
    assert Path(scratch.new_scratch_path(spark)).parent == checkpoint_dir


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(cluster_session)
