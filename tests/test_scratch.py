from pathlib import Path

import pytest

from clickweave.session import run_concurrently, rebind_to_session, clone_session
from clickweave.sources.scratch import (
    get_checkpoint_dir,
    store,
    get_folder_manager,
    temporary_tables,
)
from tests.support import collect_sorted_rows


def test_temporary_tables_cleans_up_only_its_own_tables_on_error(spark):
    existing_df = store(spark.range(1))
    outer_manager = get_folder_manager(spark)
    paths_before = set(Path(get_checkpoint_dir(spark)).glob("clickweave-*"))
    with pytest.raises(ZeroDivisionError), temporary_tables(spark):
        first_df, second_df = run_concurrently(
            spark, lambda: store(spark.range(2)), lambda: store(spark.range(3))
        )
        result_df = store(first_df.union(second_df), outer_manager)
        raise ZeroDivisionError
    assert (
        len(set(Path(get_checkpoint_dir(spark)).glob("clickweave-*")) ^ paths_before)
        == 1
    )
    assert (existing_df.count(), result_df.count()) == (1, 5)


def test_cloned_session_inherits_config_and_isolates_overrides(spark, configure):
    configure({"spark.sql.shuffle.partitions": "7"})
    df = spark.range(20).selectExpr("id % 3 AS `dotted.name`").distinct()
    rebound_df = rebind_to_session(
        df, clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    )
    assert rebound_df.columns == df.columns and collect_sorted_rows(
        rebound_df.toDF("value")
    ) == [(0,), (1,), (2,)]
    assert (rebound_df.rdd.getNumPartitions(), df.rdd.getNumPartitions()) == (7, 1)
