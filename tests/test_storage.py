"""Tests for the storage location and lifecycle of intermediate results."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tallymill import storage
from tallymill.session import run_together
from tests.support import assert_rows


def mock_session_without_shared_storage(master):
    mock_config = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    return Mock(**mock_config, **{"sparkContext.master": master})


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(storage.CHECKPOINT_SETTING))
    retained_df = storage.materialize(spark.range(1))
    with storage.materialized(spark.range(2)) as temp_df:
        part_file = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert part_file.is_relative_to(checkpoint_dir)
        assert_rows(temp_df, [(0,), (1,)])
    assert not part_file.parent.exists()
    assert_rows(retained_df, [(0,)])


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = storage.materialize(source_df)
    part_file = Path(urlparse(materialized_df.inputFiles()[0]).path)
    storage.release_materialized(source_df, materialized_df.select("id"))
    assert part_file.exists()
    storage.release_materialized(materialized_df, materialized_df)
    assert not part_file.exists()
    assert source_df.count() == 2


def test_shared_storage_is_required_outside_local_mode():
    assert Path(
        storage.shared_folder(mock_session_without_shared_storage("local[2]"))
    ).is_dir()
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.shared_folder(mock_session_without_shared_storage("yarn"))


def test_cache_is_released_after_an_error(spark):
    df = spark.range(3)
    with pytest.raises(KeyError), storage.cached(df):
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_together(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_together(spark, spark.range(3).count, lambda: 1 / 0)
