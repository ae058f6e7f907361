"""Tests for the cleanup of intermediate tables and checkpoints."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from reelworks.sources.scratch import IterationCheckpointer, materialise, scratch_scope
from tests.support import rows


def get_storage_folder(df: DataFrame) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_checkpointer_removes_only_its_own_previous_checkpoints(spark):
    state_df = initial_df = materialise(spark.range(3))
    with scratch_scope(spark):
        checkpointer = IterationCheckpointer()
        folders = [get_storage_folder(initial_df)]
        for _ in range(3):
            state_df = checkpointer.advance(state_df.selectExpr("2 * id AS id"))
            folders.append(get_storage_folder(state_df))
        assert rows(state_df) == [(0,), (8,), (16,)]
        assert [folder.exists() for folder in folders] == [True, False, False, True]
    assert [folder.exists() for folder in folders] == [True, False, False, False]


def test_failed_iteration_leaves_last_checkpoint_readable(spark):
    checkpointer = IterationCheckpointer()
    state_df = checkpointer.advance(spark.range(2))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        checkpointer.advance(state_df.selectExpr("1 / id AS id"))
    assert rows(checkpointer.advance(state_df)) == [(0,), (1,)]
