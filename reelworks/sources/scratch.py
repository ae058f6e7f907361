"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from reelworks.sources.storage import StoragePath

_intermediate_paths: ContextVar[list[str] | None] = ContextVar(
    "intermediate_tables", default=None
)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="reelworks-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        scratch_dir = f"file:{_get_local_temp_dir().name}"
    return f"{scratch_dir.rstrip('/')}/reelworks-{label}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute ``rows`` once, write the result to the scratch directory and read it back.

    Besides avoiding recomputation and surviving executor loss, this determines the join strategy.
    The planner sees the actual size instead of an estimate, so it broadcasts the result exactly when
    it is under ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides of the join get a
    plain shuffle, which is the only plan shape that Spark's skew join optimisation supports.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    if (written_paths := _intermediate_paths.get()) is not None:
        written_paths.append(path)
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints each iteration's state, deleting its previous checkpoint once the new one is complete.

    At most two checkpoints are on disk, regardless of the iteration count. Only the latest is safe to read.
    """

    def __init__(self, store: Callable[[DataFrame], DataFrame] = materialise):
        self._store = store
        self._paths: list[str] = []

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``, which may depend on the previous checkpoint, and return the stored result."""
        written_paths: list[str] = []
        token = _intermediate_paths.set(written_paths)
        try:
            checkpoint_df = self._store(rows)
        finally:
            _intermediate_paths.reset(token)
            if (outer_scope_paths := _intermediate_paths.get()) is not None:
                outer_scope_paths.extend(written_paths)
        for path in self._paths:
            StoragePath(rows.sparkSession, path).remove()
        self._paths = written_paths
        return checkpoint_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that ``materialise`` wrote inside the block."""
    written_paths: list[str] = []
    token = _intermediate_paths.set(written_paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for path in written_paths:
            StoragePath(spark, path).remove()
