"""Scratch storage for intermediate results that must survive executor loss."""

import functools
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from supplymart.errors import JobError
from supplymart.sources.filesystem import RunFolder, literal

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="supplymart-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary directory only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise JobError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_process_temp_dir().name


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path under the scratch root."""
    return RunFolder(spark, get_scratch_root(spark), label).path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    Unlike a cache, the copy survives executor loss and truncates the lineage. Parquet also gives downstream steps
    accurate size statistics and column pruning. The copy is deleted when the innermost `scratch_scope` exits, or
    retained indefinitely if no scope is active.
    """
    return write_and_reload(rows, _create_scoped_folder(rows.sparkSession, label).path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all data materialized in this context on exit. Write or collect results before it exits."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def _create_scoped_folder(spark: SparkSession, label: str) -> RunFolder:
    folder = RunFolder(spark, get_scratch_root(spark), label)
    if scope := _SCOPE.get():
        scope.callback(folder.discard)
    return folder


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, storing at most two checkpoints at a time."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._latest: RunFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state, then delete the previous checkpoint."""
        previous_folder, self._latest = self._latest, _create_scoped_folder(
            rows.sparkSession, self._label
        )
        state_df = write_and_reload(rows, self._latest.path)
        if previous_folder:
            previous_folder.discard()
        return state_df


def write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The folder must not already exist."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal(folder))


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique folder path under the scratch root and delete the folder on exit."""
    folder = RunFolder(spark, get_scratch_root(spark), label)
    try:
        yield folder.path
    finally:
        folder.discard()


@contextmanager
def working_copy(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Yield a materialized copy of a DataFrame (see `materialize`) and delete it on exit."""
    with working_folder(rows.sparkSession, label) as folder:
        yield write_and_reload(rows, folder)
