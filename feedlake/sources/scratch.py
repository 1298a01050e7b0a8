"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedlake.session import is_single_process
from feedlake.sources import files
from feedlake.sources.tables import save_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``. Only a single-process session may fall back to a local temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_process(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="feedlake-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch directory, which is deleted when the application exits."""
    run_dir = f"{get_checkpoint_dir(spark)}/feedlake-{spark.sparkContext.applicationId}-{files.run_id()}"
    files.make_folder(spark, run_dir)
    files.remove_owned_path(spark, run_dir, at_exit=True)
    path = f"{run_dir}/{prefix}-{uuid.uuid4().hex[:12]}"
    if (scoped_paths := _scope.get()) is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch paths on exit, so that they don't accumulate in a long-running stream."""
    paths: list[str] = []
    token = _scope.set(paths)
    try:
        yield
    finally:
        _scope.reset(token)
        for path in paths:
            files.remove_owned_path(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Unlike a checkpoint, the Parquet copy supports column pruning and has accurate size statistics for join planning.
    """
    return save_table(rows, scratch_path(rows.sparkSession, "stage"))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame, collecting its row count (as ``rows``) and the given ``metrics`` in the same pass."""
    observation = Observation()
    aggregates = [
        F.count(F.lit(1)).alias("rows"),
        *(value.alias(name) for name, value in metrics.items()),
    ]
    return materialize(rows.observe(observation, *aggregates)), observation.get
