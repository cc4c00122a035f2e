"""Helpers for storing intermediate results in a shared checkpoint directory that survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from threadmill.session import is_local
from threadmill.sources.filesystem import staging_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="threadmill-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, prefixed with ``purpose``."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint of ``rows`` and return the checkpointed DataFrame."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, enabling column pruning and row group skipping.

    Unlike a checkpoint, the Parquet copy has accurate size statistics. Iterative jobs must materialize on every
    iteration, or the optimizer's size estimates compound across joins until planning takes longer than execution.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the block. Partitions lost with an executor are reloaded from a Parquet copy."""
    cached_df = materialize(rows, purpose).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


@contextmanager
def staged(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize a micro-batch once as a temporary Parquet copy, read it with ``spark``, and delete it on exit.

    Unlike the micro-batch itself, the copy has size statistics and belongs to a session with adaptive query execution.
    """
    with staging_folder(spark, get_checkpoint_dir(spark)) as staging_dir:
        rows.write.mode("append").parquet(staging_dir)
        yield spark.read.schema(rows.schema).parquet(staging_dir)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
