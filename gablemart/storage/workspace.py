"""Scratch space in the cluster's shared folder, which survives executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gablemart.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

log = logging.getLogger(__name__)

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single process may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gablemart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/gablemart-{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output folder: ``out_dir`` if given, otherwise a new scratch path."""
    folder = str(out_dir) if out_dir else new_scratch_path(spark, "output")
    log.info("writing to %s", folder)
    return folder


def materialize(
    df: DataFrame, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss and, unlike ``checkpoint()``, gives the planner
    accurate size statistics and allows column pruning. ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    df.write.options(**(options or {})).parquet(path)
    files.delete_on_exit(spark, path)
    _scoped_scratch_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables this thread creates in the block when it ends, not at application exit."""
    token = _scoped_scratch_paths.set(scratch_paths := [])
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            files.delete_scratch_folder(spark, path)
