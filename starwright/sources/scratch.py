"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates lineage, survives executor loss and, unlike caching, gives the optimizer
accurate size statistics. Only the uniquely named directories created here are ever deleted.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starwright.sources.files import hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_current_scratch: ContextVar["Scratch | None"] = ContextVar(
    "scratch_scope", default=None
)


class Scratch:
    """A unique temporary directory, deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = f"{_get_checkpoint_dir(spark)}/starwright-{uuid.uuid4().hex}"
        self._file_system, self._path = hadoop_path(spark, self._folder)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

    def new_location(self) -> str:
        """Return a unique path inside the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, so it is computed only once."""
        location = self.new_location()
        df.write.parquet(location)
        return df.sparkSession.read.schema(df.schema).parquet(location)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path that is deleted when the application exits."""
    return Scratch(spark).new_location()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it until the enclosing ``scratch_scope`` (or, if none, the application) exits."""
    return (_current_scratch.get() or Scratch(df.sparkSession)).materialize(df)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Scratch]:
    """Delete data materialized in this scope on exit. Use only for jobs or batches that return no lazy result."""
    with Scratch(spark) as scratch:
        token = _current_scratch.set(scratch)
        try:
            yield scratch
        finally:
            _current_scratch.reset(token)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the system temp directory in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", context.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()
