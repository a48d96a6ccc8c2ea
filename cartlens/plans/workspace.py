"""Where jobs write their tables and cut lineage.

Jobs write intermediate and result tables under the shared folder that the
cluster names in ``spark.checkpoint.dir`` (or the session's checkpoint
directory), never under a machine-local temporary folder. Each run takes its
own fresh sub-folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


#: The folder of the innermost ``passing_tables``.
_passing: ContextVar[str | None] = ContextVar("passing tables", default=None)


class NoCheckpointDirError(RuntimeError):
    """The session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise NoCheckpointDirError("set spark.checkpoint.dir to a shared folder before running this job")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint folder."""
    return f"{_passing.get() or checkpoint_root(spark) + '/cartlens'}/{job}/{uuid.uuid4().hex}"


def remove_tables(spark: SparkSession, folder: str) -> None:
    """Delete a folder of intermediate tables that this run has written and no longer reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the run folders taken inside when it ends; what was made from them must be written by then."""
    folder = f"{checkpoint_root(spark)}/cartlens/passing/{uuid.uuid4().hex}"
    before = _passing.set(folder)
    try:
        yield
    finally:
        _passing.reset(before)
        remove_tables(spark, folder)


def materialize(df: DataFrame, path: str, **options: int | str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and read it back, cutting its lineage.

    ``options`` go to the writer. A lost executor then recomputes from the written files, not from the
    inputs. An existing ``path`` is an error: nothing is ever replaced.
    """
    df.write.options(**options).mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """An eager, reliable checkpoint of ``df`` into the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
