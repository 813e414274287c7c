"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from changeflow.session import settings
from changeflow.sources import files

# A completed write's shuffle files cannot be reused, so delete them without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_folders: WeakKeyDictionary[DataFrame, files.SessionFolder] = WeakKeyDictionary()
_scope: ContextVar[list[files.SessionFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="changeflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for output with no explicit destination."""
    return f"{shared_root(spark)}/changeflow/{prefix}-{uuid.uuid4().hex}"


def create_session_folder(spark: SparkSession) -> files.SessionFolder:
    """Create a directory under the shared root that is deleted on application exit."""
    return files.SessionFolder(spark, f"{shared_root(spark)}/changeflow")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to shared storage and read it back.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, the files give
    the planner accurate size statistics and allow column pruning downstream. They are kept until
    ``release`` is called, the enclosing ``scratch_scope`` exits, or the application ends.
    """
    spark = df.sparkSession
    folder = create_session_folder(spark)
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    with settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.mode("append").parquet(folder.path)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``; ignore other DataFrames."""
    for df in dfs:
        if folder := _folders.pop(df, None):
            folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release all DataFrames materialized within the block on exit."""
    folders: list[files.SessionFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()
