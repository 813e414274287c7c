"""Hadoop file system operations that Spark's readers and writers do not provide."""

import os
import uuid

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a class in the session's JVM by its fully qualified name."""
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


class SessionFolder:
    """A new temporary directory under ``parent``, deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/rows-{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately. This operation is idempotent."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file; see ``create_file``."""
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file without overwriting an existing one.

    With concurrent writers to the same path, exactly one succeeds on local and mounted disks,
    and on file systems with atomic, non-overwriting renames, such as HDFS. Object stores that
    implement rename as a copy offer no such guarantee and require a single writer at a time.

    Raises:
        FileExistsError: If the file already exists.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    staging_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(staging_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    try:
        if fs.getUri().getScheme() == "file":
            # A hard link fails if the target exists, whereas a POSIX rename would overwrite it.
            os.link(
                fs.pathToFile(staging_path).getPath(),
                fs.pathToFile(hadoop_path).getPath(),
            )
        elif not fs.rename(staging_path, hadoop_path):
            raise FileExistsError(path)
    finally:
        fs.delete(staging_path, False)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(f"{source} could not be moved to {target}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same outside this session."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def row_group_count(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a Parquet file, which limits its scan parallelism."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    input_file_class = java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    reader = java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file_class.fromPath(hadoop_path, fs.getConf())
    )
    try:
        return reader.getRowGroups().size()
    finally:
        reader.close()
