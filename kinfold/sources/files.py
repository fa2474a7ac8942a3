"""File system operations that Spark's readers and writers do not provide.

All operations use the session's Hadoop file system, so paths may be local, on HDFS or in an
object store.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Identifies directories created by this process, which are the only ones it may delete.
RUN_ID = uuid.uuid4().hex


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def absolute(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. The file must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def _rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def _swap_path(folder: str, name: str) -> str:
    """Return a path in the hidden directory for pending and replaced versions of ``folder``."""
    parent, separator, basename = folder.rstrip("/").rpartition("/")
    return f"{parent}{separator}.{basename}.versions/{name}"


def recover_interrupted_replace(spark: SparkSession, folder: str) -> None:
    """Restore a directory if ``replacing`` was interrupted between its two renames."""
    if not exists(spark, folder) and exists(spark, _swap_path(folder, "outgoing")):
        _rename(spark, _swap_path(folder, "outgoing"), folder)


def _retire_outgoing(spark: SparkSession, folder: str) -> None:
    backup_path = _swap_path(folder, "outgoing")
    if exists(spark, f"{backup_path}/_run-{RUN_ID}"):
        remove_folder(spark, backup_path)
    elif exists(spark, backup_path):
        _rename(spark, backup_path, _swap_path(folder, f"replaced-{uuid.uuid4().hex}"))


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a temporary output path that replaces ``folder`` only if the write succeeds.

    If another run wrote the replaced directory, it is archived in the sibling ``.<name>.versions``.
    """
    recover_interrupted_replace(spark, folder)
    _retire_outgoing(spark, folder)
    temp_path = _swap_path(folder, f"draft-{uuid.uuid4().hex}")
    try:
        yield temp_path
        create_text(spark, f"{temp_path}/_run-{RUN_ID}", "")
        if exists(spark, folder):
            _rename(spark, folder, _swap_path(folder, "outgoing"))
        _rename(spark, temp_path, folder)
    finally:
        recover_interrupted_replace(spark, folder)
        remove_folder(spark, temp_path)
    _retire_outgoing(spark, folder)
