"""Helpers for managing output directories on any Hadoop-compatible file system."""

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from cowatch.plans.workspace import scratch_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or ``None``."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_file(spark: SparkSession, path: str) -> str:
    """Return the text of a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_file_atomically(
    spark: SparkSession, path: str, text: str, staging_path: str
) -> None:
    """Create a small file atomically by writing it to ``staging_path`` and renaming it."""
    write_file(spark, staging_path, text.encode())
    require_absent(spark, path)
    _move(spark, staging_path, path)


def set_mtimes_in_name_order(spark: SparkSession, path: str) -> None:
    """Set increasing modification times so that a stream reads the files in name order."""
    names = list_names(spark, path)
    start_ms = time.time_ns() // 1_000_000 - len(names)
    for mtime_ms, name in enumerate(names, start=start_ms):
        fs, hadoop_path = _get_fs_and_path(spark, f"{path}/{name}")
        fs.setTimes(hadoop_path, mtime_ms, -1)


def sibling_path(path: str, suffix: str) -> str:
    """Return the path of a sibling directory, which readers of ``path`` won't pick up."""
    return f"{path.rstrip('/')}.{suffix}"


def replace_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> None:
    """Replace ``path`` with the output of ``write_fn``, which is passed a new directory path.

    An existing directory stays in place until the new one is complete, so a failed write loses
    no data. It is then backed up under ``<path>.previous``; nothing is deleted.
    """
    if not exists(spark, path):
        write_fn(path)
        return
    attempt_id = uuid.uuid4().hex[:12]
    staging_path = sibling_path(path, f"draft-{attempt_id}")
    write_fn(staging_path)
    _move(spark, path, f"{sibling_path(path, 'previous')}/{attempt_id}")
    _move(spark, staging_path, path)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path in the shared scratch directory and delete it on exit."""
    path = scratch_path(spark, "temporary")
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
