"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file rather than a directory or glob."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_completed_dirs(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the subdirectories that contain a `_SUCCESS` marker."""
    fs, marker_glob = _resolve_path(spark, f"{path}/*/_SUCCESS")
    markers = fs.globStatus(marker_glob) or ()
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def get_dir_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def contains_only_table_files(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is absent or is a directory containing only Spark output files."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return True
    _, table_file_glob = _resolve_path(spark, f"{path}/{{part-,_,.}}*")
    return len(fs.globStatus(table_file_glob) or ()) == len(fs.listStatus(hadoop_path))


def find_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of a file Spark would read at a path or glob, or None if there is none."""
    fs, hadoop_path = _resolve_path(spark, path)

    def iter_visible_files(statuses) -> Iterator[str]:
        for status in statuses:
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from iter_visible_files(fs.listStatus(status.getPath()))
            else:
                yield name

    matches = fs.globStatus(hadoop_path)
    if not matches:
        raise FileNotFoundError(f"No such input: {path}")
    entries = (status for match in matches for status in fs.listStatus(match.getPath()))
    return next(iter_visible_files(entries), None)


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. It must not already exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
