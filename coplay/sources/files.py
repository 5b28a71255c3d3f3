"""Small-file I/O and directory listings through the Hadoop FileSystem API (HDFS, S3, local)."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

from coplay.sources.schemas import InputError

# Maps a data file's leading magic bytes to its Spark format.
_FORMAT_BY_MAGIC = {b"ORC": "orc", b"PAR": "parquet"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not _is_hidden(name))


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the raw partition values from an existing folder's ``column=value`` subfolder names."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [
        name.removeprefix(f"{column}=")
        for name in names
        if name.startswith(f"{column}=")
    ]


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    return read_bytes(spark, path).decode()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, path, text.encode())


def publish(spark: SparkSession, draft_path: str, path: str) -> None:
    """Rename a fully written staging file to its final path. Never overwrites an existing file."""
    fs, source = _resolve_hadoop_path(spark, draft_path)
    _, target = _resolve_hadoop_path(spark, path)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{path} was written by another run")


def publish_bytes(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Create a small file atomically. Never overwrites an existing file."""
    draft_path = f"{folder}/.draft-{uuid4().hex}"
    write_bytes(spark, draft_path, content)
    publish(spark, draft_path, f"{folder}/{name}")


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small text file atomically. See :func:`publish_bytes`."""
    publish_bytes(spark, folder, name, text.encode())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, without a trailing slash."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def contains(spark: SparkSession, folder: str, path: str) -> bool:
    """Return whether ``path`` is ``folder`` itself or is nested under it."""
    return f"{qualify_path(spark, path)}/".startswith(f"{qualify_path(spark, folder)}/")


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a string that changes when files under the path are added, removed or resized."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    mtime = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{path}: {summary.getFileCount()} files, {summary.getLength()} bytes, at {mtime}"


def detect_format(spark: SparkSession, path: str) -> str | None:
    """Detect "orc" or "parquet" from the first data file at or under the path.

    Uses magic bytes because Hive writes files without an extension. Returns None if there are no
    data files.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    data_file = _first_data_file(fs, fs.getFileStatus(hadoop_path))
    if data_file is None:
        return None
    with closing(fs.open(data_file)) as stream:
        magic = bytes(stream.readNBytes(3))
    if magic not in _FORMAT_BY_MAGIC:
        raise InputError(f"{data_file} is neither ORC nor Parquet")
    return _FORMAT_BY_MAGIC[magic]


def _first_data_file(fs, status):
    """Return the path of the first non-hidden, non-empty file at or under ``status``, or None."""
    if status.isFile():
        return status.getPath() if status.getLen() else None
    for child in fs.listStatus(status.getPath()):
        if not _is_hidden(child.getPath().getName()):
            data_file = _first_data_file(fs, child)
            if data_file is not None:
                return data_file
    return None


class OwnFolder:
    """A new, uniquely named folder in ``parent``. The library only ever deletes these folders."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
