"""Utilities for paths and small marker files on any file system supported by Spark."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Matches data files, checksums, incremental table steps, marker files and auxiliary folders.
_OUTPUT_ENTRY_PATTERN = re.compile(r"part-.*|\..*\.crc|step=\d+|_.*")


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists. Storage errors are raised, never treated as a missing path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def subfolders_holding(spark: SparkSession, folder: str, file_name: str) -> list[str]:
    """Return the names of the direct subfolders of ``folder`` that contain ``file_name``."""
    file_system, pattern = _get_filesystem_and_path(
        spark, join(escape_glob(folder), "*", file_name)
    )
    return [
        status.getPath().getParent().getName()
        for status in file_system.globStatus(pattern) or []
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str, default: Any) -> Any:
    """Read a small JSON file, returning ``default`` if it is missing or was only partially written."""
    try:
        return json.loads(read_text(spark, path)) if exists(spark, path) else default
    except json.JSONDecodeError:
        return default


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    write_text(spark, f"{path}.pending", text)
    if not file_system.rename(hadoop_path.suffix(".pending"), hadoop_path):
        raise OSError(f"could not create {path}")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than previous output.

    Spark's overwrite mode deletes all existing content, so this guards against a mistyped path.
    """
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if file_system.exists(hadoop_path):
        for entry in file_system.listStatus(hadoop_path):
            if not _OUTPUT_ENTRY_PATTERN.fullmatch(name := entry.getPath().getName()):
                raise FileExistsError(
                    f"will not replace {path}: {name!r} is no part of an earlier output"
                )


class TemporaryFolder:
    """A new, randomly named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = join(parent, f"ebbwatch-{uuid.uuid4().hex}")
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        if not self._file_system.mkdirs(self._location):
            raise OSError(f"could not create {self.path}")
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
