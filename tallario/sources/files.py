"""Directory listing and small-file I/O for any Hadoop-compatible file system."""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Mapping
from contextlib import closing
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import SparkSession


class Entry(NamedTuple):
    """A file or folder in a directory listing."""

    path: str
    name: str
    is_folder: bool
    size: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, with its file system's scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, folder: str) -> list[Entry]:
    """List entries sorted by name, skipping those Spark treats as hidden. Empty if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = []
    for status in fs.listStatus(hadoop_path):
        path = status.getPath().toString()
        entries.append(
            Entry(path, path.rpartition("/")[2], status.isDirectory(), status.getLen())
        )
    return sorted(entry for entry in entries if not entry.name.startswith(("_", ".")))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write or overwrite a small file with an atomic rename, so readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(
        fs.makeQualified(temp_path), fs.makeQualified(hadoop_path), options
    )


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Use only on folders that the caller created in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def _read(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.getUri().getScheme() == "file":
        # Bypass Hadoop's local checksum verification, which would reject a manually edited file.
        fs = fs.getRawFileSystem()
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a UTF-8 JSON document, overwriting any existing file."""
    write_bytes(
        spark, path, json.dumps(content, ensure_ascii=False, indent=2).encode("utf-8")
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a UTF-8 JSON document."""
    return json.loads(_read(spark, path))


def write_arrays(spark: SparkSession, path: str, arrays: Mapping[str, Any]) -> None:
    """Write named scalars and arrays losslessly to a compressed NumPy archive."""
    archive = io.BytesIO()
    np.savez_compressed(archive, **arrays)
    write_bytes(spark, path, archive.getvalue())


def read_arrays(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the scalars and arrays saved by ``write_arrays``."""
    with np.load(io.BytesIO(_read(spark, path)), allow_pickle=False) as archive:
        return {
            name: array if array.ndim else array.item()
            for name, array in archive.items()
        }
