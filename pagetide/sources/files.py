"""Small-file and directory helpers for any Hadoop file system. They only ever delete their own staging files."""

from __future__ import annotations

import os
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Config key that users set to declare that no two jobs write to the same table concurrently.
SINGLE_WRITER = "spark.pagetide.singleWriter"

# File systems whose rename is atomic and fails if the destination exists.
_EXCLUSIVE_RENAME_SCHEMES = ("hdfs", "webhdfs", "swebhdfs", "ofs", "abfs", "abfss")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries in ``folder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_parquet_files(spark: SparkSession, folder: str) -> int:
    """Count the Parquet files in ``folder``, non-recursively."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return len(
        fs.listStatus(
            hadoop_path,
            getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")("*.parquet"),
        )
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. With concurrent writers, all but one get ``FileExistsError``.

    File systems that cannot guarantee this are rejected unless the session sets ``SINGLE_WRITER``.
    """
    fs, staging_path = _resolve_hadoop_path(spark, new_staging_path(path))
    stream = fs.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    try:
        uri = fs.resolvePath(staging_path).toUri()
        _commit_exclusively(
            spark, uri.getScheme(), uri.getPath(), staging_path.toString(), path
        )
    finally:
        fs.delete(staging_path, False)
    if read_text(spark, path) != text:
        raise FileExistsError(path)


def new_staging_path(path: str) -> str:
    """Return a unique sibling of ``path`` whose leading underscore hides it from Spark readers."""
    return f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"


def commit_staged_path(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or directory to ``path``. Raises ``FileExistsError`` if ``path`` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, draft)[1], hadoop_path
    ):
        raise (
            FileExistsError(path)
            if fs.exists(hadoop_path)
            else OSError(f"Could not rename {draft}.")
        )


def _commit_exclusively(
    spark: SparkSession, scheme: str, local_draft: str, draft: str, path: str
) -> None:
    if scheme == "file":
        # Use a hard link because a POSIX rename would overwrite an existing destination.
        os.link(
            local_draft,
            os.path.join(os.path.dirname(local_draft), path.rpartition("/")[2]),
        )
    elif (
        scheme in _EXCLUSIVE_RENAME_SCHEMES
        or spark.conf.get(SINGLE_WRITER, "false") == "true"
    ):
        commit_staged_path(spark, draft, path)
    else:
        raise OSError(
            f"On {scheme}, rival writers could lose commits. Run one per table and set {SINGLE_WRITER}=true."
        )


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
