"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they support every URI that Spark can read.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _locate(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _extract_paths(spark: SparkSession, statuses) -> list[str]:
    # Fetch the whole listing from the JVM at once to avoid several Py4J calls per entry.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return joined.split("\n") if joined else []


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a literal path or glob pattern."""
    file_system, hadoop_path = _locate(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return [] if matches is None else _extract_paths(spark, matches)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file or non-empty folder, ignoring markers and hidden files."""
    return any(not name.startswith(("_", ".")) for name in list_names(spark, path))


def uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, formatted as in ``_metadata.file_path``."""
    file_system, hadoop_path = _locate(spark, path)
    _, qualified_path = _locate(
        spark, file_system.makeQualified(hadoop_path).toString()
    )
    return qualified_path.toUri().toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        path.rsplit("/", 1)[-1]
        for path in _extract_paths(spark, file_system.listStatus(hadoop_path))
    ]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    file_system, hadoop_path = _locate(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def modified_at(spark: SparkSession, path: str) -> datetime | None:
    """Return a file's modification time by the storage system's clock, or ``None`` if missing."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    millis = file_system.getFileStatus(hadoop_path).getModificationTime()
    return datetime.fromtimestamp(millis / 1000, timezone.utc)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def count_input_files(rows: DataFrame) -> int:
    """Count the input files of ``rows`` without fetching each name from the JVM."""
    return len(rows._jdf.inputFiles())


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    file_system.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.create(hadoop_path, False).close()


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small text file atomically by writing and renaming a temporary file."""
    file_system, temp_path = _locate(spark, f"{folder}/.{name}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, _locate(spark, f"{folder}/{name}")[1]):
        raise OSError(f"Could not create {name} in {folder}.")


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Convert driver-side rows to a local relation of known size that needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
