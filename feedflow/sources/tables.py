"""Read input tables from a data folder. Each is a file or folder named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedflow.schemas import TABLES
from feedflow.session import prepare

# Approximate input size per micro-batch when a stream is processing a backlog.
BYTES_PER_BATCH = 64 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet from ``path`` using the declared schema of table ``name``."""
    return prepare(spark).read.schema(TABLES[name]).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream existing and newly added files, using the same schema as :func:`read_parquet`."""
    # Use a glob because the file stream source rejects a literal path to a single file.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    source_glob = f"{parent}{separator}{{{basename}}}"
    reader = prepare(spark).readStream.schema(TABLES[name])
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(source_glob)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data folder."""
    return read_parquet(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data folder as a stream."""
    return stream_parquet(spark, table_path(data_dir, name), name)
