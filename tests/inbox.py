"""File-based streaming sources that tests populate one Parquet file at a time."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedflow.sources.tables import stream_table
from tests.build import make_arrow_table


class StreamInputs:
    def __init__(self, spark: SparkSession, root: Path):
        self.spark, self.root = spark, root / "inbox"

    def add(self, table_name: str, rows) -> None:
        table_dir = self.root / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = (
            rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
        )
        pq.write_table(table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")

    def stream(self, table_name: str) -> DataFrame:
        return stream_table(self.spark, str(self.root), table_name)
