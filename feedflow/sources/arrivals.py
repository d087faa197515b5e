"""Notify a stream of hourly partitions with new files, without listing the landing folder.

Each write records its hours in a manifest under ``_arrivals/<period>``, based on write time. Only
the last two periods are listed, and older manifests are dropped from the offset, so the cost of a
trigger does not depend on how long the stream has run or how old the reported hours are.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from feedflow.session import prepare
from feedflow.sources.landing import RAW
from feedflow.storage import files, hours
from feedflow.storage.listing import list_files
from feedflow.storage.shared_files import names_in, open_file

_ARRIVALS_DIR = "_arrivals"
_PERIOD_SECONDS = 3600
_MANIFESTS_PER_TASK = 1000


def _period() -> int:
    return int(time.time() // _PERIOD_SECONDS)


def has_stream_consumer(spark: SparkSession, landing: str) -> bool:
    """Return whether a stream has ever consumed this folder, meaning writes need a manifest."""
    return files.exists(spark, f"{landing}/{_ARRIVALS_DIR}")


def notify_arrivals(
    spark: SparkSession, landing: str, hour_paths: Sequence[str]
) -> None:
    """Write a manifest of the hours that may have new raw files. Duplicates are harmless."""
    if hour_paths:
        folder = f"{landing}/{_ARRIVALS_DIR}/{_period()}"
        files.create_text(spark, folder, uuid.uuid4().hex, "\n".join(hour_paths))


def stream_arrivals(
    spark: SparkSession, landing: str, rescan: bool = False
) -> DataFrame:
    """Stream each reported ``hour_path``. With ``rescan``, first emit all hours with raw files."""
    # Create the folder first, so a concurrent write either sees it or appears in the listing.
    files.make_folder(spark, f"{landing}/{_ARRIVALS_DIR}")
    if rescan:
        raw_files = list_files(spark, f"{landing}/zone={RAW}")
        hour_paths = raw_files.select(
            hours.extract_hour_path(F.col("folder")).alias("hour_path")
        ).dropna()
        notify_arrivals(spark, landing, hours.collect_distinct_hours(hour_paths))
    prepare(spark).dataSource.register(_ArrivalsSource)
    reader = spark.readStream.format(_ArrivalsSource.name()).schema("hour_path string")
    return reader.option(
        "folder", files.uri(spark, f"{landing}/{_ARRIVALS_DIR}")
    ).load()


class _ArrivalsSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "feedflow_arrivals"

    def streamReader(self, schema: StructType) -> ArrivalsReader:
        return ArrivalsReader(self.options["folder"])


@dataclass
class ArrivalsReader(DataSourceStreamReader):
    """Reads manifests. An offset covers all periods before ``open`` and manifests ``seen`` since."""

    folder: str

    def initialOffset(self) -> dict:
        return {"open": _period() - 1, "seen": []}

    def latestOffset(self) -> dict:
        # Keep the previous period open to tolerate slow writers and lagging clocks.
        current_period = _period()
        return {
            "open": current_period - 1,
            "seen": self._manifests(current_period - 1, current_period + 1),
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        closed_period_manifests = self._manifests(start["open"], end["open"])
        names = sorted({*closed_period_manifests, *end["seen"]} - set(start["seen"]))
        chunk_starts = range(0, max(len(names), 1), _MANIFESTS_PER_TASK)
        return [
            InputPartition(names[i : i + _MANIFESTS_PER_TASK]) for i in chunk_starts
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple[str]]:
        for name in partition.value:
            with open_file(f"{self.folder}/{name}") as manifest:
                yield from zip(manifest.read().decode().split())

    def _manifests(self, first: int, end: int) -> list[str]:
        listings = (
            (period, names_in(f"{self.folder}/{period}"))
            for period in range(first, end)
        )
        return [f"{period}/{name}" for period, names in listings for name in names]
