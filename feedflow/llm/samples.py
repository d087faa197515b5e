"""Deterministic, size-bounded sampling of distinct texts for training small classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.llm.text import utf8


@dataclass(frozen=True)
class SampleBound:
    """Limits on a sample's text count and size. Texts over ``total_bytes // 8`` are excluded."""

    total_bytes: int
    texts: int = 50_000

    def choose(self, metadata: DataFrame) -> DataFrame:
        """Sample ``metadata`` (one row per distinct text) by lowest hash, up to the limits."""
        eligible = metadata.where(F.col("bytes").between(1, self.total_bytes // 8))
        sample = eligible.orderBy("text_hash").limit(self.texts)
        running_bytes = F.sum("bytes").over(
            Window.partitionBy(F.lit(0)).orderBy("text_hash")
        )
        return sample.withColumn("so_far", running_bytes).where(
            F.col("so_far") <= self.total_bytes
        )


def text_metadata_columns(text: Column) -> list[Column]:
    """Return the ``text_hash`` and ``bytes`` columns, used to sample without shuffling the text."""
    return [F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias("bytes")]


def fetch_texts(docs: DataFrame, text: Column, sample: DataFrame) -> pa.Table:
    """Collect the rows selected by :meth:`SampleBound.choose`, each with its ``text`` as bytes."""
    texts = docs.select(F.xxhash64(text).alias("text_hash"), utf8(text).alias("text"))
    sampled_texts = texts.join(F.broadcast(sample), "text_hash").dropDuplicates(
        ["text_hash"]
    )
    return sampled_texts.toArrow().sort_by("text_hash")
