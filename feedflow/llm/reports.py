"""Compact reports of operator changes, with digests in place of the modified text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.llm import conversations, periodic_runs
from feedflow.storage.scratch import materialize_with_metrics


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, longest run, and digests of its runs and collapsed text.

    Ties for the longest run are broken by earliest start, then smallest period. Null text is
    treated as empty.
    """

    def format_run(run: Column) -> Column:
        return F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])

    lengths = F.col("runs.length")
    longest_run = F.get(
        "runs", (F.array_position(lengths, F.array_max(lengths)) - 1).cast("int")
    )
    normalized = F.regexp_replace(
        F.coalesce("collapsed", F.lit("")), r"[\t-\r]\s*+| \s++", " "
    )
    return (
        periodic_runs.collapse_runs(docs)
        .withColumn("longest", longest_run)
        .select(
            "doc_id",
            F.size("runs").cast("bigint").alias("n_runs"),
            "longest.*",
            F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
                "runs_sha256"
            ),
            F.sha2(F.trim(normalized), 256).alias("collapsed_sha256"),
        )
    )


def conversation_repair_report(
    turns: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Report each conversation's violations, repair cost, repair audit and transcript digest.

    The digest covers the repaired turns formatted as ``role:text`` lines. Any ``conv_id`` in
    ``expected`` that has no turns is reported as an empty conversation.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    transcript = F.array_join(lines, "\n")
    is_whole = F.col("is_whole")
    digest_columns = {
        "digest": F.when(is_whole, F.sha2(transcript, 256)),
        "part": F.when(~is_whole & (F.size("turns") > 0), transcript.cast("binary")),
    }
    repaired = (
        conversations.repair_conversations(turns)
        .withColumns(digest_columns)
        .drop("turns")
    )
    results, metrics = materialize_with_metrics(repaired, parts=F.count("part"))
    if metrics["parts"]:
        digests = _hash_transcript_parts(results.where("part IS NOT NULL"))
        results = results.unionByName(digests, allowMissingColumns=True)
    if expected is not None:
        zero_counts = [F.lit(0).alias(name) for name in conversations.COUNT_COLUMNS]
        placeholders = (
            expected.select("conv_id").distinct().select("conv_id", *zero_counts)
        )
        results = results.unionByName(placeholders, allowMissingColumns=True)
    digest = F.coalesce(F.max("digest"), F.sha2(F.lit(""), 256))
    return conversations.summarize(results, digest.alias("repaired_sha256"))


def _hash_transcript_parts(parts: DataFrame) -> DataFrame:
    """Hash each transcript's parts incrementally in a single task, since SHA-256 is sequential."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(batch["conv_id"], batch["part"])
        )
        for conv_id, conv_rows in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256()
            for index, (_, part) in enumerate(conv_rows):
                hasher.update(b"\n" * bool(index) + part.as_py())
            columns = {"conv_id": pa.repeat(conv_id, 1), "digest": [hasher.hexdigest()]}
            yield pa.record_batch(columns)

    ordered = parts.select("conv_id", "segment", "part").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "segment")
    return ordered.mapInArrow(hash_partition, parts.select("conv_id", "digest").schema)
