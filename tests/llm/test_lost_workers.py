"""Test that operators whose tasks write files produce the same results after worker crashes.

Task retries require a separate SparkSession, so the test runs this module in a subprocess.
"""

from __future__ import annotations

import os
import subprocess
import sys
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

from pyspark import TaskContext
from pyspark.sql import SparkSession

from feedflow.llm import hash_arrays, kneser_ney, warc
from feedflow.storage.shared_files import new_file
from tests.llm.corpus import sort_rows, generate_text


def make_crashing_writer(marker_dir: str):
    """Return a writer that crashes a task's first attempt mid-write and its second just after."""

    def crash_on_attempt(attempt: int) -> None:
        context = TaskContext.get()
        if context.attemptNumber() == attempt:
            Path(f"{marker_dir}/died-{attempt}-{context.taskAttemptId()}").touch()
            os._exit(1)

    @contextmanager
    def new_file_or_crash(uri: str):
        with new_file(uri) as stream:
            yield stream
            crash_on_attempt(0)
        crash_on_attempt(1)

    return new_file_or_crash


def compute_records_and_scores(
    spark: SparkSession, output_dir: str
) -> tuple[list, list]:
    rows = [
        (page_id, f"u{page_id}", generate_text(page_id % 30, 200))
        for page_id in range(40)
    ]
    pages_df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.write_archive(
        pages_df, f"{output_dir}/archive", frame_bytes=2000, bundle_bytes=5000
    )
    records = warc.read_archive(spark, f"{output_dir}/archive").drop("date").collect()
    model = kneser_ney.train_language_model(
        pages_df, f"{output_dir}/model", 2, "html", 20_000
    )
    scores = (
        kneser_ney.score_texts(pages_df, model, "html")
        .select("page_id", "score")
        .collect()
    )
    return sort_rows(records), sort_rows(scores)


def main(work_dir: str) -> None:
    builder = SparkSession.builder.master("local[2,3]").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.config(
        "spark.checkpoint.dir", f"{work_dir}/checkpoints"
    ).getOrCreate()
    spark.sparkContext.setLogLevel("OFF")
    records, scores = compute_records_and_scores(spark, f"{work_dir}/calm")
    assert len(records) == len(scores) == 40
    writer = make_crashing_writer(work_dir)
    with mock.patch.object(warc, "new_file", writer):
        with mock.patch.object(hash_arrays, "new_file", writer):
            assert compute_records_and_scores(spark, f"{work_dir}/rough") == (
                records,
                scores,
            )


def test_archive_and_model_writes_recover_from_worker_crashes(tmp_path):
    command = [sys.executable, "-m", "tests.llm.test_lost_workers", str(tmp_path)]
    result = subprocess.run(
        command, cwd=Path(__file__).parents[2], capture_output=True, timeout=600
    )
    assert result.returncode == 0, result.stderr.decode()[-3000:]
    # Four stages write files: the WARC bundles, the vocabulary and the two n-gram orders.
    assert (
        len(list(tmp_path.glob("died-0-*")))
        == len(list(tmp_path.glob("died-1-*")))
        >= 4
    )


if __name__ == "__main__":
    main(sys.argv[1])
