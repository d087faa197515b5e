"""Test that the corpus queries run on workers that cannot import the library."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import importlib.util, sys
from concurrent.futures import ThreadPoolExecutor
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession, functions as F
from feedflow.llm import queries, reports

spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").getOrCreate()
is_found = F.udf(lambda: bool(importlib.util.find_spec("feedflow")), "boolean")
assert not spark.range(1, numPartitions=1).select(is_found()).first()[0]

def on_table(report, name):
    return lambda spark, folder: report(queries.read_input(spark, folder, name))

jobs = [getattr(queries, name) for name in sys.argv[3:]]
jobs.append(on_table(reports.periodic_run_report, "documents"))
jobs.append(on_table(reports.conversation_repair_report, "conversations"))
with ThreadPoolExecutor(4) as pool:
    assert all(pool.map(lambda job: job(spark, sys.argv[2]).collect(), jobs))
"""
QUERIES = [
    "toxicity_scores",
    "near_duplicate_groups",
    "url_verdicts",
    "license_findings",
    "language_model_scores",
    "common_line_removal",
    "exact_duplicate_groups",
    "archived_pages",
    "similar_embedding_groups",
]


def test_queries_with_python_tasks_run_outside_repository(data_root, tmp_path):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    args = [str(Path(__file__).resolve().parents[2]), f"{data_root}/sf0.001", *QUERIES]
    command = [sys.executable, "-c", SCRIPT, *args]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, timeout=900
    )
    assert result.returncode == 0, result.stderr.decode()[-3000:]
