"""End-to-end CLI tests that run commands in the order an operator would."""

from __future__ import annotations

import pytest

from feedflow.cli import main
from feedflow.jobs.subscribers import subscriber_store
from feedflow.plans import sql
from tests.compare import assert_same_rows, connect, run_query


@pytest.fixture
def run(spark, tmp_path, data_root):
    return lambda command: main(
        command.format(out=tmp_path, data=f"{data_root}/sf0.001").split()
    )


def test_pipeline_from_ingestion_to_chat_delivery(
    spark, run, tmp_path, data_root, capsys
):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines/capture.txt").write_text(
        '{"data": {"id": "1", "text": "a post"}}\n\n{"da'
    )
    (tmp_path / "subscribers.json").write_text("[10, 9]")

    run("ingest --responses {data}/feed_responses.parquet --landing {out}/landing")
    run("curate --api calendar --landing {out}/landing --processed {out}/processed")
    run(
        "curate --api news --schemaless --landing {out}/landing --processed {out}/processed"
    )
    run("preview --processed {out}/processed")
    assert capsys.readouterr().out.count('"summary"') == 5
    for _ in range(2):
        run(
            "publish --processed {out}/processed --topics {out}/topics --only-new {out}/published"
        )
    run(
        "forward-posts --lines {out}/lines --topics {out}/topics --output {out}/forward"
    )
    run(
        "import-subscribers --files {out}/subscribers.json --bot-id 1 --store {out}/store"
    )
    run(
        "relay --topics {out}/topics --store {out}/store --output {out}/relay --dry-run"
    )

    summaries = run_query(
        connect(f"{data_root}/sf0.001"), sql.load_query_sql("calendar_feed_to_chat")
    )
    send_counts_df = (
        spark.read.parquet(f"{tmp_path}/relay/rehearsal").groupBy("chat_id").count()
    )
    assert dict(send_counts_df.collect()) == dict.fromkeys([9, 10], len(summaries) + 1)

    bot_args = "--store {out}/store --output {out}/bot --dry-run"
    run(
        f"bot --topics {{out}}/topics --start earliest --batch-records {len(summaries)} {bot_args}"
    )
    send_counts_df = (
        spark.read.parquet(f"{tmp_path}/bot/rehearsal/sends").groupBy("commit").count()
    )
    assert [count for _, count in sorted(send_counts_df.collect())] == [
        2 * len(summaries),
        2,
    ]

    run(
        "publish-stream --processed {out}/processed --topics {out}/followed --output {out}/follow"
    )
    assert spark.read.parquet(f"{tmp_path}/followed/processed-data").count() == len(
        summaries
    )


def test_subscriber_store_maintenance_commands(spark, run, tmp_path, data_root, capsys):
    commands_arg = "--commands {data}/bot_commands.parquet"
    run(
        f"register {commands_arg} --store {{out}}/store --acknowledgements {{out}}/replies"
    )
    run("prune --failures {data}/send_failures.parquet --store {out}/store")
    run(
        "export-subscribers --store {out}/store --output {out}/exports --files {out}/files"
    )
    run("import-subscribers --files {out}/files --store {out}/restored")
    database = connect(f"{data_root}/sf0.001")
    added, removed = (
        {
            (row["bot_id"], row["chat_id"])
            for row in run_query(database, sql.relation(name))
        }
        for name in ("signups", "removals")
    )
    restored_df = subscriber_store(spark, f"{tmp_path}/restored").read()
    assert_same_rows(restored_df.collect(), added - removed)

    run("superseded --table {out}/store")
    assert capsys.readouterr().out.count("/store/commit=") == 1


def test_query_command_writes_result(spark, run, tmp_path):
    run("query preview_summaries --data {data} --output {out}/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 5


def test_relay_requires_chat_service_or_dry_run_flag(run):
    with pytest.raises(SystemExit):
        run("relay --topics {out} --store {out} --output {out}")
