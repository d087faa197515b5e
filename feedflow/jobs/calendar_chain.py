"""End-to-end calendar pipeline, from polled responses to ready-to-send messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.functions.http import has_success_status
from feedflow.jobs.curate import curate, curate_undeclared
from feedflow.jobs.ingest import ingest
from feedflow.jobs.publish import PublishedLog, build_event_messages, publish_summaries
from feedflow.schemas import SUMMARY_TOPIC
from feedflow.sinks.topics import FolderTopic, Topic
from feedflow.sources.envelopes import CALENDAR
from feedflow.sources.landing import RAW, read_landing
from feedflow.sources.topics import as_topic_records, package_messages, render_messages
from feedflow.storage.tables import Table


def run_calendar_pipeline(responses: DataFrame, folder: str) -> Table:
    """Ingest, curate, publish and render calendar responses under ``folder``.

    Each stage reads the previous stage's output and writes only what is missing, so a run that
    stopped after any stage can be resumed by rerunning it.
    """
    spark = responses.sparkSession
    ingest(responses.where(F.col("api_name") == CALENDAR.api_name), f"{folder}/landing")
    processed = curate(spark, CALENDAR, f"{folder}/landing", f"{folder}/processed")

    topic = FolderTopic(spark, SUMMARY_TOPIC, f"{folder}/topics")
    PublishedLog(spark, f"{folder}/published").publish_new(
        build_event_messages(processed.read()), topic
    )

    chat_table = Table(
        spark, f"{folder}/chat", "value string, kind string, content string"
    )
    rendered_labels = {commit.label for commit in chat_table.commits()}
    for topic_commit in topic.table.commits():
        label = f"topic-{topic_commit.number}"
        if topic_commit.is_append and label not in rendered_labels:
            records = as_topic_records(topic.read(topic_commit), bot_id=0)
            records = records.withColumn("value", F.col("record_value").cast("string"))
            messages = package_messages(render_messages(records)).withColumn(
                "content", F.coalesce("html", "text")
            )
            chat_table.append(messages, label)
    return chat_table


def land_and_curate(responses: DataFrame, landing: str, processed: str) -> None:
    """Ingest successful responses from any API and curate them without a schema."""
    ingest(responses.where(has_success_status()), landing)
    curate_undeclared(read_landing(responses.sparkSession, landing, RAW), processed)


def publish_undeclared(responses: DataFrame, folder: str, topic: Topic) -> None:
    """Ingest and curate all APIs without a schema, then publish the events in the data lake.

    Each element of a top-level ``body`` array is treated as an event, regardless of the API name.
    """
    land_and_curate(responses, f"{folder}/landing", f"{folder}/processed")
    publish_summaries(responses.sparkSession, f"{folder}/processed", topic)
