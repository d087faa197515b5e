"""Queries for calendar event summaries, the event catalog and event history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedflow.analytics import events
from feedflow.jobs import catalog, publish
from feedflow.jobs.calendar_chain import (
    run_calendar_pipeline,
    land_and_curate,
    publish_undeclared,
)
from feedflow.models.labels import predict_event_categories
from feedflow.plans.stores import create_lake
from feedflow.schemas import SUMMARY_TOPIC
from feedflow.session import prepare
from feedflow.sinks.topics import FolderTopic
from feedflow.sources.tables import read_table, read_tables, stream_table, table_path
from feedflow.storage.scratch import new_scratch_path
from feedflow.streaming import feeds as streams
from feedflow.streaming.publisher import publish_lake


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "calendar_snapshots")


def _all_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    feed_responses, other_responses = read_tables(
        spark, data_dir, "feed_responses", "other_responses"
    )
    return feed_responses.unionByName(other_responses, allowMissingColumns=True)


def _publish_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    topic = FolderTopic(
        prepare(spark), SUMMARY_TOPIC, new_scratch_path(spark, "topics")
    )
    publish.publish_summaries(spark, table_path(data_dir, name), topic)
    return topic.texts()


def publish_event_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the distinct one-line summaries of all events in the processed envelopes."""
    return _publish_table(spark, data_dir, "calendar_snapshots")


def publish_flat_event_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish event summaries from a flattened table with one event per row."""
    return _publish_table(spark, data_dir, "flat_events")


def publish_undeclared_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all polled APIs without a declared schema and publish any events found."""
    responses = _all_responses(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "undeclared")
    topic = FolderTopic(spark, SUMMARY_TOPIC, f"{scratch_dir}/topics")
    publish_undeclared(responses, scratch_dir, topic)
    return topic.texts()


def preview_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five summaries, untruncated, for review before publishing."""
    return publish.preview(publish.build_event_messages(_snapshots(spark, data_dir)))


def calendar_feed_to_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the calendar pipeline end to end, from raw responses to chat-ready messages."""
    responses = read_table(spark, data_dir, "feed_responses")
    return run_calendar_pipeline(responses, new_scratch_path(spark, "calendar")).read()


def stream_publish_new_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish summaries from the response stream, skipping those in the stored history."""
    history = publish.build_event_messages(_snapshots(spark, data_dir))
    scratch_dir = new_scratch_path(spark, "publish")
    published_log = publish.PublishedLog(spark, f"{scratch_dir}/published")
    published_log.remember(history)
    topic = FolderTopic(spark, SUMMARY_TOPIC, f"{scratch_dir}/topics")
    responses = stream_table(spark, data_dir, "feed_responses")
    streams.publish_new_summaries(responses, published_log, topic).awaitTermination()
    return topic.texts()


def stream_publish_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish incrementally from the lake, before and after curating all polled APIs into it."""
    lake_root = create_lake(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "follow")
    topic = FolderTopic(spark, SUMMARY_TOPIC, f"{scratch_dir}/topics")
    publish_lake(spark, lake_root, topic, scratch_dir).awaitTermination()
    land_and_curate(
        _all_responses(spark, data_dir), f"{scratch_dir}/landing", lake_root
    )
    publish_lake(spark, lake_root, topic, scratch_dir).awaitTermination()
    return topic.texts()


def approx_unseen_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polled summaries that are new according to a compact digest of the history."""
    history = publish.build_event_messages(_snapshots(spark, data_dir))
    digest = publish.store_digest(history, new_scratch_path(spark, "digest"))
    candidates = publish.build_polled_event_messages(
        read_table(spark, data_dir, "feed_responses")
    )
    return publish.filter_unpublished(candidates, digest)


def unnest_calendar_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each stored envelope into one row per event."""
    return events.explode_events(_snapshots(spark, data_dir))


def upsert_event_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the event catalog from history, upsert new polls and report each event's action."""
    history = catalog.get_latest_events(_snapshots(spark, data_dir))
    table = catalog.event_catalog(spark, new_scratch_path(spark, "events"))
    table.replace(history)
    actions = catalog.merge_events(table, read_table(spark, data_dir, "feed_responses"))
    return (
        table.read().join(actions, "event_id", "left").fillna({"action": "unchanged"})
    )


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of an event's date, title and first coin, with its validity period."""
    return events.build_version_history(_snapshots(spark, data_dir))


def feed_page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events added to or removed from each feed's page between snapshots."""
    return events.diff_page_snapshots(_snapshots(spark, data_dir))


def summary_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events whose summaries are missing a date or label, per feed."""
    return events.compute_summary_quality(_snapshots(spark, data_dir))


def daily_event_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each day's events into as few chat messages as the inline limit allows."""
    return events.build_daily_digest(_snapshots(spark, data_dir))


def upcoming_events_by_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next 16 events for each coin."""
    return events.get_upcoming_events_by_coin(_snapshots(spark, data_dir))


def stream_event_reschedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect events in the snapshot stream that were rescheduled to another day."""
    output_dir = new_scratch_path(spark, "reschedules")
    snapshots = stream_table(spark, data_dir, "calendar_snapshots")
    streams.track_reschedules(snapshots, output_dir).awaitTermination()
    return streams.get_rescheduled_events(spark, output_dir)


def classify_event_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of each unlabeled or held-out event."""
    return predict_event_categories(_snapshots(spark, data_dir))
