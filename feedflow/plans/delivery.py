"""Queries for delivering topic records to chats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.analytics import traffic
from feedflow.jobs import relay
from feedflow.plans.stores import create_subscriber_store
from feedflow.schemas import CHAT_KEY, RECORD_KEY, SEND_KEY, SUMMARY_TOPIC
from feedflow.sinks import chat
from feedflow.sinks.topics import FolderTopic
from feedflow.sources import topics
from feedflow.sources.tables import read_table, read_tables, stream_table
from feedflow.storage.scratch import new_scratch_path
from feedflow.streaming import delivery as streams
from feedflow.streaming.bot import Bot
from feedflow.streaming.consumer import Consumer
from feedflow.streaming.publisher import publish_and_relay

CHAT_URL_SETTING = "spark.feedflow.chat.url"


def _read_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.deduplicate_records(read_table(spark, data_dir, "topic_records"))


def _run_relay(spark: SparkSession, data_dir: str, sender: chat.Sender) -> DataFrame:
    records = read_table(spark, data_dir, "topic_records")
    store = create_subscriber_store(spark, data_dir)
    return relay.relay(records, store, new_scratch_path(spark, "relay"), sender).read()


def decode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly decode all topic records to text, flagging those that fail to decode."""
    decoded = topics.decode(_read_distinct_records(spark, data_dir))
    return decoded.select(*RECORD_KEY, "status", "text", "byte_count")


def render_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each record for display, pretty-printing JSON and leaving plain text unchanged."""
    rendered = topics.render_messages(_read_distinct_records(spark, data_dir))
    return rendered.select(*RECORD_KEY, "reformatted", "text")


def package_chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Package each message as escaped inline HTML, or as a text file if the HTML is too long."""
    packaged = topics.package_messages(
        topics.render_messages(_read_distinct_records(spark, data_dir))
    )
    return packaged.select(*RECORD_KEY, "escaped_length", "kind", *chat.CONTENT_COLUMNS)


def fan_out_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each message to all of its bot's subscribers, in send order."""
    records, subscribers = read_tables(spark, data_dir, "topic_records", "subscribers")
    return relay.write_outbox(
        records, subscribers, new_scratch_path(spark, "outbox")
    ).read()


def relay_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay both topics, replaying logged failures as responses, and return one row per send."""
    sender = chat.make_recorded_sender(read_table(spark, data_dir, "send_failures"))
    return _run_relay(spark, data_dir, sender).select(*SEND_KEY, "kind", "status")


def deliver_to_chat_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each message to its chats from the executors, in order, and return the responses.

    Requests go to the service at ``spark.feedflow.chat.url``. If it is unset, recorded responses
    are replayed instead.
    """
    if url := spark.conf.get(CHAT_URL_SETTING, None):
        sender = chat.make_per_row_sender(chat.BotApi(url), limits=chat.SERVICE_LIMITS)
    else:
        sender = chat.make_replay_sender(read_table(spark, data_dir, "chat_replies"))
    results = _run_relay(spark, data_dir, sender)
    return results.select(*SEND_KEY, "record_time", "kind", "status", "answer")


def delivery_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue retries of transient send failures for chats that are still subscribed."""
    table_names = ("send_failures", "topic_records", "subscribers", "bot_commands")
    tables = read_tables(spark, data_dir, *table_names)
    return relay.queue_retries(*tables, new_scratch_path(spark, "retries")).read()


def delivery_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize send failures by bot, day and cause."""
    return traffic.build_failure_report(read_table(spark, data_dir, "send_failures"))


def topic_replay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate messages on each bot's topics and the redundant sends they caused."""
    return traffic.count_duplicate_messages(
        *read_tables(spark, data_dir, "topic_records", "subscribers")
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each bot's offset gaps, which may indicate messages lost during a restart."""
    return traffic.find_offset_gaps(read_table(spark, data_dir, "topic_records"))


def stream_relay_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an outbox from the record stream and aggregate it per chat."""
    output_dir = new_scratch_path(spark, "outbox")
    records = stream_table(spark, data_dir, "topic_records")
    subscribers = read_table(spark, data_dir, "subscribers")
    streams.fill_outbox(records, subscribers, output_dir).awaitTermination()
    outbox = streams.outbox_table(spark, output_dir).read()
    return outbox.groupBy(*CHAT_KEY).agg(
        F.count_if(F.col("kind") == "inline").alias("inline_messages"),
        F.count_if(F.col("kind") == "document").alias("documents"),
        F.max("record_time").alias("last_record_time"),
    )


def stream_consumer_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connect each bot 24 hours after the earliest record and report what it then consumes."""
    records = read_table(spark, data_dir, "topic_records")
    earliest_micros = records.agg(F.min(F.unix_micros("record_time"))).first()[0] or 0
    connected_at = F.timestamp_micros(F.lit(earliest_micros)) + F.expr(
        "INTERVAL 24 HOURS"
    )
    consumer = Consumer(spark, new_scratch_path(spark, "consumer"))
    consumer.connect(records.where(F.col("record_time") < connected_at))
    consumer.start(stream_table(spark, data_dir, "topic_records")).awaitTermination()
    return consumer.report(records)


def stream_bot_with_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bot end to end on the record and command streams and summarize sends per chat."""
    sender = chat.make_recorded_sender(read_table(spark, data_dir, "send_failures"))
    bot = Bot(
        create_subscriber_store(spark, data_dir), new_scratch_path(spark, "bot"), sender
    )
    records = stream_table(spark, data_dir, "topic_records")
    bot.start(records, stream_table(spark, data_dir, "bot_commands")).awaitTermination()
    return bot.report()


def stream_publisher_to_bot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each feed's summaries to a file-backed topic and relay them via that feed's bot."""
    scratch_dir = new_scratch_path(spark, "service")
    store = create_subscriber_store(spark, data_dir)
    topic = FolderTopic(spark, SUMMARY_TOPIC, f"{scratch_dir}/topics")
    bot = Bot(store, f"{scratch_dir}/bot", chat.make_per_row_sender(chat.dry_run))
    publish_and_relay(stream_table(spark, data_dir, "calendar_snapshots"), topic, bot)

    value = F.col("record_value").cast("string").alias("value")
    content = F.coalesce("html", F.col("file_bytes").cast("string")).alias("content")
    published = topics.as_topic_records(topic.read(), bot_id=0).select(
        *RECORD_KEY, value
    )
    packaged = bot.mailroom.messages.read().select(*RECORD_KEY, content)
    deliveries = bot.results().join(
        published.join(packaged, list(RECORD_KEY)), list(RECORD_KEY)
    )
    return deliveries.select(*CHAT_KEY, "value", "record_offset", "kind", "content")


def stream_match_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed failures to their records, flagging those with no recent preceding match."""
    output_dir = new_scratch_path(spark, "matches")
    failures = stream_table(spark, data_dir, "send_failures")
    records = stream_table(spark, data_dir, "topic_records")
    streams.match_failures(failures, records, output_dir).awaitTermination()
    return streams.matches_table(spark, output_dir).read()
