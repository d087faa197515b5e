"""Command-line interface. Run with ``python -m feedflow <command>`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedflow.jobs import compact, curate, ingest, publish, relay, subscribers
from feedflow.jobs.calendar_chain import run_calendar_pipeline, publish_undeclared
from feedflow.plans import named_queries
from feedflow.schemas import PLAIN_TOPIC, SUMMARY_TOPIC
from feedflow.session import get_session
from feedflow.sinks import chat
from feedflow.sinks.topics import FolderTopic, Topic, open_topic
from feedflow.sources.archive import read_payload_objects
from feedflow.sources.envelopes import DECLARED_FEEDS, Feed
from feedflow.sources.http import HttpTransport, build_standard_requests
from feedflow.sources.lake import read_processed_events, summarize_lake
from feedflow.sources.landing import RAW, read_landing
from feedflow.sources.posts import read_post_files
from feedflow.sources.subscriber_files import read_subscriber_files
from feedflow.sources.tables import BYTES_PER_BATCH, read_parquet, stream_parquet
from feedflow.sources.topics import as_topic_records, stream_folder, stream_kafka
from feedflow.storage.listing import FIRST_HOUR, LAST_HOUR
from feedflow.storage.scratch import scratch_scope
from feedflow.storage.tables import HourlyTable, Table
from feedflow.streaming import feeds as feed_streams
from feedflow.streaming.bot import Bot
from feedflow.streaming.consumer import Consumer
from feedflow.streaming.posts import forward_continuously
from feedflow.streaming.publisher import (
    publish_and_relay,
    publish_by_feed,
    publish_lake,
)

Options = argparse.Namespace


def _poll(spark: SparkSession, options: Options) -> None:
    """Poll every feed and write the responses to the landing zone."""
    secrets: dict[str, dict[str, str]] = {}
    for api_name, header, env_var in options.secret:
        secrets.setdefault(api_name, {})[header] = env_var
    transport = HttpTransport(secrets)
    if options.requests:
        requests = read_parquet(spark, options.requests, "feed_requests")
    else:
        requests = build_standard_requests(spark, dict(options.url))
    if options.every:
        feed_streams.poll_continuously(
            requests, transport, options.landing, options.every, options.tasks
        ).awaitTermination()
    else:
        ingest.poll(requests, transport, options.landing, options.tasks)


def _ingest(spark: SparkSession, options: Options) -> None:
    """Ingest recorded responses, or an archive with one payload per file, into the landing zone."""
    if options.archive:
        responses = read_payload_objects(spark, options.archive, *options.hours)
    else:
        responses = read_parquet(spark, options.responses, "feed_responses")
    ingest.ingest(responses, options.landing)


def _curate(spark: SparkSession, options: Options) -> None:
    """Deduplicate one API's raw JSON into Parquet, for all hours or the hour before --clock."""
    declared_feeds = (
        {} if options.schemaless else {feed.api_name: feed for feed in DECLARED_FEEDS}
    )
    feed = declared_feeds.get(options.api) or Feed(options.api)
    feed = replace(feed, ignored=(*feed.ignored, *options.ignore))
    if options.clock:
        curate.curate_lookback(
            spark, feed, options.landing, options.processed, options.clock
        )
    else:
        append = options.mode == "append"
        curate.curate(spark, feed, options.landing, options.processed, append=append)


def _backfill(spark: SparkSession, options: Options) -> None:
    """Curate a range of archived hours without a schema and append the results."""
    curate.backfill(
        spark, options.archive, options.processed, *options.hours, options.clock
    )


def _curate_stream(spark: SparkSession, options: Options) -> None:
    """Curate the declared feeds' raw files as they arrive."""
    feed_streams.curate_continuously(
        spark,
        options.landing,
        options.processed,
        interval=options.every,
        rescan=options.rescan,
    ).awaitTermination()


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact a calendar snapshot table, deduplicating envelopes within each hourly partition."""
    table = compact.snapshot_table(spark, options.table)
    if options.append:
        compact.append_snapshots(
            read_parquet(spark, options.append, "calendar_snapshots"), table
        )
    compact.compact_snapshots(table, options.hour or None)


def _list_superseded(spark: SparkSession, options: Options) -> None:
    """List the table directories superseded by newer writes. Nothing is deleted."""
    # Only directories are listed, so the schema is irrelevant.
    layouts = ([], ["endpoint"])
    tables = [
        HourlyTable(spark, options.table, StructType(), layout) for layout in layouts
    ]
    for table in (Table(spark, options.table, StructType()), *tables):
        for directory in table.superseded():
            print(directory)


def _show_inventory(spark: SparkSession, options: Options) -> None:
    """Show row and item counts per feed and hour under a root directory."""
    inventory = summarize_lake(spark, options.root, *options.hours)
    inventory.orderBy("api_name", "hour_path").show(options.rows, False)


def _load_summaries(spark: SparkSession, options: Options) -> DataFrame:
    return publish.build_event_messages(
        read_processed_events(spark, options.processed, *options.hours)
    )


def _preview(spark: SparkSession, options: Options) -> None:
    """Preview raw responses or untruncated summaries without publishing anything."""
    if options.landing:
        read_landing(spark, options.landing, RAW).show(options.rows or 10)
    else:
        num_rows = options.rows or 5
        publish.preview(_load_summaries(spark, options), num_rows).show(num_rows, False)


def _build_kafka_settings(options: Options) -> dict[str, str]:
    return dict(options.kafka) | {
        key: os.environ[env_var] for key, env_var in options.kafka_secret
    }


def _open_topic(spark: SparkSession, options: Options) -> Topic:
    settings = _build_kafka_settings(options)
    return open_topic(spark, options.topic, options.topics, options.brokers, settings)


def _publish(spark: SparkSession, options: Options) -> None:
    """Publish summaries of all processed events, or only those not yet published."""
    messages = _load_summaries(spark, options)
    topic = _open_topic(spark, options)
    if options.only_new:
        publish.PublishedLog(spark, options.only_new).publish_new(messages, topic)
    else:
        topic.publish(messages)


def _publish_stream(spark: SparkSession, options: Options) -> None:
    """Watch a processed directory for data from any writer and publish each summary once."""
    topic = _open_topic(spark, options)
    publish_lake(
        spark, options.processed, topic, options.output, options.every
    ).awaitTermination()


def _forward_posts(spark: SparkSession, options: Options) -> None:
    """Forward posts from newly captured stream files to the plain-text topic."""
    topic = _open_topic(spark, options)
    lines = read_post_files(spark, options.lines, streaming=True)
    forward_continuously(lines, topic, options.output, options.every).awaitTermination()


def _run_calendar_pipeline(spark: SparkSession, options: Options) -> None:
    """Run the calendar pipeline end to end, from responses to formatted chat messages."""
    run_calendar_pipeline(
        read_parquet(spark, options.responses, "feed_responses"), options.output
    )


def _publish_undeclared(spark: SparkSession, options: Options) -> None:
    """Ingest and curate any API's responses without a schema, then publish their events."""
    responses = read_parquet(spark, options.responses, "feed_responses")
    publish_undeclared(responses, options.output, _open_topic(spark, options))


def _recover_subscribers(spark: SparkSession, options: Options) -> None:
    """Update each bot's subscriber file in place from the command and failure logs."""
    commands = read_parquet(spark, options.commands, "bot_commands")
    failures = read_parquet(spark, options.failures, "send_failures")
    subscribers.recover_files(options.files, commands, failures)


def _import_subscribers(spark: SparkSession, options: Options) -> None:
    """Load saved subscriber files into the store."""
    subscribers_df = read_subscriber_files(spark, options.files, options.bot_id)
    subscribers.import_files(
        subscribers.subscriber_store(spark, options.store), subscribers_df
    )


def _export_subscribers(spark: SparkSession, options: Options) -> None:
    """Export a new version of every bot's sorted subscriber list, and optionally its JSON files."""
    subscribers_df = subscribers.subscriber_store(spark, options.store).read()
    export_table = subscribers.export_table(spark, options.output)
    subscribers.export(subscribers_df, export_table)
    if options.files:
        subscribers.write_files(export_table, options.files)


def _register(spark: SparkSession, options: Options) -> None:
    """Add chats that signed up to the subscriber store and acknowledge each sign-up."""
    subscribers.register(
        subscribers.subscriber_store(spark, options.store),
        read_parquet(spark, options.commands, "bot_commands"),
        subscribers.acknowledgement_table(spark, options.acknowledgements),
    )


def _prune(spark: SparkSession, options: Options) -> None:
    """Remove chats with permanent delivery failures from the subscriber store."""
    failures = read_parquet(spark, options.failures, "send_failures")
    subscribers.prune(subscribers.subscriber_store(spark, options.store), failures)


def _build_sender(options: Options) -> chat.Sender:
    if options.dry_run:
        return chat.make_per_row_sender(chat.dry_run, options.tasks)
    overrides = {
        "calls_per_second": options.calls_per_second,
        "open_calls": options.open_calls,
    }
    limits = replace(chat.SERVICE_LIMITS, **overrides)
    return chat.make_per_row_sender(
        chat.BotApi(options.chat_url), options.tasks, limits=limits
    )


def _read_folder_records(spark: SparkSession, options: Options) -> DataFrame:
    summary_records = FolderTopic(spark, SUMMARY_TOPIC, options.topics).read()
    plain_records = FolderTopic(spark, PLAIN_TOPIC, options.topics).read()
    return as_topic_records(summary_records.union(plain_records), options.bot_id)


def _relay(spark: SparkSession, options: Options) -> None:
    """Send subscribers the records that have not been relayed yet."""
    if options.topics:
        records = _read_folder_records(spark, options)
    else:
        records = read_parquet(spark, options.records, "topic_records")
    store = subscribers.subscriber_store(spark, options.store)
    if options.dry_run:
        relay.dry_run_relay(records, store, options.output, options.tasks)
    else:
        relay.relay(records, store, options.output, _build_sender(options))


def _open_record_stream(
    spark: SparkSession, options: Options, output: str
) -> DataFrame:
    read_options = dict(
        starting_offsets=options.start, batch_records=options.batch_records
    )
    if options.topics:
        return stream_folder(
            spark, options.topics, output, options.bot_id, **read_options
        )
    if options.records:
        return stream_parquet(
            spark, options.records, "topic_records", options.batch_bytes
        )
    client_options = dict(
        group_id=options.group, settings=_build_kafka_settings(options)
    )
    return stream_kafka(
        spark, options.brokers, options.bot_id, **read_options, **client_options
    )


def _consume(spark: SparkSession, options: Options) -> None:
    """Consume both topics into a table. New consumer groups default to the latest offsets."""
    consumer = Consumer(spark, f"{options.output}/{options.group}")
    if options.records:
        consumer.connect(read_parquet(spark, options.records, "topic_records"))
    records = _open_record_stream(spark, options, consumer.output)
    consumer.start(records, options.every).awaitTermination()


def _open_bot(spark: SparkSession, options: Options) -> Bot:
    store = subscribers.subscriber_store(spark, options.store)
    if not options.dry_run:
        return Bot(store, options.output, _build_sender(options), options.files)
    # A dry run uses its own checkpoint and copy of the store, and leaves subscriber files alone.
    output = f"{options.output}/rehearsal"
    store_copy = subscribers.subscriber_store(spark, f"{output}/store", store.read())
    return Bot(store_copy, output, _build_sender(options))


def _open_command_stream(spark: SparkSession, options: Options) -> DataFrame | None:
    return (
        stream_parquet(spark, options.commands, "bot_commands")
        if options.commands
        else None
    )


def _run_bot(spark: SparkSession, options: Options) -> None:
    """Run the bot: process sign-ups, relay both topics and keep the subscriber files up to date."""
    bot = _open_bot(spark, options)
    records = _open_record_stream(spark, options, bot.output)
    bot.start(
        records, _open_command_stream(spark, options), options.every
    ).awaitTermination()


def _publish_feeds(spark: SparkSession, options: Options) -> None:
    """Publish each feed's snapshot summaries to the topic of that feed's bot."""
    snapshots = stream_parquet(spark, options.snapshots, "calendar_snapshots")
    topic = FolderTopic(spark, SUMMARY_TOPIC, options.topics)
    publish_by_feed(snapshots, topic, options.output, options.every).awaitTermination()


def _publish_and_relay(spark: SparkSession, options: Options) -> None:
    """Run publish-feeds and the bot together, without a broker."""
    snapshots = stream_parquet(spark, options.snapshots, "calendar_snapshots")
    topic = FolderTopic(spark, SUMMARY_TOPIC, options.topics)
    bot = _open_bot(spark, options)
    commands = _open_command_stream(spark, options)
    publish_and_relay(
        snapshots, topic, bot, commands, options.batch_records, options.every
    )


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a named query on a directory of tables and show or write the result."""
    result = named_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows)


# argparse settings for options that are shared between commands or are not plain paths.
_OPTIONS = {
    "every": dict(help='keep running with this trigger interval, such as "1 minute"'),
    "secret": dict(
        nargs=3,
        action="append",
        default=[],
        metavar=("API", "HEADER", "VARIABLE"),
        help="send a header whose value the executors take from an environment variable",
    ),
    "url": dict(
        nargs=2,
        action="append",
        metavar=("API", "URL"),
        help="poll the calendar or news API at this address with its standard query",
    ),
    "archive": dict(
        help="the folder that holds raw_data/<api>/<endpoint>/yyyy/MM/dd/HH"
    ),
    "hours": dict(
        nargs=2,
        default=[FIRST_HOUR, LAST_HOUR],
        metavar=("FIRST", "LAST"),
        help="only this range of hours, each as yyyy/MM/dd/HH",
    ),
    "mode": dict(
        choices=["replace", "append"], help="append keeps the rows of earlier runs"
    ),
    "kafka": dict(nargs=2, action="append", default=[], metavar=("SETTING", "VALUE")),
    "kafka-secret": dict(
        nargs=2,
        action="append",
        default=[],
        metavar=("SETTING", "VARIABLE"),
        help="a Kafka setting whose value is in an environment variable",
    ),
    "group": dict(help="the consumer group's id"),
    "batch-records": dict(
        type=int, help="the most records that a batch takes from the topics"
    ),
    "start": dict(
        choices=["latest", "earliest"], default="latest", help="for the first run"
    ),
    "calls-per-second": dict(
        type=float,
        default=chat.SERVICE_LIMITS.calls_per_second,
        help="the limit for each bot",
    ),
    "open-calls": dict(
        type=int,
        default=chat.SERVICE_LIMITS.open_calls,
        help="how many a task makes at a time",
    ),
    "batch-bytes": dict(
        type=int, default=BYTES_PER_BATCH, help="the same for files, in bytes"
    ),
    "clock": dict(
        type=datetime.fromisoformat, help="the time of a scheduled run, in ISO format"
    ),
    "rescan": dict(
        action="store_true", help="first look for raw files that no ingest announced"
    ),
    "schemaless": dict(
        action="store_true", help="store whole documents, even of a declared feed"
    ),
    "ignore": dict(
        action="append", default=[], help="also drop this field, such as body.source"
    ),
    "append": dict(help="Parquet snapshots to add to the table first"),
    "hour": dict(action="append", default=[], help="only this hour, as yyyy/MM/dd/HH"),
    "topics": dict(help="the folder that stands in for a broker"),
    "brokers": dict(help="Kafka bootstrap servers"),
    "only-new": dict(
        metavar="FOLDER", help="skip what this record of published messages holds"
    ),
    "bot-id": dict(type=int),
    "chat-url": dict(
        help="the bot API's base URL; tokens come from BOT_TOKEN_<bot id>"
    ),
    "dry-run": dict(
        action="store_true", help="build the calls, and leave all records unsent"
    ),
    "tasks": dict(type=int, help="how many tasks call the service at once"),
    "rows": dict(type=int, default=20),
}

_BROKER_OPTIONS = "[kafka] [kafka-secret]"
_STREAM_OPTIONS = f"records|topics|brokers [bot-id] [start] [batch-records|batch-bytes] [every] {_BROKER_OPTIONS}"
_SEND_OPTIONS = "store output chat-url|dry-run [tasks] [calls-per-second] [open-calls]"

# Handler and options per command: "a" is required, "[a]" optional and "a|b" mutually exclusive.
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Options], None], str]] = {
    "poll": (_poll, "requests|url landing [secret] [tasks] [every]"),
    "ingest": (_ingest, "responses|archive landing [hours]"),
    "curate": (_curate, "api landing processed [clock|mode] [schemaless] [ignore]"),
    "backfill": (_backfill, "archive processed [hours] [clock]"),
    "curate-stream": (_curate_stream, "landing processed [every] [rescan]"),
    "compact": (_compact, "table [append] [hour]"),
    "superseded": (_list_superseded, "table"),
    "stock": (_show_inventory, "root [hours] [rows]"),
    "preview": (_preview, "processed|landing [hours] [rows]"),
    "publish": (
        _publish,
        f"processed topics|brokers [topic] [hours] [only-new] {_BROKER_OPTIONS}",
    ),
    "publish-stream": (
        _publish_stream,
        f"processed topics|brokers output [every] {_BROKER_OPTIONS}",
    ),
    "publish-feeds": (_publish_feeds, "snapshots topics output [every]"),
    "publish-and-relay": (
        _publish_and_relay,
        f"snapshots topics {_SEND_OPTIONS} [commands] [files] [batch-records] [every]",
    ),
    "publish-undeclared": (
        _publish_undeclared,
        f"responses output topics|brokers {_BROKER_OPTIONS}",
    ),
    "forward-posts": (
        _forward_posts,
        f"lines topics|brokers output [topic] [every] {_BROKER_OPTIONS}",
    ),
    "calendar": (_run_calendar_pipeline, "responses output"),
    "import-subscribers": (_import_subscribers, "files store [bot-id]"),
    "export-subscribers": (_export_subscribers, "store output [files]"),
    "recover-subscribers": (_recover_subscribers, "files commands failures"),
    "register": (_register, "commands store acknowledgements"),
    "prune": (_prune, "failures store"),
    "relay": (_relay, f"records|topics {_SEND_OPTIONS} [bot-id]"),
    "bot": (_run_bot, f"{_STREAM_OPTIONS} {_SEND_OPTIONS} [commands] [files] [group]"),
    "consume": (_consume, f"{_STREAM_OPTIONS} group output"),
    "query": (_run_query, "data [output] [rows]"),
}
_DEFAULTS = {
    "preview": dict(rows=None),
    "publish": dict(topic=SUMMARY_TOPIC),
    "publish-stream": dict(topic=SUMMARY_TOPIC),
    "publish-undeclared": dict(topic=SUMMARY_TOPIC),
    "consume": dict(bot_id=1),
    "forward-posts": dict(topic=PLAIN_TOPIC),
    "relay": dict(bot_id=1),
    "bot": dict(bot_id=1),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedflow", description="Feed jobs on Spark.")
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, (handler, usage) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for spec in usage.split():
            choices = spec.strip("[]").split("|")
            group = subparser.add_mutually_exclusive_group(
                required=not spec.startswith("[")
            )
            for option in choices:
                group.add_argument(f"--{option}", **_OPTIONS.get(option, {}))
        subparser.set_defaults(run=handler, **_DEFAULTS.get(name, {}))
    subparsers.choices["query"].add_argument(
        "name", choices=named_queries(), metavar="name"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    spark = get_session()
    with scratch_scope(spark):
        options.run(spark, options)
