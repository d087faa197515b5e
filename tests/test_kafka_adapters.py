"""Tests for the Kafka source and sink adapters using a mocked connector; no broker is required."""

from __future__ import annotations

from unittest import mock

from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.streaming import DataStreamReader

from feedflow.sinks.topics import KafkaTopic, build_headers
from feedflow.sources.topics import stream_kafka
from tests.build import at, frame
from tests.compare import collect_rows

KAFKA_SOURCE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int"
)


def test_publish_writes_records_with_headers_and_null_key(spark):
    written_dfs, writer = [], mock.Mock()

    def capture_write(df):
        written_dfs.append(df)
        return writer

    messages_df = frame(spark, "value string, line_id int", [("é", 7)])
    with mock.patch.object(DataFrame, "write", property(capture_write)):
        KafkaTopic("news", "broker:9092").publish(
            messages_df.select("value", build_headers("line_id"))
        )
    expected_calls = (
        mock.call.format("kafka")
        .option("kafka.bootstrap.servers", "broker:9092")
        .save()
    )
    assert writer.mock_calls == expected_calls.call_list()
    expected_headers = [{"key": "line_id", "value": b"7"}]
    assert collect_rows(*written_dfs) == [
        dict(key=None, value="é".encode(), topic="news", headers=expected_headers)
    ]


def test_both_topics_are_read_as_one_stream_of_records(spark):
    kafka_df = frame(
        spark, KAFKA_SOURCE_SCHEMA, [(None, b"hi", "x-stream-data", 2, 2**40, at(), 0)]
    )
    with (
        mock.patch.object(DataStreamReader, "options", autospec=True) as mock_options,
        mock.patch.object(DataStreamReader, "load", return_value=kafka_df),
    ):
        mock_options.side_effect = lambda reader, **_: reader
        records_df = stream_kafka(spark, "broker:9092", bot_id=5)
    assert mock_options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "processed-data,x-stream-data",
        "startingOffsets": "latest",
    }
    expected_df = frame(
        spark, "topic_records", [(5, "x-stream-data", 2, 2**40, at(), None, b"hi")]
    )
    assert collect_rows(records_df) == collect_rows(expected_df)


def test_custom_settings_are_passed_to_connector(spark):
    settings = {"security.protocol": "SSL"}
    writer = mock.Mock()
    writer.format.return_value = writer.option.return_value = writer
    with mock.patch.object(DataFrame, "write", property(lambda _: writer)):
        KafkaTopic("news", "broker:9092", settings).publish(
            frame(spark, "value string", [])
        )
    writer.option.assert_any_call("kafka.security.protocol", "SSL")

    with (
        mock.patch.object(DataStreamReader, "options", autospec=True) as mock_options,
        mock.patch.object(
            DataStreamReader, "load", return_value=frame(spark, KAFKA_SOURCE_SCHEMA, [])
        ),
    ):
        mock_options.side_effect = lambda reader, **_: reader
        stream_kafka(
            spark, "broker:9092", 5, group_id="bot", batch_records=9, settings=settings
        )
    expected_options = {
        "kafka.group.id": "bot",
        "maxOffsetsPerTrigger": 9,
        "kafka.security.protocol": "SSL",
    }
    assert mock_options.call_args.kwargs.items() >= expected_options.items()
