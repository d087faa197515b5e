"""Senders that deliver an outbox to the chat service and report its responses.

A sender takes an outbox (one row per send) and the packaged messages it references, and returns
the outbox rows with ``delivered`` and the response text in ``answer``. A chat's sends with the same
``term`` belong to one continuous subscription; those after a permanent failure are skipped.
"""

from __future__ import annotations

import json
import os
import threading
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedflow.functions.chat import is_permanent_error
from feedflow.functions.deep_json import escape_surrogates
from feedflow.operators.joins import join_aggregate
from feedflow.operators.pick import last_by
from feedflow.schemas import CHAT_KEY, RECORD_ID_DDL, RECORD_KEY, RECORD_ORDER, SEND_KEY
from feedflow.session import shuffle_partitions
from feedflow.sinks.pacing import (
    Chat,
    Clock,
    Limits,
    RateLimitError,
    VirtualClock,
    TokenBucket,
    send_rate_limited,
)

Sender = Callable[[DataFrame, DataFrame], DataFrame]

CONTENT_COLUMNS = ("html", "file_name", "file_bytes")
TERM_KEY = (*CHAT_KEY, "term")

# Typical bot API rate limits: 30 calls per second per bot, and one per second per chat.
SERVICE_LIMITS = Limits(calls_per_second=30, chat_pause_seconds=1, open_calls=32)

_MESSAGE_COLUMNS = (*RECORD_KEY, "record_time", "kind")
_SEND_RESULT_SCHEMA = (
    f"{RECORD_ID_DDL}, record_time bigint, kind string, "
    "chat_id bigint, term bigint, delivered boolean, answer string"
)
_LANE_KEY = ("bot_id", "lane")
# Sort small bots first and interleave large ones, so no single backlog fills the read-ahead buffer.
_LANE_ORDER = ("lanes", "lane", "bot_id")
_BYTES_PER_SEND = 1000
_RESULT_BATCH_SIZE = 10_000
_TOO_MANY_REQUESTS = 429


def make_recorded_sender(failures: DataFrame) -> Sender:
    """Create a sender that simulates delivery: a send fails if it is in the failure log."""
    error = F.col("error_text")
    logged_failures = failures.select(
        *SEND_KEY, is_permanent_error(error).alias("_permanent"), error.alias("answer")
    )
    most_severe_failures = last_by(
        logged_failures, SEND_KEY, ["_permanent"]
    ).withColumn("delivered", F.lit(False))

    def simulate_delivery(outbox: DataFrame, messages: DataFrame) -> DataFrame:
        # As with the real service, a term's sends are processed in order by a single task.
        term_window = Window.partitionBy(*TERM_KEY).orderBy(*RECORD_ORDER)
        prior_permanent_failures = F.count_if("_permanent").over(
            term_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        results = join_aggregate(outbox, most_severe_failures, SEND_KEY).withColumn(
            "_ends", prior_permanent_failures
        )
        return (
            results.where("_ends = 0")
            .drop("_permanent", "_ends")
            .fillna({"delivered": True})
        )

    return simulate_delivery


def make_per_row_sender(
    send: Callable[[dict], str],
    tasks: int | None = None,
    sends_per_lane: int = 20_000,
    limits: Limits = Limits(),
    replies: DataFrame | None = None,
) -> Sender:
    """Create a sender that calls ``send`` for each row on the executors, in order within each chat.

    ``send`` returns the service's response or raises; errors are isolated to that send. On
    ``RateLimitError``, only that chat backs off and retries, and no bot exceeds its ``limits``.
    If ``open_calls`` is greater than one, ``send`` is called from that many threads.

    A bot's chats are hash-partitioned into lanes of about ``sends_per_lane`` sends. Each message is
    shuffled once per lane, with its list of chats, and lanes run in parallel across ``tasks``.
    Delivery is at-least-once: a retried task resends its whole partition.

    If recorded ``replies`` are given, each row includes its lane's replies as ``recorded``, keyed
    by chat and call number, and a virtual clock skips all waits.
    """

    def send_all(outbox: DataFrame, messages: DataFrame) -> DataFrame:
        task_count = tasks or shuffle_partitions(outbox.sparkSession)
        schema = StructType.fromDDL(_SEND_RESULT_SCHEMA)
        arrow_schema = to_arrow_schema(schema)
        clock_cls = Clock if replies is None else VirtualClock

        def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            results = send_rate_limited(
                _iter_sends(rows, limits, task_count), send, limits, clock_cls()
            )
            result_rows = (
                row | dict(delivered=ok, answer=text) for row, ok, text in results
            )
            while chunk := list(islice(result_rows, _RESULT_BATCH_SIZE)):
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

        partitioned = _assign_lanes(
            outbox, messages, sends_per_lane, replies
        ).repartition(task_count, *_LANE_KEY)
        ordered = partitioned.sortWithinPartitions(*_LANE_ORDER, *RECORD_ORDER)
        send_results = ordered.mapInArrow(send_batches, schema)
        return send_results.withColumn("record_time", F.timestamp_micros("record_time"))

    return send_all


def _assign_lanes(
    outbox: DataFrame,
    messages: DataFrame,
    sends_per_lane: int,
    replies: DataFrame | None,
) -> DataFrame:
    """Return one row per message and lane with its ``chats``, plus one per recorded ``reply``."""
    lane_counts = outbox.groupBy("bot_id").agg(
        F.ceil(F.count("*") / sends_per_lane).alias("lanes")
    )
    lane = F.pmod(F.xxhash64("chat_id"), F.col("lanes")).alias("lane")
    chats = F.collect_list(F.struct("chat_id", "term")).alias("chats")
    grouped = join_aggregate(outbox, lane_counts, ["bot_id"], "inner").groupBy(
        *_MESSAGE_COLUMNS, "lanes", lane
    )
    lane_messages = grouped.agg(chats).join(
        messages.select(*RECORD_KEY, *CONTENT_COLUMNS), list(RECORD_KEY)
    )
    # The service does not need timestamps, and they are slow to convert.
    lane_messages = lane_messages.withColumn(
        "record_time", F.unix_micros("record_time")
    )
    if replies is None:
        return lane_messages
    matched_replies = replies.join(
        outbox.select(*CHAT_KEY).distinct(), list(CHAT_KEY), "left_semi"
    )
    reply = F.struct("chat_id", "call_no", "http_status", "reply_text").alias("reply")
    lane_replies = join_aggregate(
        matched_replies, lane_counts, ["bot_id"], "inner"
    ).select("bot_id", "lanes", lane, reply)
    return lane_messages.unionByName(lane_replies, allowMissingColumns=True)


def _iter_sends(
    rows: Iterator[dict], limits: Limits, tasks: int
) -> Iterator[tuple[Chat, dict, int]]:
    """Yield sends from a task's sorted lanes, splitting each bot's rate evenly across its tasks."""
    multi_lane_buckets = {}
    for (lane_count, _, bot_id), lane_rows in groupby(rows, itemgetter(*_LANE_ORDER)):
        bucket = TokenBucket(limits.calls_per_second / min(lane_count, tasks))
        if lane_count > 1:
            bucket = multi_lane_buckets.setdefault(bot_id, bucket)
        chats, recorded_replies = {}, {}
        for message in lane_rows:
            if reply := message.pop("reply", None):
                recorded_replies[reply["chat_id"], reply["call_no"]] = reply
                continue
            recipients, message["recorded"] = message.pop("chats"), recorded_replies
            size = len(message["html"] or message["file_bytes"] or "") // len(
                recipients
            )
            for recipient in recipients:
                chat = chats.get(recipient["chat_id"]) or Chat(bucket)
                chats[recipient["chat_id"]] = chat
                yield chat, message | recipient, size + _BYTES_PER_SEND


def make_replay_sender(replies: DataFrame, limits: Limits = SERVICE_LIMITS) -> Sender:
    """Create a sender that replays recorded replies through the real rate limiting and parsing.

    Call numbers start at 1 for each outbox. A call with no recorded reply succeeds.
    """

    def replay_response(row: dict) -> str:
        reply = row["recorded"].get((row["chat_id"], row["call_no"]))
        return (
            parse_response(reply["http_status"], reply["reply_text"])
            if reply
            else "200 OK"
        )

    # Recorded replies return immediately, so threads would not help.
    return make_per_row_sender(
        replay_response, limits=replace(limits, open_calls=1), replies=replies
    )


def build_bot_api_request(row: dict) -> tuple[str, dict, dict]:
    """Return the bot API method, form fields and attachments for one send."""
    if row["kind"] == "inline":
        fields = {"chat_id": row["chat_id"], "text": row["html"], "parse_mode": "HTML"}
        return "sendMessage", fields, {}
    document = (row["file_name"], row["file_bytes"])
    return "sendDocument", {"chat_id": row["chat_id"]}, {"document": document}


def dry_run(row: dict) -> str:
    """A ``send`` function that builds the request and returns a summary without sending it."""
    method, fields, attachments = build_bot_api_request(row)
    size = (
        len(attachments["document"][1]) if attachments else len(fields["text"].encode())
    )
    return f"dry run: {method}, {size} bytes"


@dataclass
class BotApi:
    """A ``send`` function that posts to ``<base_url>/bot<token>/<method>``.

    Each bot's token is read on the executor from the environment variable named by
    ``token_variable``, and is redacted from recorded responses. Rate limits raise
    ``RateLimitError`` instead of blocking; :func:`make_per_row_sender` handles the retry.
    """

    base_url: str
    token_variable: str = "BOT_TOKEN_{bot_id}"
    timeout_seconds: float = 30.0

    def __post_init__(self) -> None:
        self._sessions = {}

    def open_session(self):
        """Create a per-thread HTTP session. Override to add proxies or certificates."""
        import requests

        return requests.Session()

    def __call__(self, row: dict) -> str:
        token = os.environ[self.token_variable.format(bot_id=row["bot_id"])]
        method, fields, attachments = build_bot_api_request(row)
        response = self._post(
            f"{self.base_url.rstrip('/')}/bot{token}/{method}", fields, attachments
        )
        return parse_response(response.status_code, response.text, secret=token)

    def _post(self, url: str, fields: dict, attachments: dict):
        thread_id = threading.get_ident()
        session = self._sessions[thread_id] = (
            self._sessions.get(thread_id) or self.open_session()
        )
        try:
            return session.post(
                url, fields, files=attachments, timeout=self.timeout_seconds
            )
        except OSError as error:
            # The original message includes the URL, which would leak the token.
            raise ConnectionError(type(error).__name__) from None


def parse_response(
    status: int | None, text: str | None, secret: str | None = None
) -> str:
    """Return the summary to record for a successful response, or raise an error containing it.

    A failed call may have a success status, and a successful one may have a truncated body.
    """
    if status is None:
        raise ConnectionError("no answer")
    body = _parse_json_object(text or "")
    if status < 400 and body.get("ok") is not False:
        message_id = _get_nested_field(body, "result", "message_id")
        return (
            f"{status} OK"
            if message_id is None
            else f"{status} OK, message {message_id}"
        )
    error_message = f"{status} {body.get('description', text or '')}"
    error_message = escape_surrogates(
        error_message.replace(secret, "…") if secret else error_message
    )
    if _TOO_MANY_REQUESTS not in (status, body.get("error_code")):
        raise ConnectionError(error_message)
    retry_after = _get_nested_field(body, "parameters", "retry_after")
    raise RateLimitError(
        error_message,
        retry_after if type(retry_after) in (int, float) and retry_after >= 0 else None,
    )


def _parse_json_object(text: str) -> dict:
    try:
        value = json.loads(text)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def _get_nested_field(body: dict, outer: str, inner: str) -> object:
    return body[outer].get(inner) if isinstance(body.get(outer), dict) else None
