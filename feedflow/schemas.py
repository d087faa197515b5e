"""Spark DDL schemas for the feed payloads and input tables."""

TITLE = "struct<en string, es string>"
COINS_TYPE = "array<struct<name string, symbol string>>"
EVENT_TYPE = (
    f"struct<id bigint, date_event string, title {TITLE}, coins {COINS_TYPE}, category string, "
    "created_date string, votes bigint, source string>"
)
ARTICLE_TYPE = (
    "struct<id bigint, title string, text string, lang string, url string, publisher string, "
    "published_on bigint, symbols array<string>, sentiment string>"
)

CALENDAR_PAYLOAD_SCHEMA = f"page bigint, body array<{EVENT_TYPE}>, source string"
NEWS_PAYLOAD_SCHEMA = f"source string, articles array<{ARTICLE_TYPE}>"
POST_LINE_SCHEMA = "data struct<id string, text string, author_id string, created_at string, reply_to string>"

_NAME_VALUE_PAIRS_TYPE = "array<struct<name string, value string>>"
_SNAPSHOT_DDL = (
    "snapshot_id bigint, feed_id bigint, fetched_at timestamp, processed_time timestamp"
)

RECORD_ID_DDL = "bot_id bigint, topic string, partition_no int, record_offset bigint"

TABLES = {
    "feed_requests": (
        "feed_id bigint, api_name string, endpoint string, url string, "
        f"headers {_NAME_VALUE_PAIRS_TYPE}, params {_NAME_VALUE_PAIRS_TYPE}"
    ),
    "feed_responses": (
        "response_id bigint, feed_id bigint, api_name string, endpoint string, "
        "fetched_at timestamp, elapsed_ms int, http_status int, payload string, error_text string"
    ),
    "other_responses": (
        "response_id bigint, feed_id bigint, api_name string, endpoint string, "
        "fetched_at timestamp, http_status int, payload string"
    ),
    "calendar_snapshots": f"{_SNAPSHOT_DDL}, page bigint, body array<{EVENT_TYPE}>",
    "news_snapshots": f"{_SNAPSHOT_DDL}, source string, articles array<{ARTICLE_TYPE}>",
    "flat_events": (
        f"id bigint, date_event string, title {TITLE}, coins {COINS_TYPE}, category string, "
        "created_date string, votes bigint, processed_time timestamp"
    ),
    "post_lines": "line_id bigint, stream_id bigint, received_at timestamp, raw_line string",
    "topic_records": f"{RECORD_ID_DDL}, record_time timestamp, record_key binary, record_value binary",
    "subscribers": "bot_id bigint, chat_id bigint",
    "subscriber_files": "file_id bigint, bot_id bigint, saved_at timestamp, file_text string",
    "bot_commands": (
        "update_id bigint, bot_id bigint, chat_id bigint, sent_at timestamp, message_text string"
    ),
    "send_failures": (
        "bot_id bigint, chat_id bigint, topic string, partition_no int, record_offset bigint, "
        "failed_at timestamp, error_text string"
    ),
    "chat_replies": (
        "bot_id bigint, chat_id bigint, call_no bigint, http_status int, reply_text string"
    ),
}

# Topic names for JSON summaries and plain-text posts.
SUMMARY_TOPIC = "processed-data"
PLAIN_TOPIC = "x-stream-data"

# Composite keys for a topic record, a subscription and a record's delivery to a chat.
RECORD_KEY = ("bot_id", "topic", "partition_no", "record_offset")
CHAT_KEY = ("bot_id", "chat_id")
SEND_KEY = (*RECORD_KEY, "chat_id")

# Sort order for delivering a bot's records to each of its chats.
RECORD_ORDER = ("record_time", "topic", "partition_no", "record_offset")
