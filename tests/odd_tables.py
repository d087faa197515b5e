"""Small test tables covering edge cases that real feeds and bots produce.

All data is synthetic, including the deliberately corrupted texts.
"""

from __future__ import annotations

import json

from tests.build import (
    at,
    make_command,
    make_event,
    make_failure,
    record,
    make_response,
)

_LONG_TEXT = "<" * 1001
_MINUTES_PER_DAY = 24 * 60


def _make_article(
    article_id, title="Rally", symbols=("AAA",), minutes=-5, **extra_fields
) -> dict:
    published_on = None if minutes is None else int(at(minutes).timestamp())
    symbol_list = None if symbols is None else list(symbols)
    return {
        "id": article_id,
        "title": title,
        "symbols": symbol_list,
        "published_on": published_on,
        **extra_fields,
    }


_EVENTS = [
    make_event(1, date="2025-03-01T09:30:00Z", votes=1, category="fork"),
    make_event(
        2, 'Café "v2"\t🚀', " bbb ", "2025-03-01T23:30:00-02:00", category="burn"
    ),
    make_event(3, "", "", "2025-02-30"),
    make_event(4, None, "AAA", "soon", category="fork"),
    make_event(5, _LONG_TEXT, date="2025-03-05 10:00:00.25"),
    make_event(
        6, date="2025-03-05", coins=[None, {"symbol": "aaa"}, {"symbol": "AAA "}]
    ),
    make_event(7, date=None, coins=[]),
    make_event(None, "No id", date="2025"),
    {"id": 8},
    None,
]
_ARTICLES = [
    _make_article(
        1, lang="en", url="https://a.example/1?x", publisher="a", sentiment="positive"
    ),
    _make_article(
        2, "  RALLY ", [" aaa", "AAA", "bbb", None, ""], lang="EN", publisher="b"
    ),
    _make_article(
        3,
        "Other",
        ["BBB", "CCC", "AAA"],
        -_MINUTES_PER_DAY,
        url="https://a.example/1#y",
        sentiment="odd",
    ),
    _make_article(4, None, None, None, url="?only-a-query", text="No title at all"),
    _make_article(5, "", [None], lang="de", url="", sentiment="negative"),
    _make_article(None),
    None,
]


def _make_news_response(
    response_id: int, payload, minutes: float = 0, **overrides
) -> dict:
    defaults = dict(api_name="news", endpoint="articles/list", feed_id=2)
    return make_response(response_id, payload, minutes, **{**defaults, **overrides})


def _make_snapshot(
    snapshot_id: int, minutes: float, run: float = 2, feed_id: int = 1, **payload_fields
) -> dict:
    timestamps = dict(fetched_at=at(minutes), processed_time=at(minutes + run))
    return dict(
        snapshot_id=snapshot_id, feed_id=feed_id, **timestamps, **payload_fields
    )


def _make_post_line(
    line_id: int, post_id, text="$aaa", minutes: float = 0, age: float = 0, **overrides
) -> dict:
    created_at = at(minutes - age).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    post = {
        "id": post_id,
        "text": text,
        "author_id": "ann",
        "created_at": created_at,
        **overrides,
    }
    return _make_raw_line(line_id, json.dumps({"data": post}), minutes)


def _make_raw_line(line_id: int, text: str | None, minutes: float = 0) -> dict:
    return dict(
        line_id=line_id, stream_id=line_id % 2, received_at=at(minutes), raw_line=text
    )


_SUMMARY_FIELDS = dict(topic="processed-data")
_QUERY_PARAMS = [
    {"name": "q", "value": "a b*~é&"},
    None,
    {"name": "skipped"},
    {"name": "", "value": ""},
]

TABLES = {
    "feed_requests": [
        dict(
            feed_id=1,
            api_name="calendar",
            endpoint="events",
            url="https://c.example/?a=1",
            params=_QUERY_PARAMS,
        ),
        dict(
            feed_id=2,
            api_name="news",
            endpoint="articles/list",
            url="https://n.example",
            params=[],
        ),
        dict(feed_id=9, api_name="news", endpoint="never", url="https://n.example/x"),
    ],
    "feed_responses": [
        make_response(1, {"page": 1, "source": "a", "body": _EVENTS}, elapsed_ms=5),
        make_response(1, {"page": 1, "source": "a", "body": _EVENTS}, elapsed_ms=5),
        make_response(
            2, json.dumps({"body": _EVENTS, "source": "b", "page": 1}, indent=1), 0.001
        ),
        make_response(
            3, {"page": 1, "body": _EVENTS[::-1], "extra": {"deep": [[1.5]]}}, 1
        ),
        make_response(
            4,
            {"body": [make_event(1, "Renamed", source="x"), make_event(20)]},
            2 * _MINUTES_PER_DAY,
        ),
        make_response(
            5,
            {"body": [make_event(1, "Renamed", source="y"), make_event(20)]},
            2 * _MINUTES_PER_DAY + 1,
        ),
        make_response(6, {"body": []}, 2),
        make_response(7, {"body": None, "page": None}, 3),
        make_response(8, {"error": {"code": 1}}, 4),
        make_response(9, {"body": [{"id": "7"}]}, 5),
        make_response(10, {"body": [{"title": {"en": 5}}]}, 6),
        make_response(11, {"body": "none"}, 7),
        make_response(12, '{"body": []} {"body": []}', 8),
        make_response(13, '{"body": [', 9),
        make_response(14, " \n", 10),
        make_response(15, None, 11, http_status=204),
        make_response(16, "null", 12),
        make_response(17, [1], 13),
        make_response(18, {}, 14, http_status=429),
        make_response(19, None, 15, http_status=None, error_text="timed out"),
        make_response(
            20,
            {"body": [make_event(2, "Too early")]},
            -_MINUTES_PER_DAY,
            feed_id=3,
            endpoint="007",
        ),
        _make_news_response(30, {"source": "a", "articles": _ARTICLES}, -60),
        _make_news_response(
            31, {"source": "a", "articles": _ARTICLES, "notice": None}, -59
        ),
        _make_news_response(
            32, {"source": "a", "articles": _ARTICLES, "notice": {"left": 1}}, -58
        ),
        _make_news_response(
            33,
            {
                "articles": [
                    _make_article(1, "Edited"),
                    _make_article(40),
                    _make_article(40, "Twice"),
                ]
            },
            2 * _MINUTES_PER_DAY - 1,
        ),
        _make_news_response(34, {"source": 5, "articles": [{"id": "x"}, 3]}, 20),
        _make_news_response(35, {"articles": {"id": 1}}, 21),
        _make_news_response(36, "<html>", 22, http_status=500),
        make_response(
            37,
            {"anything": [1, "a"]},
            23,
            api_name="prices",
            endpoint="a b/c=d",
            feed_id=4,
        ),
    ],
    "calendar_snapshots": [
        _make_snapshot(1, 0, page=1, body=_EVENTS),
        _make_snapshot(1, 0, page=1, body=_EVENTS),
        _make_snapshot(1, 0, run=4, page=1, body=_EVENTS),
        _make_snapshot(2, 0, feed_id=2, page=1, body=_EVENTS),
        _make_snapshot(
            3,
            10,
            body=[
                make_event(1, date="2025-03-04"),
                make_event(1, date="2025-03-02"),
                make_event(9),
            ],
        ),
        _make_snapshot(
            4,
            20,
            body=[
                make_event(9, date="2025-03-06"),
                make_event(1, date="2025-03-01T09:30:00Z"),
            ],
        ),
        _make_snapshot(5, 25, body=[]),
        _make_snapshot(6, 26, body=None),
    ],
    "news_snapshots": [
        _make_snapshot(1, 0, source="a", articles=_ARTICLES),
        _make_snapshot(1, 0, source="a", articles=_ARTICLES),
        _make_snapshot(
            2,
            5,
            articles=[
                _make_article(6, "other", minutes=0, lang="fr"),
                _make_article(7, minutes=0),
            ],
        ),
        _make_snapshot(3, 70, articles=None),
    ],
    "flat_events": [{**item, "processed_time": at()} for item in _EVENTS * 2 if item],
    "post_lines": [
        _make_post_line(1, "a", "$aaa $AAA $bbb2, $5 #Tag #tag_2"),
        _make_post_line(1, "a", "$aaa $AAA $bbb2, $5 #Tag #tag_2"),
        _make_post_line(2, "a", "edited $ccc", 1, age=1),
        _make_post_line(3, "b", minutes=30, reply_to="a", author_id="bob"),
        _make_post_line(4, "c", minutes=30, reply_to="b"),
        _make_post_line(5, "d", "", 60.001, reply_to="unknown"),
        _make_post_line(6, "e", minutes=90, age=60, reply_to="f", author_id="cat"),
        _make_post_line(7, "f", minutes=91, age=60.001, reply_to="e", author_id="bob"),
        _make_post_line(8, "g", minutes=-1, age=-5, reply_to="g", author_id=7),
        _make_post_line(
            9, "h", "é\n$AAA", _MINUTES_PER_DAY - 5, created_at="just now", reply_to="e"
        ),
        _make_post_line(10, 11),
        _make_post_line(11, "i", None),
        _make_raw_line(12, None),
        _make_raw_line(13, " \r"),
        _make_raw_line(14, '{"data":{"id":"j","text":"cut'),
        _make_raw_line(15, '{"data":{"id":"k","text":"x"}} trailing'),
        _make_raw_line(16, '[{"data":{"id":"l","text":"x"}}]'),
    ],
    "topic_records": [
        record(0, b'{"b":1}'),
        record(0, b'{"b":1}'),
        record(1, b""),
        record(2, None),
        record(3, b"\xc0\xaf"),
        record(4, b"\xed\xa0\x80"),
        record(7, b"&" * 800),
        record(8, b"&" * 801, 7),
        record(2**40, b'{"b":1}', 12),
        record(
            0, b'{"a":1,"b":[],"a":1.50,"c":"\\u00e9\\u001f"}', 7, **_SUMMARY_FIELDS
        ),
        record(
            1, '{"timestamp":"soon","summary":"$1 — é"}'.encode(), 9, **_SUMMARY_FIELDS
        ),
        record(2, b"NaN", 20, **_SUMMARY_FIELDS),
        record(0, bot_id=2),
    ],
    "subscribers": [(1, 10), (1, 9), (1, -3), (1, 11), (1, 11), (3, 10)],
    "subscriber_files": [
        (1, 1, at(), "[1, 2]"),
        (2, 1, at(), '{"subscribers": [7, 7.0, " +7 ", -3.7, 1e2, "x", 8, null, [1]]}'),
        (3, 2, at(), "[5]"),
        (4, 2, at(1), "[5"),
        (5, 3, at(), '[9223372036854775807, 9223372036854775808, true, "12.5", "4"]'),
        (6, 4, at(), None),
        (7, 5, at(), "{}"),
        (8, 6, at(), "[]"),
        (9, 7, at(), '"[1]"'),
    ],
    "bot_commands": [
        make_command(1, 20, 1),
        make_command(1, 20, 1),
        make_command(2, 20, 2, "/start now"),
        make_command(3, 10, 7),
        make_command(4, 21, 8),
        make_command(5, 21, _MINUTES_PER_DAY + 8),
        make_command(6, None, 1),
        make_command(7, 22, 1, "/START"),
        make_command(8, 22, 1, "/started"),
        make_command(9, 9, 1, None),
        make_command(10, 23, 3 * _MINUTES_PER_DAY),
    ],
    "send_failures": [
        make_failure(10, 1, minutes=1),
        make_failure(10, 1, minutes=1),
        make_failure(10, 8, "timeout", 17),
        make_failure(9, 0, None, 10.001),
        make_failure(9, 0, "Chat Not Found", 11),
        make_failure(9, 3, "timeout", 3),
        make_failure(11, 7, "timeout", 6),
        make_failure(11, 7, "chat not found", 7),
        make_failure(21, 99, minutes=8),
        make_failure(20, 0, minutes=2 * _MINUTES_PER_DAY),
        make_failure(77, 0),
    ],
    "chat_replies": [
        *[(1, 9, call_no, 429, "Too many requests") for call_no in range(2, 8)],
        (1, 9, 8, 200, '{"ok":true,"result":{"message_id":4,"text":"chat not found"}}'),
        (
            1,
            10,
            1,
            429,
            '{"ok":false,"description":"wait","parameters":{"retry_after":3000}}',
        ),
        (1, 10, 3, 200, '{"ok":false,"description":"bot was \\u0062locked"}'),
        (1, 10, 3, 200, '{"ok":false,"description":"bot was \\u0062locked"}'),
        (1, 11, 1, None, None),
        (1, 11, 2, 200, '{"ok":true,"res'),
        (1, 11, 3, 502, None),
        (1, 11, 4, 400, '{"ok":false,"description":"Chat Not Found"}'),
        (1, 77, 1, 403, "chat not found"),
    ],
}
