"""Row-by-row reference implementations of queries that SQL cannot express, for small datasets."""

from __future__ import annotations

import html
import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter

from feedflow.plans.sql import relation, load_query_sql
from tests.compare import run_query

RECORD_KEY = ("bot_id", "topic", "partition_no", "record_offset")
ORDER_COLUMNS = ("record_time", "topic", "partition_no", "record_offset")


def drop_nulls(value):
    if isinstance(value, dict):
        return {
            key: drop_nulls(item) for key, item in value.items() if item is not None
        }
    return [drop_nulls(item) for item in value] if isinstance(value, list) else value


def _select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def _build_messages(database) -> list[dict]:
    """Render and package the decodable records, and return them in send order."""
    messages = []
    for row in run_query(
        database, "SELECT DISTINCT * EXCLUDE (record_key) FROM topic_records"
    ):
        try:
            text = row["record_value"].decode("utf-8")
        except (AttributeError, UnicodeDecodeError):
            continue
        reformatted = False
        if row["topic"] != "x-stream-data":
            try:
                value = json.loads(text, parse_constant=int)
                text, reformatted = (
                    json.dumps(value, indent=2, ensure_ascii=False),
                    True,
                )
            except ValueError:
                pass
        escaped = html.escape(text)
        is_inline = len(escaped) <= 4000
        row.update(
            text=text,
            reformatted=reformatted,
            escaped_length=len(escaped),
            kind="inline" if is_inline else "document",
            html=f"<pre>{escaped}</pre>" if is_inline else None,
            file_name=None if is_inline else "event.txt",
            file_bytes=None if is_inline else text.encode(),
        )
        messages.append(row)
    return sorted(messages, key=itemgetter(*ORDER_COLUMNS))


def _load_members(database) -> dict[int, set[int]]:
    members = defaultdict(set)
    for row in run_query(database, "FROM subscribers"):
        members[row["bot_id"]].add(row["chat_id"])
    return members


def _simulate_sends(
    database, commands: list[dict]
) -> tuple[list[dict], dict[int, set[int]]]:
    """Replay messages and sign-ups in time order, and return the sends and final members."""
    errors = defaultdict(list)
    for row in run_query(database, "FROM send_failures"):
        errors[itemgetter(*RECORD_KEY, "chat_id")(row)].append(row["error_text"] or "")
    members, sends = _load_members(database), []
    timeline = [(row["sent_at"], row) for row in commands]
    timeline += [(row["record_time"], row) for row in _build_messages(database)]
    for _, row in sorted(timeline, key=itemgetter(0)):
        chats = members[row["bot_id"]]
        if "sent_at" in row:
            chats.add(row["chat_id"])
            continue
        for chat_id in sorted(chats):
            send_errors = errors[(*itemgetter(*RECORD_KEY)(row), chat_id)]
            status = "failed" if send_errors else "delivered"
            if any(
                "bot was blocked" in text or "chat not found" in text
                for text in send_errors
            ):
                status = "removed"
                chats.remove(chat_id)
            sends.append(
                {
                    **_select_fields(row, *RECORD_KEY, "kind"),
                    "chat_id": chat_id,
                    "status": status,
                }
            )
    return sends, members


def render_topic_messages(database) -> list[dict]:
    return [
        _select_fields(row, *RECORD_KEY, "reformatted", "text")
        for row in _build_messages(database)
    ]


def package_chat_messages(database) -> list[dict]:
    content_fields = ("escaped_length", "kind", "html", "file_name", "file_bytes")
    return [
        _select_fields(row, *RECORD_KEY, *content_fields)
        for row in _build_messages(database)
    ]


def relay_messages(database) -> list[dict]:
    return _simulate_sends(database, [])[0]


def _classify_reply(reply: dict | None) -> tuple[str, str]:
    """Return the delivery status and response summary for a recorded reply."""
    if reply is None or reply["http_status"] is None:
        return ("failed", "no answer") if reply else ("delivered", "200 OK")
    status = reply["http_status"]
    body = _parse_json_object(reply["reply_text"]) or {}
    if status < 400 and body.get("ok", True):
        id_suffix = (
            f", message {body['result']['message_id']}" if "result" in body else ""
        )
        return "delivered", f"{status} OK{id_suffix}"
    summary = f"{status} {body.get('description', reply['reply_text'] or '')}"
    if 429 in (status, body.get("error_code")):
        return "limited", summary
    return (
        "removed" if re.search("bot was blocked|chat not found", summary) else "failed"
    ), summary


def deliver_to_chat_service(database) -> list[dict]:
    get_key = itemgetter("bot_id", "chat_id", "call_no")
    replies = {get_key(row): row for row in run_query(database, "FROM chat_replies")}
    members = _load_members(database)
    call_counts = Counter()
    sends = []
    for row in _build_messages(database):
        for chat_key in [
            (row["bot_id"], chat_id) for chat_id in members[row["bot_id"]]
        ]:
            for _ in range(5):
                call_counts[chat_key] += 1
                status, summary = _classify_reply(
                    replies.get((*chat_key, call_counts[chat_key]))
                )
                if status != "limited":
                    break
            if status == "removed":
                members[row["bot_id"]].remove(chat_key[1])
            send = _select_fields(row, *RECORD_KEY, "record_time", "kind") | {
                "chat_id": chat_key[1]
            }
            sends.append(
                send
                | {"status": status.replace("limited", "failed"), "answer": summary}
            )
    return sends


def stream_relay_outbox(database) -> list[dict]:
    messages_by_bot = defaultdict(list)
    for row in _build_messages(database):
        messages_by_bot[row["bot_id"]].append(row)
    return [
        {
            **chat,
            "inline_messages": sum(row["kind"] == "inline" for row in messages),
            "documents": sum(row["kind"] == "document" for row in messages),
            "last_record_time": messages[-1]["record_time"],
        }
        for chat in run_query(database, "SELECT DISTINCT * FROM subscribers")
        if (messages := messages_by_bot[chat["bot_id"]])
    ]


def stream_bot_with_signups(database) -> list[dict]:
    signups = run_query(database, relation("signups"))
    sends, members = _simulate_sends(database, signups)
    counts = Counter(itemgetter("bot_id", "chat_id", "status")(send) for send in sends)
    all_chat_keys = {
        (row["bot_id"], row["chat_id"])
        for row in signups + run_query(database, "FROM subscribers")
    }
    return [
        {
            "bot_id": bot_id,
            "chat_id": chat_id,
            "delivered": counts[bot_id, chat_id, "delivered"],
            "failed": counts[bot_id, chat_id, "failed"]
            + counts[bot_id, chat_id, "removed"],
            "removals": counts[bot_id, chat_id, "removed"],
            "active": chat_id in members[bot_id],
        }
        for bot_id, chat_id in all_chat_keys
    ]


def daily_event_digest(database) -> list[dict]:
    event_lines = sorted(
        run_query(database, relation("event_lines")), key=itemgetter("day", "line")
    )
    digest = []
    for day, rows in groupby(event_lines, itemgetter("day")):
        messages: list[list[str]] = []
        for line in map(itemgetter("line"), rows):
            if messages and len(html.escape("\n".join([*messages[-1], line]))) <= 4000:
                messages[-1].append(line)
            else:
                messages.append([line])
        for message_no, lines in enumerate(messages, 1):
            text = "\n".join(lines)
            kind = "inline" if len(html.escape(text)) <= 4000 else "document"
            content = {"line_count": len(lines), "kind": kind, "text": text}
            digest.append({"event_day": day, "message_no": message_no, **content})
    return digest


def page_rank(edges: set[tuple], iterations: int) -> dict:
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in edges)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        contributions = defaultdict(float)
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes)
            + 0.85 * (contributions[node] + dangling_mass / len(nodes))
            for node in nodes
        }
    return scores


def author_influence_rank(database) -> list[dict]:
    edges = {
        (row["source"], row["target"])
        for row in run_query(database, relation("reply_edges"))
    }
    replier_counts = Counter(target for _, target in edges)
    return [
        {"author_id": author, "repliers": replier_counts[author], "score": score}
        for author, score in page_rank(edges, 20).items()
    ]


def _get_string_at_path(value, *path):
    """Return the string at a path of dict keys and list indices (0 only), or None."""
    for segment in path:
        if isinstance(value, dict) and isinstance(segment, str):
            value = value.get(segment)
        else:
            value = (
                value[0] if segment == 0 and isinstance(value, list) and value else None
            )
    return value if isinstance(value, str) else None


def _parse_utc_date(text: str | None) -> str | None:
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    try:
        timestamp = datetime.fromisoformat(
            text if re.fullmatch(pattern, text or "") else ""
        )
    except ValueError:
        return None
    return str(
        (timestamp.astimezone(timezone.utc) if timestamp.tzinfo else timestamp).date()
    )


def _parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def publish_undeclared_calendars(database) -> list[dict]:
    sql_template = "SELECT payload FROM {} WHERE http_status < 400"
    union_sql = " UNION ".join(
        map(sql_template.format, ["feed_responses", "other_responses"])
    )
    values = set()
    for row in run_query(database, union_sql):
        body = (_parse_json_object(row["payload"]) or {}).get("body")
        for event in body if isinstance(body, list) else []:
            date, title = _get_string_at_path(event, "date_event"), _get_string_at_path(
                event, "title", "en"
            )
            symbol = _get_string_at_path(event, "coins", 0, "symbol")
            label = None if None in (title, symbol) else f"{title} ({symbol})"
            summary = " — ".join(
                part for part in (_parse_utc_date(date), label) if part is not None
            )
            message = drop_nulls({"timestamp": date, "summary": summary})
            values.add(json.dumps(message, ensure_ascii=False, separators=(",", ":")))
    return [{"topic": "processed-data", "value": value} for value in values]


def stream_publish_lake(database) -> list[dict]:
    declared_messages = run_query(database, load_query_sql("publish_event_summaries"))
    all_messages = declared_messages + publish_undeclared_calendars(database)
    return list({row["value"]: row for row in all_messages}.values())


def backfill_raw_archive(database) -> list[dict]:
    polls = sorted(
        run_query(database, relation("polls")),
        key=itemgetter("fetched_at", "response_id"),
    )
    usable = (
        row
        for row in polls
        if row["document"] and row["api_name"] in ("calendar", "news")
    )
    archive = {row["object_key"]: row for row in usable}
    fetch_times_by_key = defaultdict(list)
    for row in archive.values():
        if (envelope := _parse_json_object(row["document"])) is not None:
            if row["api_name"] == "calendar":
                envelope.pop("source", None)
            content = json.dumps(drop_nulls(envelope), sort_keys=True)
            dedup_key = (row["api_name"], row["endpoint"], row["hour_path"], content)
            fetch_times_by_key[dedup_key].append(
                row["fetched_at"].replace(microsecond=0)
            )
    latest_hour = max(row["hour_path"] for row in archive.values())
    return [
        dict(run_no=run_no, api_name=api_name, endpoint=endpoint, hour_path=hour)
        | dict(first_fetched_at=min(fetch_times), files=len(fetch_times))
        for (api_name, endpoint, hour, _), fetch_times in fetch_times_by_key.items()
        for run_no in ((1, 2) if hour == latest_hour else (1,))
    ]


def recover_subscriber_files(database) -> list[dict]:
    latest_save_sql = (
        "SELECT bot_id, max(saved_at) AS saved_at FROM subscriber_files GROUP BY bot_id"
    )
    saved_at = {
        row["bot_id"]: row["saved_at"] for row in run_query(database, latest_save_sql)
    }
    before = defaultdict(set, {bot_id: set() for bot_id in saved_at})
    for row in run_query(database, relation("saved_chats")):
        before[row["bot_id"]].add(row["chat_id"])
    after = defaultdict(set, {bot_id: set(chats) for bot_id, chats in before.items()})
    changes = [
        (row[time_column], removed, row["bot_id"], row["chat_id"])
        for name, time_column, removed in [
            ("signups", "sent_at", False),
            ("removals", "failed_at", True),
        ]
        for row in run_query(database, relation(name))
    ]
    for changed_at, removed, bot_id, chat_id in sorted(changes):
        if changed_at >= saved_at.get(bot_id, changed_at):
            (after[bot_id].discard if removed else after[bot_id].add)(chat_id)
    return [
        dict(
            bot_id=bot_id,
            subscriber_count=len(chats),
            added=len(chats - before[bot_id]),
        )
        | dict(
            dropped=len(before[bot_id] - chats),
            file_text=json.dumps(sorted(chats), indent=2),
        )
        for bot_id, chats in after.items()
    ]


REFERENCE_MODELS = {
    model.__name__: model
    for model in (
        render_topic_messages,
        package_chat_messages,
        relay_messages,
        deliver_to_chat_service,
        stream_relay_outbox,
        stream_bot_with_signups,
        daily_event_digest,
        author_influence_rank,
        publish_undeclared_calendars,
        stream_publish_lake,
        backfill_raw_archive,
        recover_subscriber_files,
    )
}
