"""Column expressions for formatting chat messages and classifying commands and errors."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedflow.functions.strict_json import indented

# Maximum inline message length, in code points after escaping. Longer messages become attachments.
INLINE_LIMIT = 4000
ATTACHMENT_NAME = "event.txt"

# The ampersand must come first to avoid double-escaping the other entities.
HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}

# Case-sensitive error substrings, keyed by cause, that mark a chat as permanently unreachable.
PERMANENT_ERRORS = {"blocked": "bot was blocked", "not_found": "chat not found"}

SIGNUP_COMMAND = "/start"

_UNESCAPED_STRING = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_SUMMARY = (
    rf'\A\{{"timestamp":({_UNESCAPED_STRING}),"summary":({_UNESCAPED_STRING})\}}\z'
)
_INDENTED_SUMMARY = '{\n  "timestamp": $1,\n  "summary": $2\n}'


def escape_html(text: Column) -> Column:
    """Escape HTML special characters."""
    for character, entity in HTML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def readable_json(text: Column) -> Column:
    """Pretty-print JSON with a two-space indent, or return null if it is invalid.

    Plain summaries make up most of the traffic, so they take a regex fast path in the JVM.
    """
    is_plain = text.rlike(_PLAIN_SUMMARY)
    formatted = F.regexp_replace(text, _PLAIN_SUMMARY, _INDENTED_SUMMARY)
    return F.when(is_plain, formatted).otherwise(indented(F.when(~is_plain, text)))


def message_kind(escaped_length: Column) -> Column:
    """Return ``inline`` for lengths up to ``INLINE_LIMIT``, otherwise ``document``."""
    return F.when(escaped_length <= INLINE_LIMIT, "inline").otherwise("document")


def is_signup(message_text: Column) -> Column:
    """Check whether a message is the sign-up command, with or without an argument."""
    return (message_text == SIGNUP_COMMAND) | message_text.startswith(
        f"{SIGNUP_COMMAND} "
    )


def is_permanent_error(error_text: Column) -> Column:
    """Check whether an error means the chat is permanently unreachable. Null for null input."""
    return reduce(operator.or_, map(error_text.contains, PERMANENT_ERRORS.values()))


def classify_failure(error_text: Column) -> Column:
    """Return the matching ``PERMANENT_ERRORS`` key, ``unknown`` for a null error, or ``other``."""
    cause = F.when(error_text.isNull(), "unknown")
    for name, phrase in PERMANENT_ERRORS.items():
        cause = cause.when(error_text.contains(phrase), name)
    return cause.otherwise("other")
