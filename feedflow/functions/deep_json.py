"""Executor-side JSON parsing and serialization with no limit on nesting depth or number length."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

# Python limits string-to-int conversion to a few thousand digits.
_MAX_INT_DIGITS = 600
_WHITESPACE = re.compile(r"[ \t\r\n]*")
_BRACKETS = {list: "[]", dict: "{}"}

# Matches the start of a number that a variant may round: too many digits or too large an exponent.
INEXACT_NUMBER = r"-?(?:[\d.]{39}|[\d.]{17,}+[eE]|[\d.]++[eE][-+]?\d{3})"


@dataclass(frozen=True)
class RawNumber:
    """A JSON number stored as its original literal."""

    digits: str

    def normalized(self) -> str:
        """Normalize the number as a variant would, unless that could lose precision."""
        if re.match(INEXACT_NUMBER, self.digits):
            return self.digits
        if "e" in self.digits.lower():
            return f"{float(self.digits):.16e}"
        return self.digits.rstrip("0").rstrip(".") if float(self.digits) else "0"


def _parse_integer(digits: str) -> int | RawNumber:
    return int(digits) if len(digits) <= _MAX_INT_DIGITS else RawNumber(digits)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def load(text: str, exact: bool = False) -> object:
    """Parse strict JSON. Raises ``ValueError`` only if the input is invalid.

    If ``exact`` is set, non-integer literals become ``RawNumber`` to avoid float rounding.
    """
    decoder = json.JSONDecoder(
        parse_int=_parse_integer,
        parse_float=RawNumber if exact else float,
        parse_constant=_reject_constant,
    )
    try:
        return decoder.decode(text)
    except RecursionError:
        return _load_iteratively(text, decoder)


def is_valid(text: str) -> bool:
    """Check whether ``text`` is exactly one strict JSON value."""
    try:
        load(text)
    except ValueError:
        return False
    return True


def _load_iteratively(text: str, decoder: json.JSONDecoder) -> object:
    """Parse arrays and objects with an explicit stack, delegating scalars to ``decoder``."""
    pos = _WHITESPACE.match(text).end()

    def consume(token: str) -> bool:
        nonlocal pos
        if matched := text.startswith(token, pos):
            pos = _WHITESPACE.match(text, pos + 1).end()
        return matched

    def parse_scalar() -> object:
        nonlocal pos
        value, end = decoder.raw_decode(text, pos)
        pos = _WHITESPACE.match(text, end).end()
        return value

    def require(condition: bool) -> None:
        if not condition:
            raise ValueError(f"Invalid JSON at character {pos}")

    stack: list = [[]]
    while True:
        parent = stack[-1]
        if isinstance(parent, dict):
            require(text.startswith('"', pos))
            key = parse_scalar()
            require(consume(":"))
        value = [] if consume("[") else {} if consume("{") else parse_scalar()
        if isinstance(parent, dict):
            parent[key] = value
        else:
            parent.append(value)
        if type(value) in _BRACKETS and not consume(_BRACKETS[type(value)][1]):
            stack.append(value)
            continue
        while len(stack) > 1 and consume(_BRACKETS[type(stack[-1])][1]):
            stack.pop()
        if len(stack) == 1:
            require(pos == len(text))
            return stack[0][0]
        require(consume(","))


def dump_indented(value: object) -> str:
    """Serialize a parsed value with one member per line and a two-space indent."""
    chunks, stack = [], [(value, "\n")]
    while stack:
        value, indent = stack.pop()
        if indent is None:
            chunks.append(value)
        elif isinstance(value, RawNumber):
            chunks.append(value.digits)
        elif type(value) not in _BRACKETS or not value:
            chunks.append(json.dumps(value, ensure_ascii=False))
        else:
            opening, closing = _BRACKETS[type(value)]
            members = (
                value.items()
                if isinstance(value, dict)
                else [(None, item) for item in value]
            )
            stack.append((indent + closing, None))
            for index, (key, member) in reversed(list(enumerate(members))):
                key_prefix = (
                    "" if key is None else f"{json.dumps(key, ensure_ascii=False)}: "
                )
                prefix = f"{',' if index else opening}{indent}  {key_prefix}"
                stack += [(member, f"{indent}  "), (prefix, None)]
    return "".join(chunks)


def dump_compact(value: object, canonical: bool = False) -> str:
    """Serialize a value parsed with ``exact=True`` as compact JSON.

    The ``canonical`` form is identical for values that differ only in key order, null versus
    missing members, number formatting or string escaping.
    """
    encode = json.JSONEncoder(ensure_ascii=False).encode
    chunks, stack = [], [(iter([("", value)]), "")]
    while stack:
        members, closing = stack[-1]
        for prefix, member in members:
            if isinstance(member, RawNumber):
                chunks += prefix, member.normalized() if canonical else member.digits
            elif type(member) not in _BRACKETS:
                chunks += prefix, encode(member)
            else:
                opening, inner_closing = _BRACKETS[type(member)]
                chunks += prefix, opening
                stack.append((_iter_members(member, canonical, encode), inner_closing))
                break
        else:
            chunks.append(closing)
            stack.pop()
    return escape_surrogates("".join(chunks))


def _iter_members(
    value: list | dict, canonical: bool, encode: Callable
) -> Iterator[tuple[str, object]]:
    """Yield ``(prefix, member)`` for an array or object. The prefix holds any comma and key."""
    if isinstance(value, list):
        entries = (("", element) for element in value)
    else:
        keys = (
            sorted(key for key in value if value[key] is not None)
            if canonical
            else value
        )
        entries = ((f"{encode(key)}:", value[key]) for key in keys)
    for index, (key_prefix, member) in enumerate(entries):
        yield f",{key_prefix}" if index else key_prefix, member


def escape_surrogates(text: str) -> str:
    """Escape lone surrogates, which JSON can represent but UTF-8 cannot encode."""
    return text.encode("utf-8", "backslashreplace").decode("utf-8")
