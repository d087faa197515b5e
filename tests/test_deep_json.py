"""Tests for parsing and serializing JSON of arbitrary nesting depth and length."""

from __future__ import annotations

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedflow.functions import deep_json
from feedflow.functions.strict_json import indented, is_json
from tests.brute_force import drop_nulls
from tests.build import evaluate

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-9, 9) | st.text(max_size=3),
    lambda children: st.lists(children)
    | st.dictionaries(st.text(max_size=2), children),
    max_leaves=10,
)


def outcome(load, text: str):
    try:
        return [load(text)]
    except ValueError:
        return None


@given(JSON_VALUES)
def test_dump_indented_matches_stdlib(value):
    assert deep_json.dump_indented(value) == json.dumps(
        value, indent=2, ensure_ascii=False
    )


@given(JSON_VALUES.map(json.dumps) | st.text('[]{}:, "1', max_size=9))
def test_iterative_parser_matches_stdlib(text):
    actual = outcome(
        lambda raw: deep_json._load_iteratively(raw, json.JSONDecoder()), text
    )
    assert actual == outcome(json.loads, text)


@pytest.mark.parametrize(
    "text", ["[" * 100_000 + "]" * 100_000, "-" + "7" * 5000], ids=len
)
def test_is_json_handles_deep_nesting_and_long_numbers(spark, text):
    assert evaluate(spark, is_json, [text, f"{text}]", None]) == [True, False, False]


def test_indented_preserves_long_integer_precision(spark):
    digits = "7" * 5000
    assert evaluate(spark, indented, [f"[{digits}]"]) == [f"[\n  {digits}\n]"]


@given(JSON_VALUES)
def test_compact_form_is_lossless_and_canonical_form_is_normalized(value):
    def canonicalize(text: str) -> str:
        return deep_json.dump_compact(deep_json.load(text, exact=True), canonical=True)

    compact = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    assert (
        deep_json.dump_compact(deep_json.load(json.dumps(value, indent=1), exact=True))
        == compact
    )
    assert canonicalize(compact) == canonicalize(
        json.dumps(drop_nulls(value), sort_keys=True)
    )
    assert json.loads(canonicalize(compact)) == drop_nulls(value)


def test_canonical_form_handles_deep_nesting():
    text = '{"b":null,"a":[' * 50_000 + "]}" * 50_000
    expected = text.replace('"b":null,', "")
    assert (
        deep_json.dump_compact(deep_json.load(text, exact=True), canonical=True)
        == expected
    )
