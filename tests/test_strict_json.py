"""Tests for strict JSON parsing, schema checks and formatting. Malformed inputs are synthetic."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedflow.functions import strict_json
from feedflow.functions.chat import readable_json
from tests.brute_force import drop_nulls
from tests.build import evaluate, frame

FEW_LARGE_EXAMPLES = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)

_SCALARS = (
    st.none() | st.booleans() | st.integers(-(2**62), 2**62) | st.text(max_size=6)
)
_KEYS = st.sampled_from(["id", "ID", "name", "items", "x", '":null', "a b", "é"])
JSON_VALUES = st.recursive(
    _SCALARS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(_KEYS, inner, max_size=3),
)


def test_parse_strict_requires_exactly_one_valid_json_value(spark):
    valid = [
        "{}",
        " 1 ",
        "null",
        '"]"',
        '{"a":1,"a":2}',
        "[1,\n2]\r\n",
        "1e999",
        "9" * 50,
    ]
    invalid = [
        None,
        "",
        " ",
        "{} {}",
        "{},{}",
        "{}]",
        "1,2]",
        "1,0] x",
        "{} x",
        "[1,]",
        "{'a':1}",
    ]
    invalid += ["NaN", "Infinity", "01", "+1", '"a\tb"', '{"a":', "/**/1", "﻿1", "nul"]
    actual = evaluate(
        spark, lambda text: strict_json.parse_strict(text).isNotNull(), valid + invalid
    )
    assert dict(zip(valid + invalid, actual)) == {
        text: text in valid for text in valid + invalid
    }


def test_typed_extraction_does_not_coerce_and_uses_last_duplicate_key(spark):
    texts = [
        '{"a":"1"}',
        '{"a":1}',
        '{"a":1.0}',
        '{"a":true}',
        '{"a":[1]}',
        '{"a":1,"a":"é"}',
    ]

    def extract_typed(text):
        document = strict_json.parse_strict(text)
        integer = strict_json.extract_integer(document, "$.a").cast("string")
        return F.array(strict_json.extract_string(document, "$.a"), integer)

    nulls = [None, None]
    assert evaluate(spark, extract_typed, texts) == [
        ["1", None],
        [None, "1"],
        *[nulls] * 3,
        ["é", None],
    ]


def _matches_shape(value, shape) -> bool:
    if value is None:
        return True
    if isinstance(shape, dict):
        return isinstance(value, dict) and all(
            _matches_shape(value.get(k), v) for k, v in shape.items()
        )
    if isinstance(shape, list):
        return isinstance(value, list) and all(
            _matches_shape(item, shape[0]) for item in value
        )
    return type(value) is shape


@FEW_LARGE_EXAMPLES
@given(values=st.lists(JSON_VALUES, min_size=40, max_size=40))
def test_matches_schema_agrees_with_reference_implementation(spark, values):
    shape = {"id": int, "items": [{"id": int, "name": str}]}
    schema = StructType.fromDDL(
        "id bigint, items array<struct<id bigint, name string>>"
    )
    documents = [
        *values,
        *({"items": [{"id": 1, "name": "a"}, value]} for value in values),
        *({"id": 1, "items": [{"name": value, "x": [value]}]} for value in values),
        {"items": [{"ID": "text"}, {"id": "text"}]},
        {"id": 1.0},
        {"id": 2**63},
    ]
    raw_df = frame(spark, "n int, text string", enumerate(map(json.dumps, documents)))
    parsed_df = raw_df.withColumn("document", strict_json.parse_strict(F.col("text")))
    actual = dict(
        parsed_df.select("n", strict_json.matches_schema("document", schema)).collect()
    )
    expected = [_matches_shape(document, shape) for document in documents[:-1]] + [
        False
    ]
    assert [actual[n] for n in range(len(documents))] == expected


@FEW_LARGE_EXAMPLES
@given(values=st.lists(JSON_VALUES, min_size=40, max_size=40))
def test_canonical_json_normalizes_only_formatting_and_null_fields(spark, values):
    values = [
        *values,
        {"a": "x,", ":null": 1},
        {"a": None, "b": None},
        {"a": '\\"' * 20_000},
    ]

    def canonicalize(texts):
        return evaluate(
            spark,
            lambda t: strict_json.to_canonical_json(strict_json.parse_strict(t)),
            texts,
        )

    canonical = canonicalize([json.dumps(value, indent=1) for value in values])
    reformatted = [
        json.dumps(drop_nulls(v), sort_keys=True, ensure_ascii=False) for v in values
    ]
    assert canonical == canonicalize(reformatted)
    assert [json.loads(text) for text in canonical] == [
        drop_nulls(value) for value in values
    ]


def test_readable_json(spark):
    cases = {
        '{"b":1,"a":"\\u00e9","b":[]}': '{\n  "b": [],\n  "a": "é"\n}',
        "[1.50,1e3,12345678901234567890123]": "[\n  1.5,\n  1000.0,\n  12345678901234567890123\n]",
        '"\\u001F\\/\\ud800"': '"\\u001f/\\ud800"',
        '{"timestamp":"$1","summary":"\\"b"}': '{\n  "timestamp": "$1",\n  "summary": "\\"b"\n}',
        '{"timestamp":"$2","summary":"{ — 🚀"}': '{\n  "timestamp": "$2",\n  "summary": "{ — 🚀"\n}',
        '{"timestamp":"","summary":"a\nb"}': None,
        "NaN": None,
        "[" * 100_000: None,
        "": None,
    }
    assert evaluate(spark, readable_json, cases) == list(cases.values())


def test_typed_paths_includes_all_nested_values(spark):
    [valid_result, malformed_result] = evaluate(
        spark, strict_json.typed_paths, ['{"\\u0041":[1,null,{"b":true}]}', "{"]
    )
    assert malformed_result is None
    assert {(entry["path"], entry["json_type"]) for entry in valid_result} == {
        ("$", "object"),
        ("$.A", "array"),
        ("$.A[]", "number"),
        ("$.A[]", "null"),
        ("$.A[]", "object"),
        ("$.A[].b", "boolean"),
    }
