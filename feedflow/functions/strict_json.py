"""Strict JSON (RFC 8259) parsing and validation using Spark's variant type.

``from_json`` is too permissive to validate a feed: it ignores trailing content and coerces any
number or object into a string field.

Valid JSON that exceeds Spark's parser limits is handled by ``large_json``.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StructField, StructType

from feedflow.functions import deep_json, large_json

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Matches null members in compact JSON. The last alternative captures all other strings, so text
# inside a string that resembles a null member is preserved.
_NULL_MEMBERS = rf"(?:,{_STRING}:null)|(?<=\{{)(?:{_STRING}:null,?)++|({_STRING})"

_NUMBER = r"[-\d][-+.\deE]*+"
_INEXACT = deep_json.INEXACT_NUMBER
_NEXT_INEXACT = rf'\G((?:[^"\d-]++|{_STRING}|(?!{_INEXACT}){_NUMBER})*+)({_NUMBER})'

_MAX_PARSER_DEPTH = 1000

# Random sentinel that is not expected to appear in any input.
_NUMBER_MARKER = uuid.uuid4().hex

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def parse_strict(text: Column) -> Column:
    """Parse ``text`` as a variant. Null unless it is a single JSON value within Spark's limits."""
    # The variant parser stops after the first value. To detect trailing content, wrap the input in
    # an array and check that the sentinel is the second element.
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_NUMBER_MARKER}"]'))
    is_single_value = F.get_json_object(wrapped, "$[1]") == _NUMBER_MARKER
    return F.when(is_single_value & _is_shallow(text), F.try_parse_json(text))


def parse_valid(text: Column) -> Column:
    """Parse like :func:`parse_strict`, assuming ``text`` is a single JSON value."""
    return F.when(_is_shallow(text), F.try_parse_json(text))


def _is_shallow(text: Column) -> Column:
    """Check whether the JSON nesting depth is less than half the parser's limit.

    Spark's variant functions are recursive and overflow the stack near that limit, which kills the
    executor. The depth probe only runs on input with enough brackets to be too deep.
    """
    size = F.octet_length(text)
    depth_limit = _MAX_PARSER_DEPTH // 2
    num_brackets = size - F.octet_length(
        F.replace(F.replace(text, F.lit("{")), F.lit("["))
    )
    probe = F.concat(
        F.lit('{"":' + "[" * depth_limit), text, F.lit("]" * depth_limit + "}")
    )
    return (
        (size < 2 * depth_limit)
        | (num_brackets < depth_limit)
        | F.json_object_keys(probe).isNotNull()
    )


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value of any size. False for null input."""
    # The parse expression may only be referenced once, so success is encoded as null and failure
    # as a payload for the Python fallback.
    fallback_payload = F.coalesce(
        large_json.get_oversized_payload(text, F.lit(None)), F.lit(b"")
    )
    return large_json.is_valid_or_null(
        F.when(parse_strict(text).isNull(), fallback_payload)
    )


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only JSON whitespace."""
    return text.isNull() | text.rlike(r"\A[ \t\r\n]*+\z")


def starts_with_object(text: Column) -> Column:
    """Check whether ``text`` starts with an opening brace, ignoring leading whitespace."""
    return text.rlike(r"\A[ \t\r\n]*+\{")


def extract_string(document: Column, path: str) -> Column:
    """Return the value at ``path`` if it is a JSON string, otherwise null."""
    # Every JSON value casts to string, but only strings cast to binary.
    return F.try_variant_get(document, path, "binary").cast("string")


def extract_string_fields(document: Column, schema: DataType) -> Column:
    """Cast a variant to a nested struct of strings. Non-string values become null."""

    def to_binary_schema(data_type: DataType) -> DataType:
        if isinstance(data_type, StructType):
            return StructType(
                [StructField(f.name, to_binary_schema(f.dataType)) for f in data_type]
            )
        return BinaryType()

    return document.try_cast(to_binary_schema(schema)).cast(schema)


def extract_integer(document: Column, path: str) -> Column:
    """Return the value at ``path`` if it is a JSON integer that fits in 64 bits, otherwise null."""
    value = F.try_variant_get(document, path, "variant")
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def matches_schema(variant_col: str, schema: DataType) -> Column:
    """Check that each ``schema`` field in a variant is missing, null or of the expected type."""
    # Fast path: matching the inferred schema handles nearly all documents at a tenth of the cost of
    # checking each value. It has no false positives, and the rest fall back to the full check.
    is_fast_match = F.schema_of_variant(variant_col).rlike(
        rf"\A{_build_type_pattern(schema)}\z"
    )
    return is_fast_match | F.expr(_build_schema_check_sql(variant_col, schema))


def _build_type_pattern(schema: DataType) -> str:
    if isinstance(schema, StructType):
        members = [
            rf"\Q{field.name}\E: {_build_type_pattern(field.dataType)}"
            for field in schema
        ]
        names = "|".join(rf"\Q{name}\E" for name in schema.names)
        undeclared_scalar = rf"(?!(?i:{names}):)\w+: [A-Z]++(?:\(\d+,\d+\))?"
        pattern = (
            rf"OBJECT<(?:(?:{'|'.join(members)}|{undeclared_scalar})(?:, |(?=>)))*+>"
        )
    elif isinstance(schema, ArrayType):
        pattern = f"ARRAY<{_build_type_pattern(schema.elementType)}>"
    else:
        pattern = schema.simpleString().upper()
    return f"(?:VOID|{pattern})"


def _build_schema_check_sql(value: str, schema: DataType, depth: int = 0) -> str:
    """Build a SQL predicate that recursively validates the variant ``value`` against ``schema``."""
    lambda_var = f"_level{depth}"
    if isinstance(schema, StructType):
        fields_ddl = ", ".join(f"`{name}` variant" for name in schema.names)
        checks = [
            _build_schema_check_sql(f"{lambda_var}.`{f.name}`", f.dataType, depth + 1)
            for f in schema
        ]
        struct_check = " AND ".join([f"{lambda_var} IS NOT NULL", *checks])
        predicate = f"forall(array(try_cast({value} AS struct<{fields_ddl}>)), {lambda_var} -> {struct_check})"
    elif isinstance(schema, ArrayType):
        element_check = _build_schema_check_sql(
            lambda_var, schema.elementType, depth + 1
        )
        predicate = f"forall(try_cast({value} AS array<variant>), {lambda_var} -> {element_check})"
    else:
        predicate = f"schema_of_variant({value}) = '{schema.simpleString().upper()}'"
    return f"({value} IS NULL OR is_variant_null({value}) OR ({predicate}) IS TRUE)"


def to_canonical_json(document: Column) -> Column:
    """Serialize a variant to canonical JSON for equality comparison.

    Differences in key order, whitespace, escaping and null versus missing members are ignored.
    """
    return F.regexp_replace(F.to_json(document), _NULL_MEMBERS, "$1")


def parse_lossless(text: Column) -> Column:
    """Parse valid JSON into a variant for comparison without losing numeric precision.

    Numbers that would be rounded become tagged strings. Returns null if there are no such numbers,
    which is nearly always the case.
    """
    quoted = F.regexp_replace(text, _NEXT_INEXACT, r'$1"\\u0000$2"')
    return F.when(quoted != text, F.try_parse_json(quoted))


def _indent(text: str) -> str | None:
    try:
        return deep_json.escape_surrogates(
            deep_json.dump_indented(deep_json.load(text))
        )
    except ValueError:
        return None


def indented(text: Column) -> Column:
    """Pretty-print JSON with one member per line and a two-space indent. Null if it is invalid.

    This uses a Python UDF because Spark's serializers sort keys or use different spacing.
    """

    @F.arrow_udf("string")
    def indent_json(texts: pa.Array) -> pa.Array:
        results = [
            None if text is None else _indent(text) for text in texts.to_pylist()
        ]
        return pa.array(results, pa.string())

    return indent_json(text)


def _extract_typed_paths(text: str) -> list[dict[str, str]] | None:
    try:
        stack = [("$", deep_json.load(text))]
    except ValueError:
        return None
    seen = set()
    while stack:
        path, value = stack.pop()
        seen.add((path, type(value)))
        if isinstance(value, dict):
            stack.extend((f"{path}.{key}", member) for key, member in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", element) for element in value)
    pairs = (
        (deep_json.escape_surrogates(path), _JSON_TYPES.get(py_type, "number"))
        for path, py_type in seen
    )
    return [{"path": path, "json_type": json_type} for path, json_type in sorted(pairs)]


def typed_paths(text: Column) -> Column:
    """Return distinct (path, json_type) pairs, with paths like ``$.body[].id``. Null if invalid."""

    @F.arrow_udf("array<struct<path string, json_type string>>")
    def list_paths(texts: pa.Array) -> pa.Array:
        results = [
            None if text is None else _extract_typed_paths(text)
            for text in texts.to_pylist()
        ]
        entry_type = pa.struct([("path", pa.string()), ("json_type", pa.string())])
        return pa.array(results, pa.list_(entry_type))

    return list_paths(text)
