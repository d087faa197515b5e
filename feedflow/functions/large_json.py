"""Python fallback for valid JSON that exceeds Spark's parser limits.

JSON with a nesting depth of 500, a 1,000-digit number, a 50,000-character key or a string of many
megabytes cannot be parsed into a variant. These payloads are reparsed in Python without such
limits. The functions here take the binary column from :func:`get_oversized_payload`, which is null
for all other payloads.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from feedflow.functions import deep_json

# Shorter payloads cannot hit any of the parser's limits.
_MIN_OVERSIZED_LENGTH = 1000

_SCALAR_TYPES = {"string": str, "bigint": int, "double": float, "boolean": bool}


def get_oversized_payload(text: Column, parsed: Column) -> Column:
    """Return ``text`` as binary if ``parsed`` is null and size may be the cause, otherwise null."""
    maybe_oversized = parsed.isNull() & (F.octet_length(text) >= _MIN_OVERSIZED_LENGTH)
    return F.when(maybe_oversized, text.cast("binary"))


def _parse_in_python(
    convert: Callable, return_type: DataType, payload: Column, *extra_cols: Column
) -> Column:
    """Parse each payload and return ``convert(value, *extra_cols)``, or null for invalid JSON."""
    arrow_type = to_arrow_type(return_type)

    def parse_payload(data: bytes, *args: object) -> object:
        try:
            value = deep_json.load(data.decode("utf-8", "replace"), exact=True)
        except ValueError:
            return None
        return convert(value, *args)

    @F.arrow_udf(return_type)
    def parse_large_json(*columns: pa.Array) -> pa.Array:
        if columns[0].null_count == len(columns[0]):
            return pa.nulls(len(columns[0]), arrow_type)
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array([row[0] and parse_payload(*row) for row in rows], arrow_type)

    return parse_large_json(payload, *extra_cols)


def is_valid_or_null(payload: Column) -> Column:
    """Check whether a payload is null or exactly one JSON value."""

    @F.arrow_udf("boolean")
    def validate_large_json(payloads: pa.Array) -> pa.Array:
        valid_mask = payloads.is_null().to_numpy(zero_copy_only=False)
        decoded = (
            data.decode("utf-8", "replace") for data in payloads.drop_null().to_pylist()
        )
        valid_mask[~valid_mask] = [deep_json.is_valid(text) for text in decoded]
        return pa.array(valid_mask)

    return validate_large_json(payload)


def parse_with_schema(payload: Column, schema: StructType) -> Column:
    """Parse JSON into a struct of typed ``fields`` and a ``fits`` flag, or null if it is invalid.

    Values that do not match ``schema`` become null and set ``fits`` to false. Fields outside the
    schema are ignored.
    """

    def apply_schema(document: object) -> dict:
        mismatches = []
        return {
            "fields": _conform_to_schema(document, schema, mismatches),
            "fits": not mismatches,
        }

    return _parse_in_python(
        apply_schema, StructType().add("fields", schema).add("fits", "boolean"), payload
    )


def _conform_to_schema(value: object, schema: DataType, mismatches: list) -> object:
    if isinstance(schema, StructType) and isinstance(value, dict):
        return {
            f.name: _conform_to_schema(value.get(f.name), f.dataType, mismatches)
            for f in schema
        }
    if isinstance(schema, ArrayType) and isinstance(value, list):
        return [
            _conform_to_schema(element, schema.elementType, mismatches)
            for element in value
        ]
    scalar = float(value.digits) if isinstance(value, deep_json.RawNumber) else value
    is_in_range = type(scalar) is not int or -(2**63) <= scalar < 2**63
    if type(scalar) is _SCALAR_TYPES.get(schema.simpleString()) and is_in_range:
        # Replace lone surrogates with a question mark to match the JVM.
        return (
            scalar.encode("utf-8", "replace").decode()
            if type(scalar) is str
            else scalar
        )
    if value is not None:
        mismatches.append(schema)
    return None


def normalize_json(payload: Column, ignored_keys: Column) -> Column:
    """Reserialize JSON without the top-level members listed in ``ignored_keys``.

    Returns a struct of lossless compact ``text`` and its ``canonical`` form, or null if invalid.
    """

    def normalize(document: object, drop_keys: list[str] | None) -> tuple[str, str]:
        if isinstance(document, dict):
            document = {
                key: value
                for key, value in document.items()
                if key not in (drop_keys or ())
            }
        return deep_json.dump_compact(document), deep_json.dump_compact(
            document, canonical=True
        )

    return_type = StructType().add("text", "string").add("canonical", "string")
    return _parse_in_python(normalize, return_type, payload, ignored_keys)
