"""Saved subscriber files: ``[id, ...]`` or ``{"subscribers": [id, ...]}``."""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions import deep_json
from feedflow.functions.strict_json import parse_strict, extract_string
from feedflow.operators.columns import with_column_evaluated_once
from feedflow.schemas import TABLES
from feedflow.storage import files

_INTEGER_PATTERN = r"\A *([+-]?)0*([0-9]{1,19}) *\Z"


def read_subscriber_files(
    spark: SparkSession, path: str, bot_id: int | None = None
) -> DataFrame:
    """Read each file matching a path or glob as one row. Return no rows if nothing matches.

    Files are assigned to ``bot_id`` if given, otherwise to the bot ID in their parent folder's
    name. Reading a file with neither raises an error.
    """
    if not files.glob(spark, path):
        return files.create_empty_df(spark, TABLES["subscriber_files"])
    file_path = F.col("_metadata.file_path")
    path_bot_id = F.regexp_extract(file_path, r"[/=](-?\d+)/[^/]+\z", 1)
    resolved_bot_id = (path_bot_id if bot_id is None else F.lit(bot_id)).try_cast(
        "bigint"
    )
    missing_id_error = F.raise_error(
        F.concat(F.lit("No bot id is given or in the path: "), file_path)
    )
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64(file_path).alias("file_id"),
        F.coalesce(resolved_bot_id, missing_id_error).alias("bot_id"),
        F.col("_metadata.file_modification_time").alias("saved_at"),
        F.col("value").alias("file_text"),
    )


def _parse_chat_id(element: Column) -> Column:
    digits = F.regexp_extract(extract_string(element, "$"), r"\A *([+-]?[0-9]+) *\z", 1)
    is_number = F.schema_of_variant(element).rlike(r"\A(?:BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, element.try_cast("bigint")).otherwise(
        digits.try_cast("bigint")
    )


def _parse_chat_id_in_python(element: object) -> int | None:
    if isinstance(element, str) and (match := re.match(_INTEGER_PATTERN, element)):
        element = int(match[1] + match[2])
    is_number = (
        type(element) is int or type(element) is float and math.isfinite(element)
    )
    return int(element) if is_number and -(2**63) <= int(element) < 2**63 else None


def _parse_chat_ids_in_python(text: str | None) -> list[int | None] | None:
    try:
        document = deep_json.load(text or "")
    except ValueError:
        return None
    elements = document.get("subscribers") if isinstance(document, dict) else document
    return (
        list(map(_parse_chat_id_in_python, elements))
        if isinstance(elements, list)
        else None
    )


def _parse_chat_ids_fallback(text: Column) -> Column:
    """Parse chat IDs in Python for files that Spark's parser rejects, including very large ones."""

    @F.arrow_udf("array<bigint>")
    def parse_ids(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_parse_chat_ids_in_python, texts.to_pylist()), pa.list_(pa.int64())
        )

    return parse_ids(text)


def with_chat_ids(files_df: DataFrame) -> DataFrame:
    """Replace ``file_text`` with ``chat_ids`` and ``importable``; both are null if it has no list.

    Numbers are truncated toward zero and integer strings are parsed. Other elements, and values
    that overflow 64 bits, become null. ``importable`` counts the elements before the first null.
    """
    document = F.col("_document")
    elements = F.coalesce(
        document.try_cast("array<variant>"),
        F.try_variant_get(document, "$.subscribers", "array<variant>"),
    )
    parsed = with_column_evaluated_once(
        files_df, "_document", parse_strict(F.col("file_text"))
    )
    fallback_ids = _parse_chat_ids_fallback(
        F.when(document.isNull(), F.col("file_text"))
    )
    chat_ids = F.coalesce(F.transform(elements, _parse_chat_id), fallback_ids)
    with_ids = with_column_evaluated_once(parsed, "chat_ids", chat_ids)
    first_null_pos = F.array_position(
        F.transform("chat_ids", lambda chat_id: chat_id.isNull()), True
    )
    importable_count = F.when(first_null_pos > 0, first_null_pos - 1).otherwise(
        F.array_size("chat_ids")
    )
    return with_ids.withColumn("importable", importable_count.cast("int")).drop(
        "file_text", "_document"
    )
