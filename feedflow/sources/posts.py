"""Read, write and parse the newline-delimited JSON post stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedflow.functions import large_json
from feedflow.functions.strict_json import parse_strict, extract_string_fields
from feedflow.functions.times import read_instant
from feedflow.operators.columns import with_column_evaluated_once
from feedflow.operators.pick import first_by
from feedflow.schemas import POST_LINE_SCHEMA
from feedflow.sources.line_files import SPLIT_BYTES, read_lines
from feedflow.storage.files import make_folder
from feedflow.storage.shared_files import write_named_files

ARRIVAL_ORDER = ("received_at", "line_id")


def read_post_files(
    spark: SparkSession,
    folder: str,
    stream_id: int = 0,
    streaming: bool = False,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read one connection's capture files as post lines.

    Large files are split across tasks. ``line_id`` is derived from the file path and byte offset,
    so it does not depend on ``split_bytes``.
    """
    # IDs increase within a file, so the earlier of two duplicate lines counts as the first arrival.
    base_id = F.shiftright(F.xxhash64("file"), 1)
    return read_lines(spark, folder, streaming, split_bytes).select(
        (base_id + F.col("byte_offset")).alias("line_id"),
        F.lit(stream_id).cast("bigint").alias("stream_id"),
        F.col("modified_at").alias("received_at"),
        F.col("line").alias("raw_line"),
    )


def write_capture_files(
    lines: DataFrame, folder: str, rotation: str = "yyyyMMdd"
) -> None:
    """Write raw lines in arrival order to ``<stream id>_<time>.ndjson``.

    One task writes each file, so use a finer ``rotation``, such as yyyyMMddHH, for busy streams.
    """
    period = F.date_format("received_at", rotation)
    # JSON treats CR and LF alike, so this replacement never changes whether a post is valid.
    line = F.replace(F.coalesce("raw_line", F.lit("")), F.lit("\n"), F.lit("\r"))
    parts = lines.distinct().select(
        F.format_string("%d_%s.ndjson", "stream_id", period).alias("name"),
        F.struct(*ARRIVAL_ORDER).alias("part_no"),
        F.concat(line, F.lit("\n")).alias("text"),
    )
    make_folder(lines.sparkSession, folder)
    write_named_files(parts, folder)


def index_post_offsets(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Build a (post_id, capture, byte_offset) index for seeking to each post's raw line."""
    lines = read_lines(spark, folder, split_bytes=split_bytes).withColumnRenamed(
        "line", "raw_line"
    )
    file_name = F.substring_index("file", "/", -1).alias("capture")
    return post_lines(lines).select("post_id", file_name, "byte_offset")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``post_id``, ``text``, ``author_id``, ``created_at`` and ``reply_to`` to every line.

    ``post_id`` is null unless the line is one JSON object, of any size, with a string id and text.
    """
    line = F.col("raw_line")
    schema = StructType.fromDDL(POST_LINE_SCHEMA)
    parsed = with_column_evaluated_once(
        lines, "_fields", extract_string_fields(parse_strict(line), schema)
    )
    oversized = large_json.parse_with_schema(
        large_json.get_oversized_payload(line, F.col("_fields")), schema
    )
    post = F.col("_post")
    return with_column_evaluated_once(
        parsed, "_post", F.coalesce("_fields", oversized["fields"])["data"]
    ).select(
        *lines.columns,
        F.when(post["text"].isNotNull(), post["id"]).alias("post_id"),
        post["text"].alias("text"),
        post["author_id"].alias("author_id"),
        read_instant(post["created_at"]).alias("created_at"),
        post["reply_to"].alias("reply_to"),
    )


def post_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines and keep those with a valid post. Redelivered posts are not deduplicated."""
    return parse_lines(lines).where(F.col("post_id").isNotNull())


def deduplicate_posts(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the first arrival of each post, with ``columns`` computed before the shuffle."""
    posts = post_lines(lines).select("post_id", *ARRIVAL_ORDER, *columns)
    return first_by(posts, ["post_id"], ARRIVAL_ORDER)


def is_late() -> Column:
    """Return whether a post arrived over an hour after ``created_at``; null if that is missing."""
    return F.col("received_at") > F.col("created_at") + F.expr("INTERVAL 1 HOUR")
