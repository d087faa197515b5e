"""WARC 1.1 archives stored as seekable Zstandard bundles, written and read on the executors.

An archive is a folder containing ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record
id to its bundle, frame and offset within the frame. The committed index is the source of truth.
Writes are idempotent: a retried task writes the same bundles under the same names.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedflow.llm.rows import quoted_col, deduplicate_by_key, get_configured_session
from feedflow.llm.seekable_zstd import SeekableReader, SeekableWriter
from feedflow.llm.text import digest, utf8
from feedflow.operators.joins import join_aggregate
from feedflow.session import shuffle_partitions
from feedflow.storage import files
from feedflow.storage.scratch import materialize
from feedflow.storage.shared_files import new_file, open_file

INDEX_SCHEMA = (
    "record_id string, bundle string, frame int, offset bigint, length bigint"
)
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id string, url string, date string, "
    "refers_to string, payload_digest string, payload binary"
)

# The WARC profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_FRAMES_PER_READ = 16


def write_archive(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: datetime | None = None,
    least_revisit_bytes: int = 0,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per page to a new folder on shared storage and return the index.

    Records are timestamped with ``date``, which defaults to now. Among pages with identical
    payloads of at least ``least_revisit_bytes``, the one with the lowest id (nulls last) becomes the
    response record and the rest become revisit records that refer to it. Null HTML becomes an empty
    payload, a null URL becomes ``about:blank``, and whitespace and control characters in URLs are
    percent-encoded. Rows are deduplicated by id, URL and payload. Empty input produces an empty
    archive.
    """
    spark = get_configured_session(pages)
    if files.has_data(spark, folder):
        raise ValueError(f"{folder} is not empty.")
    rows = pages.select(
        quoted_col(id_col).alias("id"),
        F.coalesce(quoted_col(url_col), F.lit("about:blank")).alias("url"),
        utf8(quoted_col(html_col)).alias("payload"),
    ).withColumn("content", digest(F.col("payload")))
    rows = rows.withColumn(
        "record", digest(F.to_json(F.struct("id", "url", "content")))
    )

    # Find revisits using only digests, then join back by record key so duplicate pages cause no skew.
    eligible = rows.where(F.octet_length("payload") >= least_revisit_bytes)
    keys = materialize(eligible.select("content", "id", "record").distinct())
    sort_key = F.struct(F.col("id").isNull().alias("unnamed"), "id", "record")
    originals = keys.groupBy("content").agg(F.min(sort_key)["record"].alias("original"))
    revisits = join_aggregate(keys, originals, ["content"], "inner").where(
        "record != original"
    )
    revisits = revisits.select("record", "original")
    records = deduplicate_by_key(rows, "record").join(revisits, "record", "left")

    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_bundles = _make_bundle_writer(
        f"{files.uri(spark, folder)}/bundles", timestamp, frame_bytes, bundle_bytes
    )
    ordered = records.sortWithinPartitions("record")
    ordered = ordered.select(
        "record", "original", F.col("id").cast("string"), "url", "payload"
    )
    ordered.mapInArrow(write_bundles, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index, which holds the location of each record."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records, or only those in the ``record_id`` column of ``record_ids``.

    Only frames containing requested records are read. A revisit record has a null payload and
    references its response record in ``refers_to``. Unknown ids are ignored. A corrupt frame or a
    payload digest mismatch raises an error.
    """
    index = read_index(spark, folder)
    get_configured_session(index)
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "left_semi")
    frame_group = F.floor(F.col("frame") / _FRAMES_PER_READ)
    locations = index.drop("record_id").repartition(
        shuffle_partitions(spark), "bundle", frame_group
    )
    read_bundles = _make_bundle_reader(f"{files.uri(spark, folder)}/bundles")
    return locations.sortWithinPartitions("bundle", "frame", "offset").mapInArrow(
        read_bundles, RECORD_SCHEMA
    )


def _urn(record: bytes) -> str:
    return uuid.UUID(bytes=record, version=5).urn


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _escaped(value: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", value)


def _format_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    block = http_headers if original else http_headers + payload
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{_urn(page['record'])}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escaped(page["url"]),
        "WARC-Page-ID": page["id"] and _escaped(page["id"].replace("%", "%25")),
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "WARC-Profile": original and _REVISIT_PROFILE,
        "WARC-Refers-To": original and f"<{_urn(original)}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _parse_record(data: bytes) -> dict:
    raw_headers, _, body = data.partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    record = {
        "record_id": headers["WARC-Record-ID"].strip("<>"),
        "record_type": headers["WARC-Type"],
        "page_id": headers.get("WARC-Page-ID") and unquote(headers["WARC-Page-ID"]),
        "url": headers["WARC-Target-URI"],
        "date": headers["WARC-Date"],
        "refers_to": headers.get("WARC-Refers-To", "").strip("<>") or None,
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
    }
    if record["record_type"] == "response":
        record["payload"] = body[: int(headers["Content-Length"])].partition(
            _BLANK_LINE
        )[2]
        if _sha1(record["payload"]) != record["payload_digest"]:
            raise ValueError(
                f"The payload of {record['record_id']} does not match its digest."
            )
    return record


def _make_bundle_writer(
    folder: str, date: str, frame_bytes: int, bundle_bytes: int
) -> Callable:
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (page for batch in batches for page in batch.to_pylist())
        for first_page in pages:
            bundle = f"{first_page['record'].hex()}.warc.zst"
            entries = []
            with new_file(f"{folder}/{bundle}") as stream:
                writer = SeekableWriter(stream, frame_bytes)
                for page in chain([first_page], pages):
                    data = _format_record(page, date)
                    entries.append(
                        (_urn(page["record"]), bundle, *writer.add(data), len(data))
                    )
                    if stream.tell() >= bundle_bytes:
                        break
                writer.finish()
            yield pa.record_batch(list(zip(*entries)), schema)

    return write_bundles


def _make_bundle_reader(folder: str) -> Callable:
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
            with open_file(f"{folder}/{bundle}") as file:
                reader = SeekableReader(file)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    raw_records = (
                        frame[entry["offset"] : entry["offset"] + entry["length"]]
                        for entry in frame_entries
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(map(_parse_record, raw_records)), schema
                    )

    return read_bundles
