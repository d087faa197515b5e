from __future__ import annotations

import base64
import hashlib
import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.sql import functions as F

from feedflow.llm import warc
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text

# The second page's payload is crafted to look like a WARC record boundary.
ROWS = [
    (10, "<p>é</p>"),
    (11, "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (9, "<p>é</p>"),
    (None, "<p>é</p>"),
    *((100 + n, generate_text(n, 300)) for n in range(80)),
    *EDGE_CASE_ROWS,
]


def make_pages(spark, rows):
    url = F.concat(F.lit("http://example.test/a b\r\nX: "), "doc_id")
    return (
        documents(spark, rows)
        .withColumn("url", url)
        .withColumnsRenamed({"doc_id": "page_id", "text": "html"})
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("an archive")
    date = datetime(2025, 3, 1, tzinfo=UTC)
    size_options = dict(frame_bytes=5000, bundle_bytes=9000)
    warc.write_archive(make_pages(spark, ROWS), str(path), date=date, **size_options)
    return path


def test_archive_round_trip_preserves_all_pages(spark, folder):
    records = warc.read_archive(spark, str(folder)).collect()
    records_by_id = {record.record_id: record for record in records}
    payloads = [
        bytes(records_by_id[r.refers_to or r.record_id].payload) for r in records
    ]
    restored = [
        (r.page_id and int(r.page_id), payload.decode())
        for r, payload in zip(records, payloads)
    ]
    assert sort_rows(restored) == sort_rows(
        {(page_id, html or "") for page_id, html in ROWS}
    )
    digests = [
        base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for payload in payloads
    ]
    assert [record.payload_digest for record in records] == digests

    revisits = [record for record in records if record.record_type == "revisit"]
    revisits = [
        (record.page_id, records_by_id[record.refers_to].page_id) for record in revisits
    ]
    assert sort_rows(revisits) == sort_rows(
        [("10", "9"), (None, "9"), ("901", "900"), (None, "900")]
    )
    urls = {record.page_id: record.url for record in records}
    assert (urls["9"], urls[None]) == (
        "http://example.test/a%20b%0D%0AX:%209",
        "about:blank",
    )


def test_bundle_is_valid_zstandard_with_seek_table(spark, folder):
    index = warc.read_index(spark, str(folder)).orderBy("frame", "offset").collect()
    bundles = list((folder / "bundles").iterdir())
    assert len(bundles) > 2
    assert {bundle.name for bundle in bundles} == {entry.bundle for entry in index}
    for bundle in bundles:
        data = bundle.read_bytes()
        entries = [entry for entry in index if entry.bundle == bundle.name]
        assert struct.unpack("<IBI", data[-9:]) == (
            entries[-1].frame + 1,
            0,
            0x8F92EAB1,
        )
        reader = zstandard.ZstdDecompressor().stream_reader(
            data, read_across_frames=True
        )
        stream = io.BytesIO(reader.readall())
        for entry in entries:
            assert stream.readline() == b"WARC/1.1\r\n"
            lines = iter(stream.readline, b"\r\n")
            headers = dict(line.decode().strip().split(": ", 1) for line in lines)
            assert headers["WARC-Record-ID"] == f"<{entry.record_id}>"
            assert headers["WARC-Date"] == "2025-03-01T00:00:00Z"
            assert stream.read(int(headers["Content-Length"]) + 4).endswith(b"\r\n\r\n")
        assert not stream.read()


def test_record_lookup_reads_only_its_frame(spark, tmp_path):
    index_df = warc.write_archive(
        make_pages(spark, ROWS[4:30]), str(tmp_path), frame_bytes=1
    )
    lookup_df = (
        index_df.orderBy(F.desc("frame")).limit(1).select("record_id", "bundle").cache()
    )
    bundle = tmp_path / "bundles" / lookup_df.first().bundle
    # Deliberately corrupt the first frame.
    bundle.write_bytes(bytes(40) + bundle.read_bytes()[40:])
    [record] = warc.read_archive(spark, str(tmp_path), lookup_df).collect()
    assert record.payload.decode() == dict(ROWS)[int(record.page_id)]
    with pytest.raises(Exception, match="Zstd"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_payloads_below_revisit_threshold_are_written_as_responses(spark, tmp_path):
    warc.write_archive(
        make_pages(spark, ROWS[:4]), str(tmp_path), least_revisit_bytes=10
    )
    records = warc.read_archive(spark, str(tmp_path)).collect()
    assert [record.record_type for record in records] == ["response"] * 4
    with pytest.raises(ValueError, match="not empty"):
        warc.write_archive(make_pages(spark, ROWS[:4]), str(tmp_path))


def test_handles_empty_input(spark, tmp_path):
    warc.write_archive(make_pages(spark, []), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).count() == 0


def test_archive_round_trip_preserves_string_ids(spark, tmp_path):
    ids = ["a b", "a%20b", "100%", "é\r\n", "%25"]
    pages_df = spark.createDataFrame(
        [(page_id, "u", page_id) for page_id in ids], ["page_id", "url", "html"]
    )
    warc.write_archive(pages_df, str(tmp_path))
    records = warc.read_archive(spark, str(tmp_path)).collect()
    assert {row.page_id: row.payload.decode() for row in records} == dict(zip(ids, ids))
