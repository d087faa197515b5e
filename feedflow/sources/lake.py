"""Read processed Parquet from nested folders, regardless of which tool wrote it.

For tables managed by this library, only active commits are read; uncommitted and superseded data is
skipped. Spark computes the active commit folders and joins each table to them, which prunes the
rest from the scan. Files outside managed tables are read as is. The driver collects only the root
of each table or feed, never individual file names.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedflow.functions import large_json
from feedflow.functions.strict_json import extract_string
from feedflow.session import prepare
from feedflow.sources.tables import BYTES_PER_BATCH
from feedflow.storage import files
from feedflow.storage.listing import FIRST_HOUR, LAST_HOUR, list_files
from feedflow.storage.scratch import materialize
from feedflow.storage.tables import Table

FLAT_EVENT_COLUMNS = ("date_event", "title", "coins")

_EVENT_SUMMARY_SCHEMA = (
    "date_event string, title struct<en string>, coins array<struct<symbol string>>"
)
_ENVELOPE_SCHEMA = f"body array<struct<{_EVENT_SUMMARY_SCHEMA}>>"
_GENERIC_ENVELOPE_SCHEMA = f"{_ENVELOPE_SCHEMA}, document variant, document_text string"

# Columns the lake summary needs from either feed. Columns missing from a file are read as null.
_COMBINED_FEED_SCHEMA = (
    "snapshot_id bigint, first_response_id bigint, processed_time timestamp, "
    "body array<struct<id bigint>>, articles array<struct<id bigint>>"
)
# Captures the table root, the partition path and the commit number.
_COMMIT_PATH_PATTERN = (
    r"(?s)\A(.*?)((?:/(?:api_name|endpoint|year|month|day|hour)=[^/]*)*)/commit=(\d+)\z"
)
# <feed>/.../yyyy/MM/dd/HH/..., where any folder may use the Hive-style name=value form.
_PARTITION_PREFIX_PATTERN = r"(?:\w+=)?"
_HOUR_PATH_PATTERN = rf"(?s)\A(.*)/({_PARTITION_PREFIX_PATTERN}\d{{4}}(?:/{_PARTITION_PREFIX_PATTERN}\d\d){{3}})(?:/.*)?\z"
_FEED_AND_HOUR_PATTERN = rf"\A{_PARTITION_PREFIX_PATTERN}([^/]+)/(?:.*/)?{_PARTITION_PREFIX_PATTERN}(\d{{4}})/{_PARTITION_PREFIX_PATTERN}(\d\d)/{_PARTITION_PREFIX_PATTERN}(\d\d)/{_PARTITION_PREFIX_PATTERN}(\d\d)/.*"
# The folder name Spark uses for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _decode_path(path: Column) -> Column:
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _parent_folder(file_path: Column) -> Column:
    return _decode_path(F.regexp_replace(file_path, r"/[^/]*\z", ""))


def _parse_commit_path(folder: Column) -> list[Column]:
    """Extract ``table`` and ``commit_no`` from a path; ``commit_no`` is null outside a commit."""
    table, _, commit = (
        F.regexp_extract(folder, _COMMIT_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    return [table.alias("table"), commit.try_cast("bigint").alias("commit_no")]


def read_completed_commits(spark: SparkSession, table_roots: list[str]) -> DataFrame:
    """Return (table, commit_no, since) for each completed commit of the given tables."""
    table_commits = [
        (root, Table(spark, root, StructType()).commits()) for root in table_roots
    ]
    rows = [
        (root, commit.number, commit.since)
        for root, commits in table_commits
        for commit in commits
    ]
    return files.create_local_df(
        spark, rows, "table string, commit_no bigint, since bigint"
    )


class Lake:
    """Reader for the current data under a root. Partitions outside the hour range are not listed."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        first_hour: str = FIRST_HOUR,
        last_hour: str = LAST_HOUR,
    ):
        self.spark = prepare(spark)
        self.tables = []
        self.plain_paths = []
        has_hour_range = (first_hour, last_hour) != (FIRST_HOUR, LAST_HOUR)
        if not files.is_folder(spark, root):
            self.plain_paths = (
                [files.escape_glob(root)] if files.exists(spark, root) else []
            )
            return
        root_uri = unquote(files.uri(spark, root))
        if has_hour_range:
            files_df = list_files(spark, root, first_hour, last_hour)
            folder = F.concat(F.lit(root_uri), "folder")
            files_df = files_df.where(F.col("folder").rlike(_HOUR_PATH_PATTERN))
        else:
            reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
            files_df = reader.load(files.escape_glob(root))
            folder = _parent_folder(F.col("_metadata.file_path"))
        folders = files_df.select(folder.alias("folder")).distinct()
        for dataset in _summarize_partition_layouts(folders, has_hour_range).collect():
            if dataset.is_table:
                self.tables.append(dataset)
            elif has_hour_range or len(dataset.root) > len(root_uri):
                self.plain_paths.append(
                    files.escape_glob(dataset.root) + _hours_glob(dataset.hours)
                )
            else:
                # The root may itself be a year, month, day or hour partition of a feed.
                self.plain_paths.append(files.escape_glob(root_uri))
        if self.tables:
            commits = read_completed_commits(
                spark, [dataset.root for dataset in self.tables]
            )
            self.current = materialize(_filter_active_commits(folders, commits))

    def committed(self, schema: str) -> DataFrame:
        """Read the active commits of all managed tables, adding each row's source ``file``."""
        empty_df = files.create_empty_df(self.spark, f"{schema}, file string")
        return reduce(
            DataFrame.union,
            (self._table(table, schema) for table in self.tables),
            empty_df,
        )

    def plain(
        self, schema: str | None = None, merge_schemas: bool = False
    ) -> DataFrame:
        """Read the files outside managed tables, adding each row's source ``file``."""
        if not self.plain_paths:
            return files.create_empty_df(
                self.spark, f"{schema or _ENVELOPE_SCHEMA}, file string"
            )
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        options = dict(recursiveFileLookup=True, mergeSchema=merge_schemas)
        file_path = F.col("_metadata.file_path")
        df = reader.parquet(*self.plain_paths, **options)
        return df.where(~file_path.rlike(r"/commit=\d+/[^/]+\z")).withColumn(
            "file", file_path
        )

    def _table(self, dataset: Row, schema: str) -> DataFrame:
        partition_cols = [*re.findall(r"/(\w+)=", dataset.layout), "commit"]
        prefix = dataset.layout.partition("/year=")[0]
        partition_glob = (
            prefix + _hours_glob(dataset.hours)
            if dataset.hours
            else f"/{partition_cols[0]}=*"
        )
        reader = self.spark.read.schema(
            ", ".join([schema, *(f"{name} string" for name in partition_cols)])
        )
        df = reader.option("basePath", dataset.root).parquet(
            files.escape_glob(dataset.root) + partition_glob
        )
        values = [
            F.coalesce(name, F.lit(_HIVE_DEFAULT_PARTITION)) for name in partition_cols
        ]
        commit_path = F.format_string(
            "".join(f"/{name}=%s" for name in partition_cols), *values
        )
        with_paths = df.withColumns(
            {"file": F.col("_metadata.file_path"), "place": commit_path}
        )
        active_commits = self.current.where(F.col("table") == dataset.root)
        return with_paths.join(active_commits, "place", "left_semi").drop(
            "place", *partition_cols
        )


def _summarize_partition_layouts(folders: DataFrame, include_hours: bool) -> DataFrame:
    """Return one row per table or feed with its ``root``, partition ``layout`` and ``hours``."""
    folder = F.col("folder")
    is_table = folder.rlike(_COMMIT_PATH_PATTERN)
    feed_root = F.regexp_replace(folder, _HOUR_PATH_PATTERN, "$1")
    root = F.when(
        is_table, F.regexp_extract(folder, _COMMIT_PATH_PATTERN, 1)
    ).otherwise(feed_root)
    layout = F.regexp_replace(
        F.regexp_extract(folder, _COMMIT_PATH_PATTERN, 2), "=[^/]*", "=*"
    )
    hours = F.collect_set(
        F.when(F.lit(include_hours), F.regexp_extract(folder, _HOUR_PATH_PATTERN, 2))
    )
    group_keys = root.alias("root"), is_table.alias("is_table"), layout.alias("layout")
    return folders.groupBy(*group_keys).agg(hours.alias("hours"))


def _hours_glob(hours: list[str]) -> str:
    return "/{" + ",".join(hours) + "}" if hours else ""


def _filter_active_commits(folders: DataFrame, commits: DataFrame) -> DataFrame:
    """Return (table, place) for each commit folder that is completed and not superseded."""
    parent = F.regexp_extract("folder", _COMMIT_PATH_PATTERN, 2).alias("parent")
    commit_folders = folders.select(*_parse_commit_path(F.col("folder")), parent)
    completed = commit_folders.join(commits, ["table", "commit_no"])
    newest_first = Window.partitionBy("table", "parent").orderBy(F.desc("commit_no"))
    superseded_from = F.min("since").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = completed.withColumn("is_replaced", F.col("commit_no") >= superseded_from)
    commit_path = F.concat(
        _decode_path(F.col("parent")), F.lit("/commit="), "commit_no"
    )
    return flagged.where("is_replaced IS NOT TRUE").select(
        "table", commit_path.alias("place")
    )


def _envelope_body() -> Column:
    """Extract the events from a typed or schemaless envelope. Non-string JSON fields become null."""

    def build_event_struct(event: Column) -> Column:
        return F.struct(
            extract_string(event, "$.date_event").alias("date_event"),
            F.struct(extract_string(event, "$.title.en").alias("en")).alias("title"),
            F.array(
                F.struct(extract_string(event, "$.coins[0].symbol").alias("symbol"))
            ).alias("coins"),
        )

    parsed_body = F.transform(
        F.try_variant_get("document", "$.body", "array<variant>"), build_event_struct
    )
    document_bytes = F.col("document_text").cast("binary")
    oversized_body = large_json.parse_with_schema(
        document_bytes, StructType.fromDDL(_ENVELOPE_SCHEMA)
    )["fields"]["body"]
    return F.coalesce("body", parsed_body, oversized_body).alias("body")


def _read_plain_events(lake: Lake) -> DataFrame:
    df = lake.plain()
    if "body" not in df.columns and not set(FLAT_EVENT_COLUMNS) <= set(df.columns):
        # The file sampled for schema inference may belong to another feed.
        df = lake.plain(merge_schemas=True)
    return (lake.plain(_ENVELOPE_SCHEMA) if "body" in df.columns else df).drop("file")


def read_processed_events(
    spark: SparkSession,
    root: str,
    first_hour: str = FIRST_HOUR,
    last_hour: str = LAST_HOUR,
) -> DataFrame:
    """Read processed calendar rows under ``root``: envelopes if ``body`` exists, else flat events.

    Feeds curated without a schema are included under any API name. For the rest, only the fields
    needed for a summary are read. Files from other feeds contribute no events.
    """
    lake = Lake(spark, root, first_hour, last_hour)
    plain_df = _read_plain_events(lake)
    if not lake.tables:
        return plain_df
    envelopes = lake.committed(_GENERIC_ENVELOPE_SCHEMA).select(_envelope_body())
    if "body" in plain_df.columns:
        return envelopes.union(plain_df)
    if not set(FLAT_EVENT_COLUMNS) <= set(plain_df.columns):
        return envelopes
    return envelopes.union(
        lake.plain(_EVENT_SUMMARY_SCHEMA).select(F.array(F.struct(*FLAT_EVENT_COLUMNS)))
    )


def stream_envelopes(
    spark: SparkSession, root: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream each envelope's ``body`` once, from both existing and new files under ``root``.

    Files are visible before their commit completes, so each row includes its ``table`` and
    ``commit_no`` to be checked against :func:`read_completed_commits`.
    """
    files.make_folder(spark, root)
    reader = prepare(spark).readStream.schema(_GENERIC_ENVELOPE_SCHEMA)
    # Copied files can have any modification time, and superseded files may be deleted before a read.
    reader = reader.options(maxFileAge="36500d", ignoreMissingFiles=True)
    reader = reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=bytes_per_batch
    )
    folder = _parent_folder(F.col("_metadata.file_path"))
    return reader.parquet(files.escape_glob(root)).select(
        _envelope_body(), *_parse_commit_path(folder)
    )


def summarize_lake(
    spark: SparkSession,
    root: str,
    first_hour: str = FIRST_HOUR,
    last_hour: str = LAST_HOUR,
) -> DataFrame:
    """Count rows, snapshots and items per feed and hour in the current data under ``root``."""
    lake = Lake(spark, root, first_hour, last_hour)
    df = lake.committed(_COMBINED_FEED_SCHEMA).union(lake.plain(_COMBINED_FEED_SCHEMA))
    relative_path = F.substring("file", len(files.uri(spark, root)) + 2, 1 << 20)
    hour_and_feed = F.split(
        F.regexp_replace(relative_path, _FEED_AND_HOUR_PATTERN, "$2/$3/$4/$5 $1"),
        " ",
        2,
    )
    item_count = F.coalesce(F.array_size("body"), F.array_size("articles"), F.lit(0))
    snapshot_id = F.coalesce("snapshot_id", "first_response_id").alias("snapshot_id")
    per_snapshot = df.groupBy(hour_and_feed.alias("place"), snapshot_id).agg(
        F.count("*").alias("stored_rows"),
        F.sum(item_count).alias("items"),
        F.max("processed_time").alias("last_processed"),
    )
    hour_path, api_name = (F.get("place", index) for index in (0, 1))
    return per_snapshot.groupBy(
        api_name.alias("api_name"), hour_path.alias("hour_path")
    ).agg(
        F.sum("stored_rows").alias("stored_rows"),
        F.count("snapshot_id").alias("snapshots"),
        F.sum("items").alias("items"),
        F.max("last_processed").alias("last_processed"),
    )
