"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Spark counts every n-gram in the training texts, without pruning. Tasks pre-aggregate their counts,
shuffle them in compressed blocks and write each hash range as a sorted array. Partitioning by
n-gram hash avoids skew from frequent words or contexts. Each order then propagates continuation
counts and context totals to the next lower order. Scoring memory-maps the arrays and needs no
shuffle.

With many shards, sending a block from every task to every shard would produce a quadratic number of
blocks. In that case, blocks are routed to shard ranges, then aggregated and split further over a
few shuffle rounds. Shards are also merged into a bounded number of files to limit the memory
mappings per worker.

Texts are ASCII-lowercased and tokenized on ASCII whitespace, with one end token appended per text.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.hash_arrays import (
    MappedTable,
    merge_shards,
    assign_shards,
    write_shard,
)
from feedflow.llm.rows import quoted_col, get_configured_session, with_struct_fields
from feedflow.llm.text import hash_words, batch_by_bytes, splitmix64, utf8
from feedflow.storage import files
from feedflow.storage.scratch import materialize, new_scratch_path
from feedflow.storage.shared_files import resolve_uri, new_file, open_file

# Reserved word ids. Other ids start at 2, roughly by descending frequency, so they compress well.
_UNKNOWN, _START = 0, 1
# Start and end sentinels. Words never contain spaces, so they cannot collide with these.
_START_WORD, _END_WORD = b"<s> ", b"</s> "
# Used when an order has too few n-grams to estimate its discounts.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_TOKENS_PER_FLUSH = 1_000_000
_BLOCK_SCHEMA = "shard int, block binary, summary array<bigint>"
_SCORE_COLUMN_TYPES = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
    "perplexity": "double",
}


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a trained model: the location of its arrays and its summary statistics."""

    folder: str
    name: str
    """Prefix for table names, needed because executors fetch all folders into one directory."""
    shards: int
    tokens: int
    vocabulary: int
    discounts: list[list[float]]
    """Discounts for counts of 1, 2, and 3 or more, for each order starting at 1."""
    empty_context: list[int]
    """Total unigram count, then the number of unigrams with a count of 1, 2, and 3 or more."""

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load the model that :func:`train_language_model` wrote to ``folder``."""
        folder = files.uri(spark, folder)
        with open_file(f"{folder}/model.json") as stream:
            return cls(**json.loads(stream.read()) | {"folder": folder})


def train_language_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    text_col: str = "text",
    text_bytes_per_shard: int = 6 << 20,
    fan_out: int = 128,
    most_files: int = 1024,
) -> LanguageModel:
    """Train a model on all of ``docs`` and write it to a new ``folder`` shared by the executors.

    Null text is treated as empty, and duplicate rows are counted once per occurrence. With empty
    input, the model contains only the unknown word and assigns probability 1 to every token. Each
    task holds the n-grams of about ``text_bytes_per_shard`` bytes of text at a time, or of a single
    longer text, and splits them into at most ``fan_out`` blocks. Each table is stored in at most
    ``most_files`` files.
    """
    spark = get_configured_session(docs)
    if order < 1 or fan_out < 2 or files.has_data(spark, folder):
        raise ValueError(
            "Needs an order from 1, a fan-out from 2 and a new or empty folder."
        )
    folder = files.uri(spark, folder)
    name = uuid.uuid4().hex
    prefix = f"{folder}/{name}"
    texts_df = docs.select(utf8(quoted_col(text_col)).alias("text"))
    total_bytes = texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    shards_per_file = math.ceil(total_bytes / text_bytes_per_shard / most_files)
    num_files = math.ceil(total_bytes / text_bytes_per_shard / shards_per_file)
    routes = _ShardRouter(num_files * shards_per_file, fan_out)

    def write_table(
        blocks_df: DataFrame,
        table_name: str,
        store_fn: Callable,
        ngram_order: int,
        num_counts: int,
        summary_size: int,
    ) -> tuple[DataFrame, list[int]]:
        """Run ``store_fn`` on every shard and return its output blocks and summed summaries."""
        table_path = f"{prefix}-{table_name}"
        write_path = (
            table_path
            if shards_per_file == 1
            else files.uri(spark, new_scratch_path(spark, "shards"))
        )

        def store_shard(key: tuple, group: pa.Table) -> pa.Table:
            return store_fn(
                write_path,
                key[0].as_py(),
                *_merge_blocks(group, ngram_order, num_counts),
            )

        all_shards_df = spark.range(routes.shards).select(
            F.col("id").cast("int").alias("shard")
        )
        routed_df = routes.deliver(blocks_df, ngram_order, num_counts).unionByName(
            all_shards_df, True
        )
        results_df = materialize(
            routed_df.groupBy("shard").applyInArrow(store_shard, _BLOCK_SCHEMA)
        )
        if write_path != table_path:
            merge_shards(spark, write_path, table_path, num_files, shards_per_file)
        sums = [F.sum(F.get("summary", i)) for i in range(summary_size)]
        return results_df.where("block IS NOT NULL"), list(
            results_df.agg(*sums).first()
        )

    word_blocks_df = texts_df.mapInArrow(_make_word_counter(routes), _BLOCK_SCHEMA)
    _, (num_tokens, vocab_size) = write_table(
        word_blocks_df, "words", partial(_store_words, routes), 1, 1, 2
    )

    resolve_vocab_path = _make_path_resolver(spark, f"{prefix}-words")
    blocks_df = texts_df.mapInArrow(
        _make_ngram_counter(resolve_vocab_path, num_files, routes, order), _BLOCK_SCHEMA
    )
    discounts = []
    store_fn = partial(_store_ngrams, routes)
    for ngram_order in range(order, 0, -1):
        num_counts = 1 if ngram_order == order else 5
        blocks_df, summary = write_table(
            blocks_df, f"order-{ngram_order}", store_fn, ngram_order, num_counts, 6
        )
        total, n1, n2, n3, n4, num_ngrams = summary
        discounts.insert(0, estimate_discounts([n1, n2, n3, n4]))

    empty_context = [total, n1, n2, num_ngrams - n1 - n2]
    model = LanguageModel(
        folder, name, num_files, num_tokens, vocab_size, discounts, empty_context
    )
    with new_file(f"{folder}/model.json") as stream:
        stream.write(json.dumps(asdict(model)).encode())
    return model


def score_texts(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` to every row.

    ``score`` is the log10 probability of the whole text. ``base_score`` is the same measure under
    an add-one smoothed unigram baseline. Out-of-vocabulary words all map to a single unknown word.
    A null or blank text contains only the end token. Duplicate rows get identical results.
    """
    spark = get_configured_session(docs)
    table_names = ["words", *(f"order-{i + 1}" for i in range(len(model.discounts)))]
    path_resolvers = [
        _make_path_resolver(spark, f"{model.folder}/{model.name}-{name}")
        for name in table_names
    ]

    @F.arrow_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in _SCORE_COLUMN_TYPES.items())
    )
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = [
            MappedTable(resolve_path(), model.shards) for resolve_path in path_resolvers
        ]
        for texts in batches:
            chunks = batch_by_bytes(texts, 2 << 20)
            yield pa.concat_arrays([_score(model, tables, chunk) for chunk in chunks])

    return with_struct_fields(
        docs,
        score.asNondeterministic()(utf8(quoted_col(text_col))),
        list(_SCORE_COLUMN_TYPES),
    )


def estimate_discounts(count_of_counts: Sequence[int]) -> list[float]:
    """Estimate the three discounts from the numbers of n-grams with counts of 1, 2, 3 and 4."""
    if not all(count_of_counts[:3]):
        return _FALLBACK_DISCOUNTS
    scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = [
        count - (count + 1) * scale * n_next / n_current
        for count, (n_current, n_next) in enumerate(pairwise(count_of_counts), 1)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _make_path_resolver(spark: SparkSession, folder: str) -> Callable[[], str]:
    """Return a function that resolves a table's local path on a worker.

    Mounted folders are memory-mapped in place. Spark downloads remote folders once per executor.
    """
    if folder.startswith("file:"):
        return lambda: resolve_uri(folder)[1]
    spark.sparkContext.addFile(folder, recursive=True)
    return lambda: SparkFiles.get(folder.rpartition("/")[2])


def _tokenize(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes, including start and end tokens, and their positions within each text."""
    hashed_texts = [
        hash_words([_START_WORD, *text.lower().split(), _END_WORD]) for text in texts
    ]
    lengths = np.array([len(hashes) for hashes in hashed_texts], np.int64)
    positions = np.arange(lengths.sum()) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    return np.concatenate([np.empty(0, np.uint64), *hashed_texts]), positions


def _build_ngrams(
    word_ids: np.ndarray, positions: np.ndarray, ngram_order: int
) -> np.ndarray:
    """Return the n-gram ending at each token, one per column, left-padded with the start token."""
    indices = np.arange(len(word_ids))
    return np.stack(
        [word_ids[indices - np.minimum(positions, lag)] for lag in range(ngram_order)][
            ::-1
        ]
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return reduce(
        lambda acc, row: splitmix64(acc + row.astype(np.uint64)), ngrams, np.uint64(0)
    )


def _aggregate_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum counts per distinct n-gram and return (hashes, n-grams, sums), sorted by hash."""
    hashes = _hash_ngrams(ngrams)
    sort_order = np.argsort(hashes)
    hashes = hashes[sort_order]
    group_starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    sums = np.stack(
        [
            np.add.reduceat(row[sort_order], group_starts, dtype=np.int64)
            for row in counts
        ]
    )
    return hashes[group_starts], ngrams.take(sort_order[group_starts], axis=1), sums


@dataclass(frozen=True)
class _ShardRouter:
    """Routes counts through progressively narrower shard ranges, each keyed by its first shard."""

    shards: int
    fan_out: int

    @property
    def widths(self) -> list[int]:
        powers = (self.fan_out**level for level in range(64, 0, -1))
        return [*(width for width in powers if width < self.shards), 1]

    def to_blocks(
        self, ngrams: np.ndarray, counts: np.ndarray, level: int = 0
    ) -> pa.RecordBatch:
        """Aggregate counts into one compressed block per range, grouping bytes by significance."""
        hashes, ngrams, counts = _aggregate_counts(ngrams, counts)
        compressor = zstandard.ZstdCompressor(level=1)
        blocks = []
        width = self.widths[level]
        range_ids = assign_shards(hashes, self.shards) // width * width
        starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
        for start, end in pairwise([*starts, len(hashes)]):
            rows = np.vstack([ngrams[:, start:end], counts[:, start:end]], dtype="<i8")
            byte_planes = (
                rows.view(np.uint8).reshape(len(rows), -1, 8).transpose(0, 2, 1)
            )
            blocks.append(compressor.compress(byte_planes.tobytes()))
        return _to_record_batch(
            range_ids[starts].tolist(), blocks, [None] * len(blocks)
        )

    def deliver(
        self, blocks_df: DataFrame, ngram_order: int, num_counts: int
    ) -> DataFrame:
        """Split blocks until each targets one shard. A range of n shards is salted n ways."""

        def make_splitter(level: int) -> Callable:
            def split_blocks(group: pa.Table) -> pa.Table:
                _, ngrams, sums = _merge_blocks(group, ngram_order, num_counts)
                return pa.Table.from_batches([self.to_blocks(ngrams, sums, level)])

            return split_blocks

        for level, width in enumerate(self.widths[:-1], 1):
            salted_df = blocks_df.withColumn(
                "salt", F.pmod(F.xxhash64("block"), F.lit(width))
            )
            blocks_df = salted_df.groupBy("shard", "salt").applyInArrow(
                make_splitter(level), _BLOCK_SCHEMA
            )
        return blocks_df


def _merge_blocks(
    blocks: pa.Table, ngram_order: int, num_counts: int
) -> tuple[np.ndarray, ...]:
    """Decompress the blocks routed to a shard and aggregate their counts."""
    decompressor = zstandard.ZstdDecompressor()
    num_fields = ngram_order + num_counts
    decoded = [np.empty((num_fields, 0), np.int64)]
    for block in blocks["block"].drop_null():
        byte_planes = np.frombuffer(decompressor.decompress(block.as_py()), np.uint8)
        rows = byte_planes.reshape(num_fields, 8, -1).transpose(0, 2, 1)
        decoded.append(np.ascontiguousarray(rows).view("<i8").reshape(num_fields, -1))
    decoded = np.hstack(decoded)
    return _aggregate_counts(decoded[:ngram_order], decoded[ngram_order:])


def _to_record_batch(shards: list, blocks: list, summaries: list) -> pa.RecordBatch:
    column_types = {
        "shard": pa.int32(),
        "block": pa.binary(),
        "summary": pa.list_(pa.int64()),
    }
    return pa.record_batch([shards, blocks, summaries], pa.schema(column_types))


def _buffer_token_keys(
    batches: Iterable[pa.RecordBatch], key_fn: Callable
) -> Iterator[np.ndarray]:
    """Yield token keys in batches large enough to be worth aggregating before the shuffle."""
    buffer, num_tokens = [], 0
    for batch in batches:
        for chunk in batch_by_bytes(batch["text"], 2 << 20):
            hashes, positions = _tokenize(chunk)
            buffer.append(key_fn(hashes, positions).compress(positions > 0, axis=1))
            num_tokens += len(hashes)
            if num_tokens >= _TOKENS_PER_FLUSH:
                yield np.hstack(buffer)
                buffer, num_tokens = [], 0
    if buffer:
        yield np.hstack(buffer)


def _make_word_counter(routes: _ShardRouter) -> Callable:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _buffer_token_keys(
            batches, lambda hashes, _: hashes[None].view(np.int64)
        ):
            yield routes.to_blocks(words, np.ones(words.shape, np.int8))

    return count_words


def _store_words(
    routes: _ShardRouter, folder: str, shard: int, *entries: np.ndarray
) -> pa.Table:
    hashes, _, (counts,) = entries
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    word_ids = _START + 1 + ranks * routes.shards + shard
    write_shard(folder, shard, hashes, np.stack([word_ids, counts]))
    return pa.Table.from_batches(
        [_to_record_batch([shard], [None], [[counts.sum(), len(counts)]])]
    )


def _lookup_word_ids(
    vocab_table: MappedTable, hashes: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return two rows: each token's word id and its count in the training texts."""
    result = vocab_table.lookup(_hash_ngrams(hashes[None]))
    result[0, positions == 0] = _START
    return result


def _make_ngram_counter(
    resolve_vocab_path: Callable[[], str],
    num_files: int,
    routes: _ShardRouter,
    order: int,
) -> Callable:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_table = MappedTable(resolve_vocab_path(), num_files)

        def extract_ngrams(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
            return _build_ngrams(
                _lookup_word_ids(vocab_table, hashes, positions)[0], positions, order
            )

        for ngrams in _buffer_token_keys(batches, extract_ngrams):
            yield routes.to_blocks(ngrams, np.ones((1, ngrams.shape[1]), np.int8))

    return count_ngrams


def _store_ngrams(
    routes: _ShardRouter, folder: str, shard: int, *entries: np.ndarray
) -> pa.Table:
    """Write one n-gram shard and return its summary and the counts for the next lower order.

    Each entry holds its count and, below the highest order, its context statistics: the total count
    of its continuations, and how many of them have a count of 1, 2, and 3 or more.
    """
    hashes, ngrams, values = entries
    # An n-gram with two start tokens is a padded shorter n-gram, propagated down to its true order.
    is_padded = (ngrams[1:2] == _START).any(axis=0)
    write_shard(folder, shard, hashes[~is_padded], values[:, ~is_padded])

    is_observed = (values[0] > 0) & ~is_padded
    ngram_counts = values[0, is_observed]
    summary = [
        ngram_counts.sum(),
        *(np.sum(ngram_counts == count) for count in (1, 2, 3, 4)),
        len(ngram_counts),
    ]
    batches = [_to_record_batch([shard], [None], [summary])]
    if len(ngrams) > 1:
        # Lower orders count distinct preceding words, except for n-grams at the start of a text.
        continuation_counts = np.where(is_padded, values[0], values[0] > 0)
        _, suffixes, continuation_counts = _aggregate_counts(
            ngrams[1:], continuation_counts[None]
        )
        context_stats = [
            ngram_counts,
            ngram_counts == 1,
            ngram_counts == 2,
            ngram_counts > 2,
        ]
        _, contexts, context_stats = _aggregate_counts(
            ngrams[:-1].compress(is_observed, axis=1), context_stats
        )
        counts = [
            np.pad(continuation_counts, [(0, 4), (0, 0)]),
            np.pad(context_stats, [(1, 0), (0, 0)]),
        ]
        batches.append(
            routes.to_blocks(np.hstack([suffixes, contexts]), np.hstack(counts))
        )
    return pa.Table.from_batches(batches)


def _score(
    model: LanguageModel, tables: list[MappedTable], texts: list[bytes]
) -> pa.StructArray:
    vocab_table, *ngram_tables = tables
    hashes, positions = _tokenize(texts)
    word_ids, frequencies = _lookup_word_ids(vocab_table, hashes, positions)

    probability = np.full(len(word_ids), 1 / (model.vocabulary + 1))
    context_total, *count_of_counts = model.empty_context
    for ngram_order, (table, discounts) in enumerate(
        zip(ngram_tables, model.discounts), 1
    ):
        count, *context_stats = table.lookup(
            _hash_ngrams(_build_ngrams(word_ids, positions, ngram_order))
        )
        discounted_count = count - np.array([0.0, *discounts])[np.minimum(count, 3)]
        backoff_mass = sum(
            discount * n for discount, n in zip(discounts, count_of_counts)
        )
        interpolated = (discounted_count + backoff_mass * probability) / np.maximum(
            context_total, 1
        )
        probability = np.where(context_total > 0, interpolated, probability)
        if context_stats:
            context_total, *count_of_counts = (
                np.roll(values, 1) for values in context_stats
            )

    is_token = positions > 0
    text_indices = np.cumsum(~is_token)[is_token] - 1

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values[is_token], len(texts)).astype(
            np.float64
        )

    n_tokens = sum_per_text(is_token)
    score = sum_per_text(np.log10(probability))
    n_known = sum_per_text(word_ids != _UNKNOWN)
    base_score = sum_per_text(
        np.log10((frequencies + 1) / (model.tokens + model.vocabulary + 1))
    )
    perplexity = 10 ** (-score / n_tokens)
    fields = [
        n_tokens.astype(np.int64),
        n_known.astype(np.int64),
        base_score,
        score,
        perplexity,
    ]
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields], list(_SCORE_COLUMN_TYPES)
    )
