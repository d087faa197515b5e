"""Mix data sources to target weights using Poisson resampling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.llm.rows import (
    quoted_col,
    get_configured_session,
    unique_name,
    join_results,
)
from feedflow.storage.scratch import materialize, materialize_with_metrics

# Truncate the Poisson distribution at this multiple of (standard deviation + 1) from its mean.
# The remaining tail probability is below the resolution of a 53-bit uniform value.
_MAX_STD_DEVIATIONS = 10


def compute_temperature_weights(exponent: float) -> Column:
    """Weight each source by ``size ** exponent``: 1 keeps the original mix, 0 makes it uniform."""
    return F.pow("size", exponent)


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column,
    source_col: str = "source",
    text_col: str = "text",
    epochs: float = 1.0,
) -> DataFrame:
    """Return (source, size, weight, rate), with the sampling rate that achieves each target weight.

    Size is the character count plus one terminator per text. ``weights`` is a mapping from source
    to weight or an expression over ``source`` and ``size``. Weights are normalized to sum to 1 over
    the sources present, and the target size is ``epochs`` times the corpus size. Null is treated
    as a separate source. Sources without a weight get a rate of 0.
    """
    get_configured_session(docs)
    if isinstance(weights, Mapping):
        weight_map = F.create_map(
            *[
                F.lit(part)
                for item in weights.items()
                if item[0] is not None
                for part in item
            ]
        )
        source_weight = F.try_element_at(
            weight_map.cast("map<string, double>"), F.expr("string(source)")
        )
        weights = F.when(F.col("source").isNull(), F.lit(weights.get(None))).otherwise(
            source_weight
        )
    doc_size = F.coalesce(F.length(quoted_col(text_col)), F.lit(0)).cast("bigint") + 1
    source_sizes = docs.groupBy(quoted_col(source_col).alias("source")).agg(
        F.sum(doc_size).alias("size")
    )
    weighted, metrics = materialize_with_metrics(
        source_sizes.withColumn(
            "weight", F.coalesce(weights.cast("double"), F.lit(0.0))
        ),
        size=F.sum("size"),
        weight=F.sum("weight"),
        least=F.min("weight"),
    )
    if not (
        epochs >= 0
        and (metrics["least"] or 0) >= 0
        and (metrics["weight"] or 0) < float("inf")
    ):
        raise ValueError("Weights and epochs must be finite and not negative.")
    normalized = weighted.withColumn(
        "weight", F.col("weight") / (metrics["weight"] or 1)
    )
    target_size = epochs * (metrics["size"] or 0)
    return normalized.withColumn("rate", F.col("weight") * target_size / F.col("size"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row a Poisson-distributed number of times and sort by ``shuffle_key``.

    The mean is the source's rate from :func:`compute_sampling_rates`, so each source's expected
    share of characters equals its weight. Copies get a zero-based ``copy_no`` and are spread across
    the output. Counts and order are derived from hashes of ``seed``, id and text, so they are
    stable across retries and independent of partitioning.

    Null ids and texts are sampled like any other value, and duplicate rows get the same count.
    Texts are never truncated, and empty input gives empty output.
    """
    cdf_col = unique_name("law")
    rates = compute_sampling_rates(docs, weights, source_col, text_col, epochs).where(
        "rate > 0"
    )
    # Materialize so Spark knows the table size and broadcasts it unless there are too many sources.
    cdfs = materialize(
        rates.select(F.struct("source").alias("key"), _poisson_cdf().alias(cdf_col))
    )
    joined = join_results(
        docs, F.struct(quoted_col(source_col).alias("source")), cdfs, "inner"
    )

    hash_col = unique_name("draw")
    count_col = unique_name("copies")
    hashed = joined.withColumn(
        hash_col, F.xxhash64(F.lit(seed), quoted_col(id_col), quoted_col(text_col))
    )
    uniform = F.shiftrightunsigned(hash_col, 11) / float(1 << 53)
    with_counts = hashed.withColumn(count_col, _inverse_cdf(F.col(cdf_col), uniform))
    copy_numbers = F.when(
        F.col(count_col) > 0, F.sequence(F.lit(0), F.col(count_col) - 1)
    )
    replicated = with_counts.withColumn("copy_no", F.explode(copy_numbers))
    keyed = replicated.withColumn("shuffle_key", F.xxhash64(hash_col, "copy_no"))
    return keyed.drop(cdf_col, hash_col, count_col).orderBy("shuffle_key")


def _poisson_cdf() -> Column:
    """Tabulate the Poisson CDF for the ``rate`` column, starting at the count ``least``.

    Terms are computed relative to the minimum count and then normalized, as exp(-rate) underflows.
    """
    rate = F.col("rate")
    half_width = _MAX_STD_DEVIATIONS * (F.sqrt(rate) + 1)
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0)).cast("int")
    counts = F.sequence(min_count + 1, F.ceil(rate + half_width).cast("int"))

    def add_term(acc: Column, count: Column) -> Column:
        term = acc["term"] * rate / count
        sums = F.array_append(acc["sums"], F.element_at(acc["sums"], -1) + term)
        return F.struct(term.alias("term"), sums.alias("sums"))

    def normalize(acc: Column) -> Column:
        return F.transform(
            acc["sums"], lambda total: total / F.element_at(acc["sums"], -1)
        )

    initial = F.struct(F.lit(1), F.array(F.lit(1))).cast(
        "struct<term: double, sums: array<double>>"
    )
    cdf_values = F.aggregate(counts, initial, add_term, normalize)
    return F.struct(min_count.alias("least"), cdf_values.alias("steps"))


def _inverse_cdf(cdf: Column, uniform: Column) -> Column:
    return cdf["least"] + F.size(F.filter(cdf["steps"], lambda prob: prob <= uniform))
