"""URL allow and block rules, applied with a Bloom filter cascade instead of a join.

Following Larisch et al., "CRLite" (2017), the first level holds the rule keys, the second holds the
corpus keys that are false positives in the first, the third holds the rule keys that are false
positives in the second, and so on until a level has no false positives. Lookups are exact for every
key in the corpus used to build the cascade, at a cost of a few bytes per rule.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.llm.rows import quoted_col, get_configured_session, share, unique_name
from feedflow.llm.text import ascii_lower, digest, digests_to_uint64_pairs, splitmix64
from feedflow.storage.scratch import materialize, materialize_with_metrics

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_MATCH_SCHEMA = "position int, blocked boolean"


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over digests from :func:`~feedflow.llm.text.digests_to_uint64_pairs`."""

    bits: np.ndarray
    probes: int
    salt: int

    @classmethod
    def of(cls, keys: np.ndarray, error_rate: float, salt: int) -> BloomFilter:
        probes = max(1, round(-math.log2(error_rate)))
        num_bytes = math.ceil(len(keys) * probes / math.log(2) / 8) + 1
        bloom = cls(np.zeros(num_bytes, np.uint8), probes, salt)
        for bit_indices in bloom._places(keys):
            np.bitwise_or.at(
                bloom.bits, bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)
            )
        return bloom

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for bit_indices in self._places(keys):
            found &= (self.bits[bit_indices >> 3] >> (bit_indices & 7) & 1).astype(bool)
        return found

    def _places(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        state = splitmix64(keys[:, 0] + np.uint64(self.salt)) ^ keys[:, 1]
        for _ in range(self.probes):
            state = splitmix64(state)
            yield state % np.uint64(8 * len(self.bits))


@dataclass(frozen=True)
class BloomFilterCascade:
    """An exact membership test for the members and non-members it was built from."""

    levels: list[BloomFilter]

    @classmethod
    def of(
        cls,
        members: np.ndarray,
        non_members: np.ndarray,
        first_level: BloomFilter | None = None,
    ):
        """Build a cascade. Given ``first_level``, ``non_members`` only needs its false positives."""
        levels = []
        while len(members):
            level = (
                first_level
                if first_level and not levels
                else BloomFilter.of(members, 0.5, len(levels))
            )
            levels.append(level)
            members, non_members = non_members[level.contains(non_members)], members
        return cls(levels)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a membership mask. A key is a member if it passes an odd number of levels."""
        levels_passed = np.zeros(len(keys), int)
        active_indices = np.arange(len(keys))
        for level in self.levels:
            active_indices = active_indices[level.contains(keys[active_indices])]
            levels_passed[active_indices] += 1
        return levels_passed % 2 == 1


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = "allow",
    rules_per_cascade: int = 2_000_000,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns using (host, path, verdict) ``rules``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
    path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path; a null
    path is treated as empty. The longest match wins, with ties broken by the longer host. For
    duplicate rules, ``block`` takes precedence over ``allow``. Rules without a host or verdict are
    ignored. If no rule matches, ``rule`` is null and the verdict is ``default``. Duplicate rows get
    identical results, URLs may be of any length, and empty input returns an empty DataFrame.

    ``pages`` is scanned more than once and must not change between scans. ``rules_per_cascade``
    limits how much is collected and broadcast: larger rule sets are applied in sequential batches.
    """
    get_configured_session(pages)
    unique_rules, metrics = materialize_with_metrics(
        _deduplicate_rules(rules),
        rules=F.count("*"),
        shapes=F.collect_set(F.array("labels", "path_length")),
        invalid=F.max("invalid"),
    )
    if metrics["invalid"] is not None:
        raise ValueError(
            f"A verdict is 'allow' or 'block', not {metrics['invalid']!r}."
        )

    url = F.coalesce(quoted_col(url_col), F.lit(""))
    host = ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    keys_col = unique_name("keys")
    best_match_col = unique_name("best")
    no_match = F.lit(None).cast(f"struct<{_MATCH_SCHEMA}>")
    result = pages.withColumns({"host": host, "path": path, best_match_col: no_match})
    result = result.withColumn(keys_col, _candidate_rule_keys(metrics["shapes"]))
    digests = F.transform(keys_col, digest)
    corpus_keys = result.select(F.explode(digests).alias("key"))

    num_batches = math.ceil(metrics["rules"] / rules_per_cascade)
    num_corpus_keys = (
        corpus_keys.agg(F.approx_count_distinct("key")).first()[0] if num_batches else 0
    )
    for batch_index in range(num_batches):
        batch_rules = unique_rules.where(
            F.pmod(F.xxhash64("key"), F.lit(num_batches)) == batch_index
        )
        match = _build_matcher(batch_rules, corpus_keys, num_corpus_keys)(digests)
        result = result.withColumn(best_match_col, F.least(best_match_col, match))
        if batch_index < num_batches - 1:
            result = materialize(result)

    blocked = F.col(best_match_col)["blocked"]
    verdict = F.when(blocked, "block").when(~blocked, "allow").otherwise(default)
    rule = F.get(keys_col, F.col(best_match_col)["position"])
    return result.withColumns({"rule": rule, "verdict": verdict}).drop(
        keys_col, best_match_col
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    verdict = F.col("verdict")
    # A URL's path is empty or starts with a slash, so rules with any other path can never match.
    is_usable = (
        (host != "")
        & ~host.contains("/")
        & path.rlike("^(/|\\z)")
        & verdict.isNotNull()
    )
    grouped = rules.where(is_usable).groupBy(
        digest(F.concat(host, path)).alias("key"),
        F.size(F.split(host, "[.]")).alias("labels"),
        F.length(path).alias("path_length"),
    )
    return grouped.agg(
        F.max(verdict == "block").alias("blocked"),
        F.max(F.when(~verdict.isin("allow", "block"), verdict)).alias("invalid"),
    )


def _candidate_rule_keys(shapes: Sequence[Sequence[int]]) -> Column:
    """Build a URL's candidate keys for the (host label count, path length) shapes, in priority order."""

    def build_candidate(shape: Column) -> Column:
        host = F.call_function("substring_index", F.col("host"), F.lit("."), -shape[0])
        key = F.concat(host, F.left("path", shape[1]))
        return F.struct(F.length(key), F.length(host), key.alias("key"))

    all_shapes = F.from_json(F.lit(str(sorted(shapes))), "array<array<int>>")
    applicable_shapes = F.filter(all_shapes, lambda shape: shape[1] <= F.length("path"))
    return F.array_distinct(
        F.sort_array(F.transform(applicable_shapes, build_candidate), asc=False)["key"]
    )


def _build_matcher(rules: DataFrame, corpus_keys: DataFrame, num_corpus_keys: int):
    """Build a UDF that maps a URL's key digests to the position and verdict of the first match."""
    table = rules.select("key", "blocked").toArrow()
    rule_keys = digests_to_uint64_pairs(table["key"])
    is_block = table["blocked"].to_numpy()
    first_level, positives = _build_first_level_filter(
        rule_keys, corpus_keys, num_corpus_keys
    )
    is_false_positive = ~np.isin(
        positives.view("V16").ravel(), rule_keys.view("V16").ravel()
    )
    rule_cascade = BloomFilterCascade.of(
        rule_keys, positives[is_false_positive], first_level
    )
    cascades = share(
        rules,
        (
            rule_cascade,
            BloomFilterCascade.of(rule_keys[is_block], rule_keys[~is_block]),
        ),
    )

    @F.arrow_udf(_MATCH_SCHEMA)
    def find_first_match(candidates: pa.Array) -> pa.Array:
        rule_cascade, block_cascade = cascades.value
        keys = digests_to_uint64_pairs(candidates.flatten())
        counts = candidates.value_lengths().to_numpy()
        hits = np.flatnonzero(rule_cascade.contains(keys))
        rows, first_indices = np.unique(
            np.repeat(np.arange(len(counts)), counts)[hits], return_index=True
        )
        position = np.full(len(counts), -1, np.int32)
        blocked = np.zeros(len(counts), bool)
        position[rows] = hits[first_indices] - (np.cumsum(counts) - counts)[rows]
        blocked[rows] = block_cascade.contains(keys[hits[first_indices]])
        fields = [pa.array(position), pa.array(blocked)]
        is_null = pa.array(position < 0)
        return pa.StructArray.from_arrays(fields, ["position", "blocked"], mask=is_null)

    return find_first_match


def _build_first_level_filter(
    rule_keys: np.ndarray, corpus_keys: DataFrame, num_corpus_keys: int
) -> tuple[BloomFilter, np.ndarray]:
    """Return a filter with about one false positive per rule key, and the corpus keys that pass it."""
    error_rate = min(
        0.5, (len(rule_keys) + 1) / (math.sqrt(2) * max(num_corpus_keys, 1))
    )
    while True:
        level = BloomFilter.of(rule_keys, error_rate, salt=0)
        broadcast_filter = share(corpus_keys, level)

        @F.arrow_udf("boolean")
        def might_contain(keys: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_filter.value.contains(digests_to_uint64_pairs(keys))
            )

        positives = materialize(corpus_keys.where(might_contain("key")).distinct())
        if positives.count() <= 3 * len(rule_keys) + 10_000:
            return level, digests_to_uint64_pairs(positives.toArrow()["key"])
        error_rate /= 4
