"""Keyed lookups of each bot's current members, backed by Spark's state store.

A membership table would require a scan and a version merge in every batch. The state holds only
the sorted IDs of current members, sharded by chat within each bot, so lookup cost is independent
of membership churn and of the number of other bots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_LEAVES, _JOINS, _ASKS_FOR_CHAT, _ASKS_FOR_ALL = range(4)


def look_up_members(
    changes: DataFrame, bots: DataFrame, chats: DataFrame | None, num_shards: int
) -> DataFrame:
    """Emit (bot_id, chat_id) per batch for all members of ``bots`` and any members in ``chats``.

    All three inputs are streams. The batch's ``changes`` (bot_id, chat_id, active, commit) are
    applied first, in commit order. ``num_shards`` must not change for a given checkpoint.
    """

    def build_requests(df: DataFrame, kind: Column, commit: Column) -> DataFrame:
        shard = F.pmod(F.xxhash64("chat_id"), F.lit(num_shards)).alias("shard")
        return df.select(
            "bot_id", shard, "chat_id", kind.alias("kind"), commit.alias("commit")
        )

    # Avoid nulls in every column: pandas would cast the IDs to floats and lose precision.
    placeholder = F.lit(0)
    all_shards = F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    requests = build_requests(
        changes, F.when(changes.active, _JOINS).otherwise(_LEAVES), changes.commit
    )
    bot_ids = bots.select("bot_id").mapInArrow(
        _deduplicate_within_batch, "bot_id bigint"
    )
    requests = requests.union(
        bot_ids.select(
            "bot_id", all_shards, placeholder, F.lit(_ASKS_FOR_ALL), placeholder
        )
    )
    if chats is not None:
        requests = requests.union(
            build_requests(chats, F.lit(_ASKS_FOR_CHAT), placeholder)
        )
    return requests.groupBy("bot_id", "shard").applyInPandasWithState(
        _process_shard,
        "bot_id bigint, chat_id bigint",
        "members binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _deduplicate_within_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate bot IDs per Arrow batch to reduce lookups without Spark's stateful distinct."""
    for batch in batches:
        yield pa.record_batch({"bot_id": batch["bot_id"].unique()})


def _process_shard(
    key: tuple[int, int], parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    _, _, chat_ids, kinds, commits = np.concatenate(
        [part.to_numpy(np.int64) for part in parts]
    ).T
    members = np.frombuffer(state.get[0] if state.exists else b"", np.int64)
    if len(change_indices := np.flatnonzero(kinds <= _JOINS)):
        newest_first = change_indices[np.argsort(-commits[change_indices])]
        changed_ids, first_indices = np.unique(
            chat_ids[newest_first], return_index=True
        )
        added_ids = changed_ids[kinds[newest_first[first_indices]] == _JOINS]
        members = np.union1d(
            np.setdiff1d(members, changed_ids, assume_unique=True), added_ids
        )
        if len(members):
            state.update((members.tobytes(),))
        else:
            state.remove()
    if _ASKS_FOR_ALL not in kinds:
        members = np.intersect1d(members, chat_ids[kinds == _ASKS_FOR_CHAT])
    if len(members):
        yield pd.DataFrame(
            {"bot_id": np.full(len(members), key[0]), "chat_id": members}
        )
