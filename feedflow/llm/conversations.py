"""Repair the structure of chat conversations using minimum-cost edits.

Conversations are processed in *segments* of bounded size, and most fit in a single segment. Spark
encodes each segment as a string of role and fault symbols, so the text is never sent to Python.
There, all segments in a batch share one grammar and its transfer matrices (see ``turn_grammar``).

Longer conversations are split into segments that are repaired in parallel. Their matrices are
multiplied in a tree reduction, then the minimum-cost path is traced back down the tree to find each
segment's entry and exit state. The result does not depend on the segment boundaries.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.llm import turn_grammar as grammar
from feedflow.llm.rows import quoted_col, get_configured_session
from feedflow.llm.text import digest
from feedflow.llm.turn_grammar import EditCosts
from feedflow.operators.ordered import lead, partition_ordered_groups, lag, running_sum
from feedflow.storage.scratch import materialize, materialize_with_metrics

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = [".", "!", "?"]
_VALID_ROLE_TRANSITIONS = ["su", "ua", "au"]
# A turn adds one to its segment's size, plus one for each full block of this many bytes of text.
_BYTES_PER_TURN = 4096
_MATRIX_SCHEMA = "array<array<struct<end int, cost bigint>>>"
_EDITS_SCHEMA = "struct<cost bigint, audit string, steps array<struct<old int, role string, edit string>>>"


def repair_conversations(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    costs: EditCosts = EditCosts(),
    segment_turns: int = 512,
) -> DataFrame:
    """Edit each conversation into an optional system turn followed by user-assistant pairs.

    Returns one row per ``conv_id`` and ``segment`` with the repaired ``turns`` (original turn
    number, role, text, edit), an ``audit`` string of all edits (Keep, Rerole, Delete, Insert), the
    ``COUNT_COLUMNS`` and ``is_whole``, which is true if the segment is the entire conversation.
    Cost ties are broken by the lexicographically smallest audit string.

    Turns are ordered by number, nulls first, then by role and text. Roles are identified by their
    first letter. A turn gets the first fault that applies: ``blank`` (null or whitespace only),
    ``duplicate`` (same role and text as an earlier turn, including duplicate rows) or ``truncated``
    (does not end in . ! or ?). Blank and duplicate turns are always deleted. ``illegal`` counts
    invalid role transitions between adjacent turns, and ``gaps`` counts missing turn numbers.

    A null role is treated as unknown, and null ids form one conversation. Texts may be any length,
    other columns are ignored, and empty input returns no rows. ``segment_turns`` only limits the
    size of each output row.
    """
    if segment_turns < 2:
        raise ValueError("A segment needs room for two turns.")
    get_configured_session(turns)
    text = quoted_col(text_col)
    turn = F.struct(
        quoted_col(turn_col).cast("bigint").alias("turn"),
        quoted_col(role_col).alias("role"),
        text.alias("text"),
    )
    size = 1 + F.floor(F.zeroifnull(F.octet_length(text)) / _BYTES_PER_TURN)
    # Wrap the id in a struct to make the join key null-safe.
    key = F.struct(quoted_col(id_col).alias("id"))
    rows = turns.select(key.alias("key"), turn.alias("turn"), size.alias("size"))

    sizes = rows.groupBy("key").agg(F.sum("size").alias("size"))
    oversized, metrics = materialize_with_metrics(
        sizes.where(sizes.size > segment_turns), most=F.max("size")
    )
    if metrics["most"] is None:
        return _repair(_build_single_segments(rows), costs)
    single_segments = _build_single_segments(rows.join(oversized, "key", "left_anti"))
    split_segments = materialize(
        _split_long_conversations(
            rows.join(oversized, "key", "left_semi"), segment_turns
        )
    )
    matrices = split_segments.select(
        "key", "segment", _compute_cost_matrix(F.col("symbols"), costs).alias("matrix")
    )
    boundary_states = _resolve_boundary_states(
        matrices, metrics["most"] // segment_turns, segment_turns
    )
    return _repair(
        single_segments.unionByName(
            split_segments.join(boundary_states, ["key", "segment"])
        ),
        costs,
    )


def explode_repaired_turns(segments: DataFrame) -> DataFrame:
    """Return one row per repaired turn: conv_id, zero-based turn, role, text, edit and old_turn."""
    turn_count = F.size("turns")
    ordered = partition_ordered_groups(
        segments.select("conv_id", "segment", "turns"), ["conv_id"], ["segment"]
    )
    with_offsets = ordered.scan(through=running_sum(turn_count)).rows
    exploded = with_offsets.select(
        "conv_id", (F.col("through") - turn_count).alias("first"), F.posexplode("turns")
    )
    return exploded.selectExpr(
        "conv_id",
        "first + pos AS turn",
        "col.role",
        "col.text",
        "col.edit",
        "col.turn AS old_turn",
    )


def summarize(segments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate segments per conversation into ``COUNT_COLUMNS``, ``audit`` and ``extra_aggs``.

    ``gaps`` is null if it overflows 64 bits.
    """
    totals = [F.sum(name).try_cast("bigint").alias(name) for name in COUNT_COLUMNS]
    audits = F.sort_array(F.collect_list(F.struct("segment", "audit")))["audit"]
    return segments.groupBy("conv_id").agg(
        *totals, F.array_join(audits, "").alias("audit"), *extra_aggs
    )


def _build_single_segments(rows: DataFrame) -> DataFrame:
    segments = rows.groupBy("key").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    segments = segments.withColumns(
        {
            "segment": F.lit(0).cast("bigint"),
            "before": F.lit(None).cast("struct<turn bigint, role string>"),
            "is_last": F.lit(True),
            "identities": F.transform("turns", _turn_dedup_key),
        }
    )
    duplicate_flags = F.transform(
        "identities", lambda key, i: F.array_position("identities", key) <= i
    )
    boundary_states = {"entry": F.lit(grammar.START), "exit": F.lit(grammar.START)}
    return _diagnose(segments.withColumn("repeats", duplicate_flags)).withColumns(
        boundary_states
    )


def _split_long_conversations(rows: DataFrame, segment_turns: int) -> DataFrame:
    """Split long conversations into numbered segments. No task holds an entire conversation."""
    # Identical rows need a tiebreaker to be split across segments. Their order does not matter.
    indexed = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
    indexed = indexed.withColumn("identity", _turn_dedup_key(F.col("turn")))
    dedup_groups = partition_ordered_groups(
        indexed.select("key", "identity", "turn.turn", "row"),
        ["key", "identity"],
        ["turn", "row"],
    )
    duplicates = dedup_groups.scan(earlier=lag("row")).rows.where("earlier IS NOT NULL")
    flagged = indexed.join(duplicates.select("row", "earlier"), "row", "left")
    flagged = flagged.withColumn("place", F.struct("turn.turn", "turn.role"))
    with_offsets = partition_ordered_groups(flagged, ["key"], ["turn", "row"]).scan(
        through=running_sum("size"), before=lag("place"), after=lead("row")
    )
    segment = F.floor((F.col("through") - 1) / segment_turns).alias("segment")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("through", "turn", "earlier", "before"))
    )
    segments = with_offsets.rows.groupBy("key", segment).agg(
        sorted_turns["turn"].alias("turns"),
        F.transform(
            sorted_turns["earlier"], lambda prev_row: prev_row.isNotNull()
        ).alias("repeats"),
        sorted_turns[0]["before"].alias("before"),
        F.bool_or(F.col("after").isNull()).alias("is_last"),
    )
    return _diagnose(segments)


def _turn_dedup_key(turn: Column) -> Column:
    return F.struct(turn["role"].alias("role"), digest(turn["text"]).alias("text"))


def _role_initial(turn: Column) -> Column:
    return F.coalesce(F.left(turn["role"], F.lit(1)), F.lit(""))


def _diagnose(segments: DataFrame) -> DataFrame:
    """Count each segment's faults and encode its turns as ``symbols``."""

    def get_last_char(turn: Column) -> Column:
        return F.right(
            F.rtrim(F.coalesce(turn["text"], F.lit("")), F.lit(_WHITESPACE)), F.lit(1)
        )

    def classify_fault(last_char: Column, is_duplicate: Column) -> Column:
        return (
            F.when(last_char == "", "blank")
            .when(is_duplicate, "duplicate")
            .when(~last_char.isin(_SENTENCE_ENDS), "truncated")
        )

    def encode_turn(turn: Column, fault: Column) -> Column:
        role_index = (
            F.array_position(F.lit(list(grammar.ROLE_INITIALS)), _role_initial(turn))
            - 1
        )
        fault_code = F.when(fault.isNull(), grammar.SOUND).when(
            fault == "truncated", grammar.TRUNCATED
        )
        role_code = F.when(role_index >= 0, role_index).otherwise(grammar.OTHER_ROLE)
        return F.char(4 * fault_code.otherwise(grammar.UNUSABLE) + role_code)

    def is_illegal_transition(prev_turn: Column, turn: Column) -> Column:
        transition = F.concat(_role_initial(prev_turn), _role_initial(turn))
        return prev_turn.isNotNull() & ~transition.isin(_VALID_ROLE_TRANSITIONS)

    def count_missing_turns(prev_turn: Column, turn: Column) -> Column:
        return F.greatest(
            turn["turn"].cast("decimal(20)") - prev_turn["turn"] - 1, F.lit(0)
        )

    def count_matches(values: Column | str, target: object) -> Column:
        return F.size(F.filter(values, lambda value: value == target))

    turn_metadata = F.transform("turns", lambda turn: turn.dropFields("text"))
    prev_turns = F.slice(
        F.array_prepend(turn_metadata, F.col("before")), 1, F.size("turns")
    )
    zero = F.lit(0).cast("decimal(38)")
    gaps = F.aggregate(
        F.zip_with(prev_turns, "turns", count_missing_turns),
        zero,
        lambda acc, x: acc + x,
    )
    end_symbol = F.when(F.col("is_last"), chr(grammar.END)).otherwise("")
    symbols = F.concat(
        F.array_join(F.zip_with("turns", "faults", encode_turn), ""), end_symbol
    )
    faults = F.zip_with(F.transform("turns", get_last_char), "repeats", classify_fault)
    return segments.withColumn("faults", faults).select(
        "key",
        "segment",
        (F.col("before").isNull() & F.col("is_last")).alias("is_whole"),
        "turns",
        gaps.alias("gaps"),
        *[
            count_matches("faults", name).alias(name)
            for name in ("blank", "duplicate", "truncated")
        ],
        count_matches(
            F.zip_with(prev_turns, "turns", is_illegal_transition), True
        ).alias("illegal"),
        symbols.cast("binary").alias("symbols"),
    )


def _repair(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Apply the minimum-cost edits from each segment's ``entry`` state to its ``exit`` state."""

    @F.arrow_udf(_EDITS_SCHEMA)
    def find_min_cost_edits(
        symbols: pa.Array, entries: pa.Array, exits: pa.Array
    ) -> pa.Array:
        rows = list(zip(symbols.to_pylist(), entries.to_pylist(), exits.to_pylist()))
        matrices = grammar.transfer_matrices((row[0] for row in rows), costs)
        solutions = {}
        for sequence, entry_state, exit_state in set(rows):
            path = grammar.path_between(matrices[sequence], entry_state, exit_state)
            audit = path.letters()
            steps = list(grammar.apply_turn_edits(sequence, entry_state, audit))
            solutions[sequence, entry_state, exit_state] = (path.cost, audit, steps)
        step_type = pa.struct(
            {"old": pa.int32(), "role": pa.string(), "edit": pa.string()}
        )
        result_type = pa.struct(
            {"cost": pa.int64(), "audit": pa.string(), "steps": pa.list_(step_type)}
        )
        return pa.array([solutions[row] for row in rows], result_type)

    def apply_edit(step: Column) -> Column:
        original_turn = F.get("turns", step["old"])
        return F.struct(
            original_turn["turn"].alias("turn"),
            F.coalesce(step["role"], original_turn["role"]).alias("role"),
            F.coalesce(original_turn["text"], F.lit("")).alias("text"),
            step["edit"].alias("edit"),
        )

    return segments.withColumn(
        "edits", find_min_cost_edits("symbols", "entry", "exit")
    ).select(
        F.col("key.id").alias("conv_id"),
        "segment",
        "is_whole",
        *COUNT_COLUMNS[:-1],
        "edits.cost",
        "edits.audit",
        F.transform("edits.steps", apply_edit).alias("turns"),
    )


def _drop_audits(matrices: list[grammar.Matrix]) -> pa.Array:
    matrix_type = pa.list_(pa.list_(pa.struct({"end": pa.int32(), "cost": pa.int64()})))
    return pa.array(
        [[[path[:2] for path in row] for row in matrix] for matrix in matrices],
        matrix_type,
    )


def _compute_cost_matrix(symbols: Column, costs: EditCosts) -> Column:
    @F.arrow_udf(_MATRIX_SCHEMA)
    def compute_matrices(sequences: pa.Array) -> pa.Array:
        matrices = grammar.transfer_matrices(sequences.to_pylist(), costs)
        return _drop_audits([matrices[sequence] for sequence in sequences.to_pylist()])

    return compute_matrices(symbols)


def _multiply_matrices(stored_matrices: pa.ListScalar) -> grammar.Matrix:
    """Multiply stored matrices. The product's audit strings record the state after each matrix."""
    matrices = (
        [
            [grammar.Path(path["end"], path["cost"], str(path["end"])) for path in row]
            for row in matrix
        ]
        for matrix in stored_matrices.as_py()
    )
    return reduce(grammar.product, matrices)


def _resolve_boundary_states(
    matrices: DataFrame, last_segment: int, fan_in: int
) -> DataFrame:
    """Find each segment's ``entry`` and ``exit`` state on its conversation's minimum-cost path."""

    @F.arrow_udf(_MATRIX_SCHEMA)
    def multiply_groups(groups: pa.Array) -> pa.Array:
        return _drop_audits([_multiply_matrices(group) for group in groups])

    @F.arrow_udf("array<int>")
    def trace_states(groups: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
        state_paths = [
            [
                entry_state,
                *map(
                    int,
                    grammar.path_between(
                        _multiply_matrices(group), entry_state, exit_state
                    ).letters(),
                ),
            ]
            for group, entry_state, exit_state in zip(
                groups, entries.to_pylist(), exits.to_pylist()
            )
        ]
        return pa.array(state_paths, pa.list_(pa.int32()))

    children = F.sort_array(F.collect_list(F.struct("segment", "matrix"))).alias(
        "parts"
    )
    parent = F.floor(F.col("segment") / fan_in).alias("segment")
    groups = materialize(matrices.groupBy("key", parent).agg(children))
    if last_segment < fan_in:
        groups = groups.withColumns(
            {"entry": F.lit(grammar.START), "exit": F.lit(grammar.START)}
        )
    else:
        parent_matrices = groups.select(
            "key", "segment", multiply_groups("parts.matrix").alias("matrix")
        )
        boundary_states = _resolve_boundary_states(
            parent_matrices, last_segment // fan_in, fan_in
        )
        groups = groups.join(boundary_states, ["key", "segment"])
    with_states = groups.withColumn(
        "states", trace_states("parts.matrix", "entry", "exit")
    )
    return with_states.select(
        "key", "states", F.posexplode("parts.segment")
    ).selectExpr(
        "key", "col AS segment", "states[pos] AS entry", "states[pos + 1] AS exit"
    )
