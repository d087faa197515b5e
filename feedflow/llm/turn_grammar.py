"""Minimum-cost repair of turn sequences, computed on their grammar-compressed form.

A well-formed conversation is either empty or an optional system turn followed by user/assistant
pairs. A four-state automaton accepts this language. Each run of turns has a min-plus *transfer
matrix* holding the minimum-cost edits between every pair of states. Re-Pair (Larsson and Moffat,
1999) finds runs shared across sequences, so each grammar rule needs only one matrix product,
however often it occurs.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

# A turn is encoded as the symbol 4 * fault + role. END marks the end of a conversation.
ROLE_INITIALS = "sua"
OTHER_ROLE = 3
SOUND, TRUNCATED, UNUSABLE = range(3)
END = 12

START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
_ACCEPTING_STATES = (START, _AFTER_ASSISTANT)
_TRANSITIONS = {
    (START, "s"): _AFTER_SYSTEM,
    (START, "u"): _AFTER_USER,
    (_AFTER_SYSTEM, "u"): _AFTER_USER,
    (_AFTER_USER, "a"): _AFTER_ASSISTANT,
    (_AFTER_ASSISTANT, "u"): _AFTER_USER,
}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a turn is free, but retaining a truncated one adds a penalty."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Edits must cost at least 1, and a truncated turn at least 0."
            )


class Path(NamedTuple):
    """A minimum-cost edit path to state ``end``.

    ``audit`` is the edit script, stored as a rope: either a string or a pair of ropes.
    """

    end: int
    cost: int
    audit: str | tuple

    def letters(self) -> str:
        parts, stack = [], [self.audit]
        while stack:
            rope = stack.pop()
            if isinstance(rope, str):
                parts.append(rope)
            else:
                stack += reversed(rope)
        return "".join(parts)


# One row of paths per start state, sorted by edit script. Insertions belong to the following turn,
# so no script for a run of turns is a prefix of another and this order is enough to break all ties.
Matrix = Sequence[Sequence[Path]]


def product(left: Matrix, right: Matrix) -> Matrix:
    """Return the min-plus product: the transfer matrix for ``left`` followed by ``right``."""
    rows = []
    for paths in left:
        best: dict[int, Path] = {}
        for middle, left_cost, left_script in paths:
            for end, right_cost, right_script in right[middle]:
                if end not in best or left_cost + right_cost < best[end].cost:
                    best.pop(end, None)
                    best[end] = Path(
                        end, left_cost + right_cost, (left_script, right_script)
                    )
        rows.append(list(best.values()))
    return rows


def path_between(matrix: Matrix, start: int, end: int) -> Path:
    return next(path for path in matrix[start] if path.end == end)


def transfer_matrices(
    sequences: Iterable[bytes], costs: EditCosts
) -> dict[bytes, Matrix]:
    """Compute the transfer matrix of each non-empty symbol sequence using one shared grammar."""
    distinct = sorted(set(sequences))
    rules, compressed = re_pair_compress(distinct)
    matrices = [_turn_matrix(symbol, costs) for symbol in range(END)] + [
        _end_matrix(costs)
    ]
    for left, right in rules:
        matrices.append(product(matrices[left], matrices[right]))
    return {
        sequence: reduce(product, (matrices[symbol] for symbol in symbols))
        for sequence, symbols in zip(distinct, compressed)
    }


def re_pair_compress(
    sequences: Sequence[bytes],
) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Replace the most frequent adjacent pair with a new symbol until no pair repeats.

    Returns the grammar rules, numbered from ``END + 1``, and the compressed sequences.
    """
    symbols = [
        None,
        *(symbol for sequence in sequences for symbol in (*sequence, None)),
    ]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    pair_positions: dict[tuple[int, int], set[int]] = defaultdict(set)

    def pairs_at(*starts: int) -> Iterator[tuple[tuple[int, int], int]]:
        for start in starts:
            if None not in (pair := (symbols[start], symbols[next_pos[start]])):
                yield pair, start

    for pair, start in pairs_at(*range(len(symbols) - 1)):
        pair_positions[pair].add(start)
    heap = sorted((-len(positions), pair) for pair, positions in pair_positions.items())
    rules = []
    while heap and heap[0][0] < -1:
        neg_count, top_pair = heapq.heappop(heap)
        positions, changed_pairs = pair_positions[top_pair], {top_pair}
        if len(positions) == -neg_count:
            rules.append(top_pair)
            # Replacing one occurrence invalidates the next if the two overlap.
            for first in filter(positions.__contains__, sorted(positions)):
                second = next_pos[first]
                for pair, start in pairs_at(prev_pos[first], first, second):
                    pair_positions[pair].discard(start)
                symbols[first], next_pos[first] = END + len(rules), next_pos[second]
                prev_pos[next_pos[second]] = first
                for pair, start in pairs_at(prev_pos[first], first):
                    pair_positions[pair].add(start)
                    changed_pairs.add(pair)
        for pair in changed_pairs:
            heapq.heappush(heap, (-len(pair_positions[pair]), pair))

    compressed, position = [], 0
    while position < len(symbols) - 1:
        if symbols[position] is None:
            compressed.append([])
        else:
            compressed[-1].append(symbols[position])
        position = next_pos[position]
    return rules, compressed


def apply_turn_edits(sequence: bytes, state: int, edit_script: str) -> Iterator[tuple]:
    """Apply an edit script, yielding (old position or None, new role or None, edit) per output turn."""
    position = 0
    for edit in edit_script:
        if edit != "D":
            role = None if edit == "K" else _expected_role(state)
            yield None if edit == "I" else position, role, edit
            state = _TRANSITIONS[
                state, role[0] if role else ROLE_INITIALS[sequence[position] % 4]
            ]
        position += edit != "I"


def _expected_role(state: int) -> str:
    return "assistant" if state == _AFTER_USER else "user"


def _next_expected_state(state: int) -> int:
    return _TRANSITIONS[state, _expected_role(state)[0]]


def _insertion_paths(state: int, costs: EditCosts) -> Iterator[Path]:
    """Yield paths that insert zero, one or two turns. A third would only revisit an earlier state."""
    for count in range(3):
        yield Path(state, count * costs.insert, "I" * count)
        state = _next_expected_state(state)


def _turn_matrix(symbol: int, costs: EditCosts) -> Matrix:
    fault, role = divmod(symbol, 4)
    role_initial = ROLE_INITIALS[role : role + 1]
    penalty = costs.truncated * (fault == TRUNCATED)

    def extend_path(state: int, cost: int, edit_script: str) -> Iterator[Path]:
        yield Path(state, cost + costs.delete, f"{edit_script}D")
        if fault != UNUSABLE:
            yield Path(
                _next_expected_state(state),
                cost + penalty + costs.rerole,
                f"{edit_script}R",
            )
            if (state, role_initial) in _TRANSITIONS:
                yield Path(
                    _TRANSITIONS[state, role_initial], cost + penalty, f"{edit_script}K"
                )

    def build_row(start: int) -> list[Path]:
        paths = [
            path
            for prefix in _insertion_paths(start, costs)
            for path in extend_path(*prefix)
        ]
        best = {path.end: path for path in sorted(paths, reverse=True)}
        return sorted(best.values(), key=lambda path: path.audit)

    return [build_row(start) for start in _STATES]


def _end_matrix(costs: EditCosts) -> Matrix:
    """Build the matrix for ``END``, which completes the last pair and resets to ``START``."""
    final_paths = (
        next(p for p in _insertion_paths(start, costs) if p.end in _ACCEPTING_STATES)
        for start in _STATES
    )
    return [[path._replace(end=START)] for path in final_paths]
