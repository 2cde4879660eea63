"""Find the minimum-cost edits that turn a role sequence into a valid dialogue, using the Four Russians method.

A valid dialogue is empty, or an optional system turn followed by one or more user/assistant pairs. A four-state
automaton recognizes this grammar, and a cost vector holds each state's minimum cost for the remaining rows.
Costs differ between states by at most a few edits, so there are finitely many vectors after subtracting their
minimum. Each gets an ID, and a lookup table maps the vector after a block of rows to the vector before it
(Masek and Paterson, "A Faster Algorithm Computing String Edit Distances", 1980).

Ties are broken from left to right, which requires the suffix costs. Blocks are therefore looked up in reverse,
each is expanded backward into per-row vectors, and the edits are then chosen in a forward pass.
"""

from dataclasses import dataclass
from itertools import accumulate, product
from typing import NamedTuple

import numpy as np

# Automaton states and their transitions, keyed by role initial.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
_TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_COMPLETE = (START, AFTER_ASSISTANT)

# A row's symbol is its role's 1-based index in `ROLE_INITIALS` (0 for other roles), plus `TRUNCATED` if truncated.
# `UNUSABLE` marks a row that must be deleted, `END` terminates a conversation, and `_FILLER` pads a block.
ROLE_INITIALS = ("s", "u", "a")
TRUNCATED, UNUSABLE, END, _FILLER = 4, 8, 9, 10
_SYMBOLS = range(_FILLER + 1)

Vector = tuple[int, ...]


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit type. Keeping a row is free; a truncated row adds the `truncated` penalty unless deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                f"an edit must cost at least 1, and truncation at least 0; got {self}"
            )


class Edit(NamedTuple):
    """An edit. `letter` is D (delete), I (insert), K (keep) or R (rerole); `role` is the inserted or assigned role."""

    letter: str
    role: str | None
    cost: int
    state: int


class BlockTables:
    """Precomputed transition tables for the given costs. Vectors are passed by ID, and any ID is valid after `END`.

    A move is the edit sequence for one symbol: insertions, then the row's own edit. `moves` lists the moves in use.
    """

    def __init__(self, costs: EditCosts, block_length: int = 4) -> None:
        self._costs = costs
        self._block_length = block_length
        vectors, self._step = self._reachable_vectors()

        move_ids: dict[tuple[Edit, ...], int] = {}
        self._choice = {}
        for (vector_id, vector), symbol, state in product(
            enumerate(vectors), _SYMBOLS, STATES
        ):
            move, next_state = self._best_move(vector, symbol, state)
            self._choice[vector_id, symbol, state] = (
                move_ids.setdefault(move, len(move_ids)),
                next_state,
            )
        self.moves = list(move_ids)

        # A block's last symbol is the most significant digit of its column index.
        step_table = np.array(self._step, np.min_scalar_type(len(vectors)))
        self._jump = np.arange(len(vectors))
        for _ in range(block_length):
            self._jump = step_table[self._jump].reshape(len(vectors), -1)

    def vectors_before(self, symbols: list[int]) -> np.ndarray:
        """Map each possible vector ID after `symbols` to the vector ID before them."""
        vector_ids = np.arange(len(self._jump))
        for block in reversed(self._blocks(symbols)):
            vector_ids = self._jump[vector_ids, _block_column_index(block)]
        return vector_ids

    def trace(
        self, symbols: list[int], state: int, end_vector_id: int
    ) -> tuple[list[int], int]:
        """Return each symbol's move ID and the final state, given the initial `state` and the final vector's ID."""
        blocks = self._blocks(symbols)
        block_end_ids = accumulate(
            reversed(blocks[1:]),
            lambda acc, block: self._jump[acc, _block_column_index(block)],
            initial=end_vector_id,
        )
        move_ids = []
        for block, block_end_id in zip(
            blocks, reversed(list(block_end_ids)), strict=True
        ):
            vector_ids = accumulate(
                reversed(block[1:]),
                lambda acc, symbol: self._step[acc][symbol],
                initial=block_end_id,
            )
            for symbol, vector_id in zip(
                block, reversed(list(vector_ids)), strict=True
            ):
                move_id, state = self._choice[vector_id, symbol, state]
                move_ids.append(move_id)
        return move_ids[: len(symbols)], state

    def _blocks(self, symbols: list[int]) -> list[list[int]]:
        padded = symbols + [_FILLER] * (-len(symbols) % self._block_length)
        return [
            padded[start : start + self._block_length]
            for start in range(0, len(padded), self._block_length)
        ]

    def _reachable_vectors(self) -> tuple[list[Vector], list[list[int]]]:
        """Return all reachable normalized vectors and a table of predecessor IDs by vector and symbol."""
        vectors, step_table = [self._before((), END)], []
        vector_ids = {vectors[0]: 0}
        while len(step_table) < len(vectors):
            predecessors = [
                _normalize_costs(self._before(vectors[len(step_table)], symbol))
                for symbol in _SYMBOLS
            ]
            step_table.append(
                [
                    vector_ids.setdefault(vector, len(vector_ids))
                    for vector in predecessors
                ]
            )
            vectors = list(vector_ids)
        return vectors, step_table

    def _before(self, suffix_costs: Vector, symbol: int) -> Vector:
        return tuple(
            min(cost for cost, _, _ in self._options(suffix_costs, symbol, state))
            for state in STATES
        )

    def _best_move(
        self, suffix_costs: Vector, symbol: int, state: int
    ) -> tuple[tuple[Edit, ...], int]:
        options = self._options(suffix_costs, symbol, state)
        return min(
            options, key=lambda option: (option[0], [edit.letter for edit in option[1]])
        )[1:]

    def _options(
        self, suffix_costs: Vector, symbol: int, state: int
    ) -> list[tuple[int, tuple[Edit, ...], int]]:
        """List candidate moves as (cost including the suffix, edits, next state).

        At most two insertions are considered, since a third would create a cycle.
        """
        if symbol == _FILLER:
            return [(suffix_costs[state], (), state)]
        options, insertions = [], ()
        for _ in range(3):
            insert_cost = len(insertions) * self._costs.insert
            if symbol != END:
                row_edits = self._row_edits(symbol, state)
                options += [
                    (
                        insert_cost + edit.cost + suffix_costs[edit.state],
                        (*insertions, edit),
                        edit.state,
                    )
                    for edit in row_edits
                ]
            elif state in _COMPLETE:
                options.append((insert_cost, insertions, state))
            role = _EXPECTED_ROLE[state]
            state = _TRANSITIONS[state][role[0]]
            insertions += (Edit("I", role, self._costs.insert, state),)
        return options

    def _row_edits(self, symbol: int, state: int) -> list[Edit]:
        edits = [Edit("D", None, self._costs.delete, state)]
        if symbol == UNUSABLE:
            return edits
        is_truncated, role_index = divmod(symbol, TRUNCATED)
        penalty = is_truncated * self._costs.truncated
        role = _EXPECTED_ROLE[state]
        initial = (None, *ROLE_INITIALS)[role_index]
        if initial in _TRANSITIONS[state]:
            edits.append(Edit("K", None, penalty, _TRANSITIONS[state][initial]))
        return [
            *edits,
            Edit("R", role, self._costs.rerole + penalty, _TRANSITIONS[state][role[0]]),
        ]


def _normalize_costs(vector: Vector) -> Vector:
    return tuple(cost - min(vector) for cost in vector)


def _block_column_index(block: list[int]) -> int:
    return sum(
        symbol * len(_SYMBOLS) ** position for position, symbol in enumerate(block)
    )
