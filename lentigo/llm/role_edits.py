"""Find the minimum-cost edits that make a conversation's roles match ``(s?(ua)+)?``, using online Viterbi decoding.

Each row is encoded as one letter: ``s``, ``u`` or ``a`` for system, user or assistant and ``o`` for any other role,
in upper case if the row is truncated, or ``x`` if it must be deleted. An audit string has one letter per edit:
``K`` (keep), ``R`` (reassign role), ``D`` (delete) or ``I`` (insert).
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

EDIT_COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATION_COST = 3

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
_STATES = (START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT)
# Two inserts and a deletion let any state emulate any other, so a path trailing by more can never be optimal.
_PRUNING_THRESHOLD = 2 * EDIT_COSTS["I"] + EDIT_COSTS["D"]


class Transition(NamedTuple):
    """A transition into ``state``. Ties in path cost go to the lexicographically smallest label sequence."""

    state: int
    cost: int
    label: str | int


TransitionTable = Mapping[int, Sequence[Transition]] | Sequence[Sequence[Transition]]

_FINAL_TRANSITIONS = {
    state: [Transition(END, len(inserts) * EDIT_COSTS["I"], inserts)]
    for state, inserts in {
        START: "",
        AFTER_SYSTEM: "II",
        AFTER_USER: "I",
        AFTER_ASSISTANT: "",
    }.items()
}


class EditScript(NamedTuple):
    """Edits for a range of rows. Each repaired turn is (row index or None if inserted, new role or None if kept)."""

    cost: int
    audit: str
    turns: list[tuple[int | None, str | None]]


@dataclass(slots=True, eq=False)
class _Node:
    parent: "_Node | None"
    move: Transition
    total: int
    references: int = 0


class SurvivorPaths:
    """Tracks the best path into each state as the leaves of a backpointer tree.

    Nodes are reference counted and released along with their last child. Once the root has a single child, all
    survivors share that prefix, so its transitions are final and are emitted and discarded. Leaves stay sorted
    by their full unresolved suffixes, so ties are broken correctly regardless of suffix length.
    """

    def __init__(self, state: int):
        self._root = _Node(None, Transition(state, 0, ""), 0)
        self._tips = [self._root]

    def advance(self, transitions: TransitionTable) -> list[Transition]:
        """Extend each survivor by the ``transitions`` from its state, and return the transitions that became final."""
        best_by_state = {}
        for rank, leaf in enumerate(self._tips):
            for transition in transitions[leaf.move.state]:
                candidate = (
                    leaf.total + transition.cost,
                    rank,
                    transition.label,
                    transition,
                )
                best_by_state[transition.state] = min(
                    candidate, best_by_state.get(transition.state, candidate)
                )
        max_cost = min(best_by_state.values())[0] + _PRUNING_THRESHOLD
        sorted_candidates = sorted(
            best_by_state.values(), key=lambda candidate: candidate[1:3]
        )
        previous_leaves = self._tips
        self._tips = [
            _Node(previous_leaves[rank], transition, total)
            for total, rank, _, transition in sorted_candidates
            if total <= max_cost
        ]
        for leaf in self._tips:
            leaf.parent.references += 1
        for node in previous_leaves:
            while not node.references:
                node = node.parent
                node.references -= 1
        return self._coalesce()

    def standings(self) -> list[Transition]:
        """Return each survivor path as a single transition from the initial state, labelled with its rank."""
        return [
            Transition(leaf.move.state, leaf.total, rank)
            for rank, leaf in enumerate(self._tips)
        ]

    def _coalesce(self) -> list[Transition]:
        if self._root.references > 1:
            return []
        path, finalized = [self._tips[0]], []
        while path[-1].parent is not self._root:
            path.append(path[-1].parent)
        while self._root.references == 1:
            self._root = path.pop()
            finalized.append(self._root.move)
        self._root.parent = None
        return finalized


def viterbi_decode(
    state: int, steps: Iterable[TransitionTable]
) -> Iterator[Transition]:
    """Yield each transition of the best path as soon as it is final. The last step must lead to a single state."""
    return chain.from_iterable(map(SurvivorPaths(state).advance, steps))


@cache
def row_moves(letter: str) -> TransitionTable:
    """Build the transition table for one row. Each transition is up to two inserts, then an edit of the row itself."""
    transitions = {state: [] for state in _STATES}
    for source_state, outgoing in transitions.items():
        state = source_state
        for inserts in ("", "I", "II"):
            targets = (
                {"D": state}
                if letter == "x"
                else {
                    "D": state,
                    "R": _next_state(state),
                    "K": _state_after_keep(state, letter),
                }
            )
            for edit, target in targets.items():
                if target is not None:
                    penalty = TRUNCATION_COST if letter.isupper() and edit != "D" else 0
                    outgoing.append(
                        Transition(
                            target,
                            sum(map(EDIT_COSTS.get, inserts + edit)) + penalty,
                            inserts + edit,
                        )
                    )
            state = _next_state(state)
    return transitions


@lru_cache(maxsize=4096)
def edit_rows(letters: str, entry: int = START, exit_state: int = END) -> EditScript:
    """Return the minimum-cost edits from ``entry`` to ``exit_state``, breaking ties by the audit's ASCII order."""
    exit_transitions = {
        state: [Transition(END, 0, "")] * (state == exit_state) for state in _STATES
    }
    path = list(
        viterbi_decode(
            entry,
            [
                *map(row_moves, letters),
                _FINAL_TRANSITIONS if exit_state == END else exit_transitions,
            ],
        )
    )
    audit, turns, state, row_index = (
        "".join(transition.label for transition in path),
        [],
        entry,
        0,
    )
    for edit in audit:
        if edit == "K":
            turns.append((row_index, None))
            state = _state_after_keep(state, letters[row_index])
        elif edit != "D":
            state = _next_state(state)
            turns.append(
                (
                    row_index if edit == "R" else None,
                    "user" if state == AFTER_USER else "assistant",
                )
            )
        row_index += edit != "I"
    return EditScript(sum(transition.cost for transition in path), audit, turns)


@lru_cache(maxsize=256)
def page_moves(letters: str) -> list[list[Transition]]:
    """Collapse a page of rows into one transition table, with each survivor's cost and audit rank per entry state."""
    transitions = []
    for state in _STATES:
        survivors = SurvivorPaths(state)
        for letter in letters:
            survivors.advance(row_moves(letter))
        transitions.append(survivors.standings())
    return transitions


def decode_page_boundaries(
    pages: Iterable[TransitionTable],
) -> Iterator[tuple[int, int]]:
    """Yield the entry and exit state of each page along the best path through the whole conversation."""
    entry = START
    for transition, next_transition in pairwise(
        viterbi_decode(START, chain(pages, [_FINAL_TRANSITIONS]))
    ):
        yield entry, END if next_transition.state == END else transition.state
        entry = transition.state


def _next_state(state: int) -> int:
    """Return the state after the next expected role, user or assistant."""
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def _state_after_keep(state: int, letter: str) -> int | None:
    """Return the state after keeping a row's role, or None if that role is not allowed in ``state``."""
    if letter.lower() == "s":
        return AFTER_SYSTEM if state == START else None
    return (
        _next_state(state)
        if letter.lower() == ("a" if state == AFTER_USER else "u")
        else None
    )
