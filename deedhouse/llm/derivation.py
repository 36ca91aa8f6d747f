"""Find the minimum-cost edits that make a conversation's role order valid, as a lightest derivation (Knuth, 1977).

An *item* states that a segment of rows can be edited to transition between two states of the role grammar
`(s?(ua)+)?`. Single-row edits are the axioms, and one inference rule combines the items of two adjacent segments by
adding their costs and concatenating their audit strings (sequences of edit codes). The rule is monotonic and never
yields less than its premises, so an item is final once it is popped from a priority queue ordered by (cost, audit).

A segment's items are sorted by audit string, and no audit string is a prefix of another. An item's index can therefore
represent its audit string, and a segment of any length is described by at most sixteen triples.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from heapq import heappop, heappush
from itertools import product
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, GOAL = range(5)

# Maps each state to the role required of an inserted or relabelled turn, and the resulting state.
_DUE = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}
_COMPLETE = (START, AFTER_ASSISTANT)
# A third consecutive insertion would lead to the same state as the first.
_USEFUL_INSERTS = 2


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit type. Keeping a row is free, and `truncated` is a penalty for any truncated row not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "no cost can be negative, and an insertion must cost something"
            )


class Item(NamedTuple):
    entry: int
    exit: int
    cost: int


class Edit(NamedTuple):
    """An edit operation: K (keep), R (rerole), D (delete) or I (insert). `new_role` is set for R and I."""

    edit: str
    new_role: str | None
    cost: int


def build_row_axioms(
    initial: str, defect: str | None, is_first: bool, is_last: bool, costs: EditCosts
) -> list[tuple[Item, list[Edit]]]:
    """Return one row's items sorted by audit string, each with its edits: any insertions, then the row's own edit.

    The first row of a conversation is entered only from `START`. The last row also gets the insertions needed to
    complete the conversation, and exits to `GOAL`.
    """
    best_by_transition = {}
    for entry, n_inserts in product(
        [START] if is_first else _DUE, range(_USEFUL_INSERTS + 1)
    ):
        current_state, inserts = entry, []
        for _ in range(n_inserts):
            role, current_state = _DUE[current_state]
            inserts.append(Edit("I", role, costs.insert))
        for row_edit, next_state in _get_edit_transitions(
            initial, defect, current_state, costs
        ):
            edits = [*inserts, row_edit]
            while is_last and next_state not in _COMPLETE:
                role, next_state = _DUE[next_state]
                edits.append(Edit("I", role, costs.insert))
            transition = entry, GOAL if is_last else next_state
            candidate = (
                sum(edit.cost for edit in edits),
                "".join(edit.edit for edit in edits),
                edits,
            )
            best_by_transition[transition] = min(
                best_by_transition.get(transition, candidate), candidate
            )
    by_audit = sorted(
        (audit, Item(*transition, cost), edits)
        for transition, (cost, audit, edits) in best_by_transition.items()
    )
    return [(item, edits) for _, item, edits in by_audit]


def find_min_cost_derivations(
    segments: Sequence[Sequence[Item]],
) -> list[tuple[Item, bytes]]:
    """Merge adjacent segments and return the resulting items in audit order, each with its premises' indexes.

    For a whole conversation the only result is the goal item, and the search stops as soon as it is final.
    """
    entry_states = {item.entry for item in segments[0]}
    max_items = len(entry_states) * len({item.exit for item in segments[-1]})
    heap = [(0, b"", entry, entry) for entry in sorted(entry_states)]
    finalized, derivations = set(), []
    while heap and len(derivations) < max_items:
        cost, audit, entry, state = heappop(heap)
        n_covered = len(audit)
        if (n_covered, entry, state) in finalized:
            continue
        finalized.add((n_covered, entry, state))
        if n_covered == len(segments):
            derivations.append((audit, Item(entry, state, cost)))
            continue
        for index, premise in enumerate(segments[n_covered]):
            if (
                premise.entry == state
                and (n_covered + 1, entry, premise.exit) not in finalized
            ):
                heappush(
                    heap,
                    (cost + premise.cost, audit + bytes([index]), entry, premise.exit),
                )
    return [(item, audit) for audit, item in sorted(derivations)]


def _get_edit_transitions(
    initial: str, defect: str | None, state: int, costs: EditCosts
) -> list[tuple[Edit, int]]:
    """Return the valid edits for a row in `state`, each paired with the resulting state."""
    transitions = [(Edit("D", None, costs.delete), state)]
    if defect in ("blank", "duplicate"):
        return transitions
    penalty = costs.truncated if defect else 0
    role, next_state = _DUE[state]
    transitions.append((Edit("R", role, costs.rerole + penalty), next_state))
    if initial == role[0]:
        transitions.append((Edit("K", None, penalty), next_state))
    elif initial == "s" and state == START:
        transitions.append((Edit("K", None, penalty), AFTER_SYSTEM))
    return transitions
