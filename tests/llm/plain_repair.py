"""Reference implementations of conversation repair that share no code with the library."""

import re
from hashlib import sha256
from itertools import pairwise, product

EDIT_COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}


def detect_faults(rows: list[tuple[str, str]]) -> list[str | None]:
    faults, seen = [], set()
    for row in rows:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", row[1])
        is_truncated = non_whitespace and non_whitespace[-1] not in ".!?"
        faults.append(
            "blank"
            if not non_whitespace
            else "duplicate" if row in seen else "truncated" if is_truncated else None
        )
        seen.add(row)
    return faults


def candidate_edits(
    row: tuple[str, str], fault: str | None
) -> list[tuple[int, str, tuple]]:
    """Return the possible edits for a row as (cost, audit code, resulting turns) tuples."""
    if fault in ("blank", "duplicate"):
        return [(EDIT_COSTS["D"], "D", ())]
    retaining_edits = [
        ("K", row),
        ("R", ("user", row[1])),
        ("R", ("assistant", row[1])),
    ]
    return [
        (EDIT_COSTS["D"], "D", ()),
        *[
            (EDIT_COSTS[edit] + 3 * bool(fault), edit, (turn,))
            for edit, turn in retaining_edits
        ],
    ]


INSERTIONS = [
    (
        EDIT_COSTS["I"] * len(roles),
        "I" * len(roles),
        tuple((role, "") for role in roles),
    )
    for roles in [
        (),
        ("user",),
        ("assistant",),
        ("user", "assistant"),
        ("assistant", "user"),
    ]
]


def build_edit_choices(rows: list[tuple[str, str]]) -> list[list]:
    return [
        INSERTIONS,
        *[
            step
            for row in zip(rows, detect_faults(rows))
            for step in (candidate_edits(*row), INSERTIONS)
        ],
    ]


def initials(turns) -> str:
    return "".join(role[:1] or "?" for role, _ in turns)


def repair_brute_force(rows: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    edit_scripts = (zip(*script) for script in product(*build_edit_choices(rows)))
    repairs = (
        (sum(costs), "".join(audits), sum(turns, ()))
        for costs, audits, turns in edit_scripts
    )
    return min(
        repair for repair in repairs if re.fullmatch("(s?(ua)+)?", initials(repair[2]))
    )


def repair_dynamic_programming(rows: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Find the minimum-cost repair by tracking the best partial repair for each final role initial."""
    best = {"": (0, "", ())}
    for choices in build_edit_choices(rows):
        previous, best = best, {}
        for (last_role, (cost, audit, turns)), (
            edit_cost,
            edit_audit,
            edit_turns,
        ) in product(previous.items(), choices):
            tail = last_role + initials(edit_turns)
            if re.fullmatch("[sa]?(ua)*u?" if last_role else "s?(ua)*u?", tail):
                candidate = (cost + edit_cost, audit + edit_audit, turns + edit_turns)
                best[tail[-1:]] = min(best.get(tail[-1:], candidate), candidate)
    return min(best[last_role] for last_role in ("", "a"))


def reference_report(conv_id, raw_rows: list[tuple]) -> tuple:
    """Build the expected repair report from one conversation's (turn, role, text) rows."""
    filled_rows = [(turn, role or "", text or "") for turn, role, text in raw_rows]
    rows = [
        row[1:]
        for row in sorted(
            filled_rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
    ]
    turn_numbers = {turn for turn, _, _ in raw_rows} - {None}
    faults = detect_faults(rows)
    cost, audit, turns = repair_dynamic_programming(rows)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            "".join(pair) not in ("su", "ua", "au") for pair in pairwise(initials(rows))
        ),
        cost,
        audit,
        sha256(
            "\n".join(f"{role}:{text}" for role, text in turns).encode()
        ).hexdigest(),
    )
