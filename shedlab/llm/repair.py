"""Repair of damaged conversations at the least cost.

A sound conversation may begin with a system turn and goes on in pairs of a
user and an assistant turn.  Every way to make one sound is a path through a
graph of (turns read, role expected next); the cheapest path is the repair.

Costs and edits share one integer for each path.  Its high digits are the
cost; below them stands one digit for each edit, in order from the left, with
zeros after the last.  So the least integer is the cheapest path, and among
equally cheap ones the first by the letters of its edits.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The edits in the order of their letters: the digits 1 to 4.
DELETE, INSERT, KEEP, REROLE = "DIKR"
DIGIT = {letter: n for n, letter in enumerate("DIKR", 1)}
BITS = 3
KEEP_COST, REROLE_COST, INSERT_COST, DELETE_COST, TRUNCATED_COST = 0, 3, 3, 4, 3

#: What may follow: nothing read yet, after the system turn, after a user turn, after a pair.
START, SYSTEM, ASKED, ANSWERED = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): ASKED, (SYSTEM, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
#: The role that a new or renamed turn takes in each state, and the state after it.
FILLED = {START: ("user", ASKED), SYSTEM: ("user", ASKED), ASKED: ("assistant", ANSWERED), ANSWERED: ("user", ASKED)}
SOUND_END = (START, ANSWERED)
SOUND_PAIRS = {"su", "ua", "au"}

VISIBLE_END = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
RESULT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, turns array<struct<role:string,text:string>>"
)


def turns_in_order(turn: str = "turn", role: str = "role", text: str = "text", kept: Column | None = None) -> Column:
    """Aggregate: the turns of a group, by number (null first), then role and text.

    Rows where ``kept`` isn't true are left out, though their group stays.
    """
    row = F.struct(F.col(turn).cast("bigint").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    return F.sort_array(F.collect_list(row if kept is None else F.when(kept, row)))


def repaired(turns: str | Column) -> Column:
    """Faults and repair of each conversation, given as :func:`turns_in_order` gathers it.

    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault,
    ``gaps`` the missing turn numbers, and ``illegal`` the neighbours whose
    roles can't follow each other.  ``audit`` has a letter for each edit:
    Delete, Insert, Keep, Rerole.  ``turns`` is the repaired conversation.

    A null role or text is an empty one, and no turns give no edits.  A
    conversation must fit into a row.  Roles are told by their first letter.
    """
    return F.arrow_udf(lambda batch: pa.array([repair(rows or []) for rows in batch.to_pylist()], RESULT_TYPE), RESULT)(turns)


TURN_TYPE = pa.struct([("role", pa.string()), ("text", pa.string())])
RESULT_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("turns", pa.list_(TURN_TYPE))]
)


def repair(rows: list[dict]) -> dict:
    """The result for one conversation: rows of turn, role and text in order."""
    numbers = {r["turn"] for r in rows if r["turn"] is not None}
    turns = [(r["role"] or "", r["text"] or "") for r in rows]
    faults = first_faults(turns)
    initials = [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits("".join(map(turn_code, initials, faults)))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{kind: faults.count(kind) for kind in (BLANK, DUPLICATE, TRUNCATED)},
        "illegal": sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "turns": [{"role": role, "text": text} for role, text in edited(turns, audit)],
    }


def first_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """Of each turn: without a visible character, said before by the same role, or not ended like a sentence."""
    faults, seen = [], set()
    for turn in turns:
        end = VISIBLE_END.search(turn[1])
        faults.append(BLANK if not end else DUPLICATE if turn in seen else None if end[0] in ".!?" else TRUNCATED)
        seen.add(turn)
    return faults


def turn_code(initial: str, fault: str | None) -> str:
    """All that the repair needs to know of a turn: x must go, other letters are
    the role's first (o for any other role), upper case if truncated."""
    if fault in (BLANK, DUPLICATE):
        return "x"
    code = initial if initial in ("s", "u", "a") else "o"
    return code.upper() if fault == TRUNCATED else code


@lru_cache(maxsize=1 << 14)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """(cost, letters of the edits) for turns given by :func:`turn_code`."""
    width = BITS * (3 * len(codes) + 2)  # every turn has an edit, with at most two inserts before it or at the end
    below = (1 << width) - 1

    def before(edit: str, cost: int, rest: int) -> int:
        """The path that begins with an edit and goes on as ``rest``: its digits move one place to the right."""
        return ((rest >> width) + cost << width) | DIGIT[edit] << width - BITS | (rest & below) >> BITS

    never = 1 << width + 64
    best = with_inserts([0 if state in SOUND_END else never for state in range(4)], before)
    for code in reversed(codes):
        penalty = TRUNCATED_COST * code.isupper()
        paths = []
        for state in range(4):
            options = [before(DELETE, DELETE_COST, best[state])]
            if code != "x":
                options.append(before(REROLE, REROLE_COST + penalty, best[FILLED[state][1]]))
                if (state, code.lower()) in NEXT:
                    options.append(before(KEEP, KEEP_COST + penalty, best[NEXT[state, code.lower()]]))
            paths.append(min(options))
        best = with_inserts(paths, before)
    digits, letters = best[START] & below, []
    for shift in range(width - BITS, -1, -BITS):
        digit = digits >> shift & (1 << BITS) - 1
        if not digit:
            break
        letters.append("DIKR"[digit - 1])
    return best[START] >> width, "".join(letters)


def with_inserts(paths: list[int], before) -> list[int]:
    """The best path from each state if up to two turns may be inserted first; more would end where they began."""
    once = [min(paths[s], before(INSERT, INSERT_COST, paths[FILLED[s][1]])) for s in range(4)]
    return [min(paths[s], before(INSERT, INSERT_COST, once[FILLED[s][1]])) for s in range(4)]


def edited(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits.  New and renamed turns take the role that is due."""
    out, state, rows = [], START, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        if edit == KEEP:
            state = NEXT[state, role[:1]]
        else:
            role, state = FILLED[state]
        out.append((role, text))
    return out
