"""Repair of conversations whose turns do not alternate as they should.

A sound conversation has an optional system turn and then pairs of a user and
an assistant turn, or no turn at all.  The turns are aligned with such a sequence
of every feasible length, inside the band of cells that can still match the
best repair.  The cheapest edits of all lengths win; among equals, those whose
initials come first.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
NAMES = {"u": "user", "a": "assistant"}
FAULTS = ("blank", "duplicate", "truncated")
_SPACE = " \t\n\x0b\f\r"


def faults_of(turns: list[tuple[str, str]]) -> str:
    """One letter a turn, of its first fault: b, d or t, or a dot for none."""
    seen, out = set(), []
    for role, text in turns:
        words = text.rstrip(_SPACE)
        out.append("b" if not words else "d" if (role, text) in seen else "." if words[-1] in ".!?" else "t")
        seen.add((role, text))
    return "".join(out)


def costs_to_end(roles: str, faults: str, limit: int) -> list[dict[int, int]]:
    """Least cost to turn the turns from i on into the last r roles, by i and r.

    The roles end with user and assistant in turn, whatever their number, so
    one table serves every length.  Costs above ``limit`` are left out, and so
    are cells that need too many inserts or deletes to stay below it.
    """
    fewest = DELETE - TRUNCATED if "t" in faults else DELETE
    costs, left = [{} for _ in range(len(roles) + 1)], 0
    for i in range(len(roles), -1, -1):
        here, below = costs[i], costs[i + 1] if i < len(roles) else {}
        left += i < len(roles) and faults[i] in ".t"
        for r in range(max(0, left - limit // fewest), left + limit // INSERT + 1):
            ways = [0] if i == len(roles) and not r else []
            if r in below:
                ways.append(DELETE + below[r])
            if r - 1 in here:
                ways.append(INSERT + here[r - 1])
            if r - 1 in below and faults[i] in ".t":
                ways.append(REROLE * (roles[i] != "ua"[r % 2]) + TRUNCATED * (faults[i] == "t") + below[r - 1])
            if ways and min(ways) <= limit:
                here[r] = min(ways)
    return costs


def first_edits(roles: str, costs: list[dict[int, int]], i: int, r: int) -> str:
    """The cheapest edits from a cell to the end whose initials come first."""
    edits = []
    while i < len(roles) or r:
        cost = costs[i][r]
        if i < len(roles) and costs[i + 1].get(r, cost) + DELETE == cost:
            edits.append("D")
            i += 1
        elif r and costs[i].get(r - 1, cost) + INSERT == cost:
            edits.append("I")
            r -= 1
        else:
            edits.append("K" if roles[i] == "ua"[r % 2] else "R")
            i, r = i + 1, r - 1
    return "".join(edits)


@lru_cache(maxsize=1 << 14)
def cheapest(roles: str, faults: str) -> tuple[int, str, str]:
    """Cost, initials of the edits and the roles after them.

    The band widens until the best repair costs no more than it covers.
    """
    limit = 8
    while True:
        costs = costs_to_end(roles, faults, limit)
        # (cost, deleted turns before a kept system turn or none, turn that follows, roles that follow)
        ways = [(cost, None, 0, r) for r, cost in costs[0].items() if r % 2 == 0]
        ways += [(DELETE * i + TRUNCATED * (faults[i] == "t") + cost, i, i + 1, r) for i in range(len(roles))
                 if roles[i] == "s" and faults[i] in ".t" for r, cost in costs[i + 1].items() if r and r % 2 == 0]
        least = min((way[0] for way in ways), default=limit + 1)
        if least <= limit:
            return min((least, ("" if kept is None else "D" * kept + "K") + first_edits(roles, costs, i, r),
                        "s" * (kept is not None) + "ua" * (r // 2)) for cost, kept, i, r in ways if cost == least)
        limit *= 2


def repaired(turns: list[tuple[str, str]], edits: str, target: str) -> list[tuple[str, str]]:
    """The turns after the edits; inserted ones have an empty text."""
    out, rest = [], iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit != "D":
            out.append((role if edit == "K" else NAMES[target[len(out)]], text))
    return out


TURN = StructType().add("role", StringType()).add("text", StringType())
REPAIR = StructType()
for _name in (*FAULTS, "illegal", "cost"):
    REPAIR.add(_name, LongType())
REPAIR.add("audit", StringType()).add("repaired", ArrayType(TURN))


@F.arrow_udf(REPAIR)
def repair_turns(conversations: pa.Array) -> pa.Array:
    out = []
    for chat in conversations.to_pylist():
        turns = [(" " if t["role"] is None else t["role"], " " if t["text"] is None else t["text"]) for t in chat or []]
        roles, faults = "".join(role[:1] or " " for role, _ in turns), faults_of(turns)
        cost, audit, target = cheapest(roles, faults)
        illegal = sum(roles[i:i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
        out.append({**{name: faults.count(name[0]) for name in FAULTS}, "illegal": illegal, "cost": cost, "audit": audit,
                    "repaired": [{"role": r, "text": t} for r, t in repaired(turns, audit, target)]})
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    return pa.array(out, pa.struct([(n, pa.int64()) for n in (*FAULTS, "illegal", "cost")]
                                   + [("audit", pa.string()), ("repaired", pa.list_(turn))]))


def repair_conversations(conversations: DataFrame, turns: str = "turns") -> DataFrame:
    """Add the faults of every conversation and its cheapest repair.

    ``turns`` is an array of (turn, role, text), taken by turn, then role and
    text, nulls first.  A null role or text counts as one space.  Adds:

    - ``gaps``: turn numbers missing between the first and the last one;
    - ``blank``, ``duplicate``, ``truncated``: turns by their first fault: no
      visible character, a role and text seen before, no final ``.``, ``!`` or ``?``;
    - ``illegal``: neighbours other than system-user, user-assistant and
      assistant-user;
    - ``cost`` and ``audit``: the edits (Delete, Insert, Keep, Rerole) by their initials;
    - ``repaired``: role and text of every turn after them.

    Blank and duplicate turns are always deleted.  No turns at all, or null,
    need no repair.  Columns of these names are replaced.
    """
    ordered, numbers = F.sort_array(turns), F.array_distinct(F.filter(F.col(f"{turns}.turn"), lambda t: t.isNotNull()))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("bigint")
    found = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    added = ["gaps", *REPAIR.names]
    row = F.struct(*conversations.columns).alias("_row")
    rows = conversations.select(row, gaps.alias("gaps"), repair_turns(found).alias("_found"))
    return rows.select(*[F.col("_row")[c].alias(c) for c in conversations.columns if c not in added],
                       "gaps", *[F.col("_found")[c].alias(c) for c in REPAIR.names])


def repair_digests(conversations: DataFrame) -> DataFrame:
    """Faults, cost and edits by ``conv_id``, with a digest of the repaired turns."""
    lines = F.transform("repaired", lambda t: F.concat_ws(":", t["role"], t["text"]))
    return repair_conversations(conversations.select("conv_id", "turns")).select(
        "conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
