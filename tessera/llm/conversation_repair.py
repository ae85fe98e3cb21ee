"""Repairs the order of speakers in conversations at the least cost.

A well-formed conversation has an optional system turn, then user and assistant
in turn, ending with the assistant; or no turns at all. Turns are kept, given to
another speaker, or deleted, and empty ones can be inserted. The points between
turns, each with what was said last, form a lattice whose edges are these edits.
The cheapest path is searched from both ends at once (bidirectional Dijkstra).
Once the two searches cannot meet at a lower or equal cost any more, all the
points where they met at the least cost are compared, and the path whose edits
spell the alphabetically first string is taken.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT, DELETE, REROLE, TRUNCATED = 5, 2, 1, 5  # costs; the last is for a truncated turn that stays
SPEAKERS = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
# What was said last ("" nothing), what may follow, and what may end a conversation.
FOLLOWS = (("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u"))
ENDS = ("", "a")
BLOCK = 64  # turns searched at once

SPACE = " \t\n\x0b\x0c\r"

RESULT = pa.schema([("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()),
                    ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
                    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


@lru_cache(None)
def _edits(turn: str) -> tuple[tuple[str, str, int, int, str], ...]:
    """(said last before, after, turns used, cost, letter) of each edit at a turn.

    A turn is written as its speaker's initial, in upper case if it is truncated,
    or as "-" if it must go; "" stands for the end.
    """
    edits = [(before, after, 0, INSERT, "I") for before, after in FOLLOWS if after in SPEAKERS]
    if turn:
        edits += [(said, said, 1, DELETE, "D") for said in ("", "s", "u", "a")]
    if turn not in ("", "-"):
        more = TRUNCATED if turn.isupper() else 0
        edits += [(before, after, 1, more, "K") for before, after in FOLLOWS if after == turn.lower()]
        edits += [(before, after, 1, more + REROLE, "R") for before, after in FOLLOWS if after in SPEAKERS]
    return tuple(edits)


@lru_cache(100_000)
def cheapest_edits(turns: str, start: str = "", ends: tuple[str, ...] = ENDS) -> tuple[float, str]:
    """Cost and letters of the cheapest edits between what was said before ``turns`` and after; ties: first in the alphabet."""
    n, least = len(turns), math.inf
    known = ({(0, start): (0, "")}, {(n, end): (0, "") for end in ends})
    heaps = ([(0, 0, 0, start)], [(0, 0, n, end) for end in ends])
    done: tuple[set, set] = (set(), set())
    if start in ends and not n:
        least = 0
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= least:
        back = heaps[1][0][0] < heaps[0][0][0]
        _, _, at, said = heappop(heaps[back])
        if (at, said) in done[back]:
            continue
        done[back].add((at, said))
        cost, letters = known[back][at, said]
        steps = []
        if back:
            steps = [(at, b, c, e) for b, a, used, c, e in _edits(turns[at:at + 1]) if a == said and not used]
            if at:
                steps += [(at - 1, b, c, e) for b, a, used, c, e in _edits(turns[at - 1]) if a == said and used]
        else:
            steps = [(at + used, a, c, e) for b, a, used, c, e in _edits(turns[at:at + 1]) if b == said]
        for to, then, more, letter in steps:
            found = (cost + more, letter + letters if back else letters + letter)
            if found < known[back].get((to, then), (math.inf,)):
                known[back][to, then] = found
                # Edits that cost nothing use a turn: of equal costs, the fewest turns come first.
                heappush(heaps[back], (found[0], n - to if back else to, to, then))
                if (to, then) in known[1 - back]:
                    least = min(least, found[0] + known[1 - back][to, then][0])
    return min(((known[0][p][0] + known[1][p][0], known[0][p][1] + known[1][p][1]) for p in known[0].keys() & known[1].keys()),
               default=(math.inf, ""))


def best_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a whole conversation; long ones are searched block by block."""
    best = {"": (0, "")}
    while len(turns) > BLOCK:
        block, turns = turns[:BLOCK], turns[BLOCK:]
        options = {}
        for start, (cost, letters) in best.items():
            for end in ("", "s", "u", "a"):
                more, rest = cheapest_edits(block, start, (end,))
                if more < math.inf:
                    options.setdefault(end, []).append((cost + more, letters + rest))
        best = {end: min(own) for end, own in options.items()}
    ends = [(cost, letters, cheapest_edits(turns, start)) for start, (cost, letters) in best.items()]
    return min((cost + more, letters + rest) for cost, letters, (more, rest) in ends)


def repair(turns: list[tuple[int | None, str, str]]) -> dict:
    """Faults and repair of one conversation's (turn, role, text), in order."""
    faults, seen, signs = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in turns:
        last = text.rstrip(SPACE)[-1:]
        key = blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
        fault = "blank" if not last else "duplicate" if key in seen else "truncated" if last not in ".!?" else None
        seen.add(key)
        if fault:
            faults[fault] += 1
        sign = role[:1] if role[:1] in ("s", "u", "a") else "x"
        signs.append("-" if fault in ("blank", "duplicate") else sign.upper() if fault else sign)
    initials = [role[:1] for _, role, _ in turns]
    cost, audit = best_edits("".join(signs))
    rest, repaired, said = iter(turns), [], ""
    for letter in audit:
        _, role, text = (None, "", "") if letter == "I" else next(rest)
        if letter != "D":
            said = role[0] if letter == "K" else "a" if said == "u" else "u"
            repaired.append({"role": role if letter == "K" else SPEAKERS[said], "text": text})
    numbers = {number for number, _, _ in turns if number is not None}
    return faults | {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                     "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])), "cost": int(cost), "audit": audit, "turns": repaired}


def repair_conversations(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Faults and cheapest repair of every conversation in a table of ``turn``, ``role`` and ``text``.

    A turn's first fault counts: ``blank``, ``duplicate`` (role and text were there
    before) or ``truncated`` (no full stop, exclamation or question mark at the
    end). ``gaps`` counts missing turn numbers, ``illegal`` neighbours out of order.
    ``audit`` has a letter for each edit (Keep, Rerole, Delete, Insert) and
    ``turns`` the repaired conversation, all for the total ``cost``.

    Turns are taken by number, missing ones first; those with the same number by
    role and text. A missing role or text is one space, and a missing id makes a
    conversation of its own. An empty table gives no rows. A conversation is one
    value of the result, so one task reads it whole, one conversation at a time.
    """

    def each(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, current, own = [], [], None, []
        for table in tables:
            for conversation, turn, role, text in zip(*(c.to_pylist() for c in table.columns)):
                if own and conversation != current:
                    ids.append(current)
                    found.append(repair(own))
                    own = []
                current = conversation
                own.append((turn, role, text))
            yield batch(ids, found, table.schema.field(0).type)
            ids, found = [], []
        if own:
            yield batch([current], [repair(own)], table.schema.field(0).type)

    def batch(ids: list, found: list[dict], kind: pa.DataType) -> pa.RecordBatch:
        rest = pa.RecordBatch.from_pylist(found, RESULT)
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), *rest.columns], ["id", *RESULT.names])

    kind = turns.select(id_column).schema[0].dataType.simpleString()
    rows = turns.select(F.col(id_column).alias("id"), F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    return (rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
            .mapInArrow(each, f"id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                              "turns array<struct<role:string,text:string>>").withColumnRenamed("id", id_column))
