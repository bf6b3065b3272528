"""Repair the structure of conversations: find the cheapest edits that make the roles alternate again.

A sound conversation has an optional system turn, then user and assistant turns in pairs, or no turns at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space that doesn't count as text.
BLANKS = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
# What a truncated turn adds if it stays.
TRUNCATED_COST = 5

# States are what the repaired conversation ends in so far: nothing, system, user or assistant.
_STATES = range(4)
_AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# The state that a turn of the role expected next leads to, and that role.
_NEXT = (2, 2, 3, 2)
_ROLE = ("user", "user", "assistant", "user")
# Turns to insert at the end until a user's last turn is answered.
_MISSING = (0, 2, 1, 0)
_FOLLOWS = {"su", "ua", "au"}
_FAULTS = (None, "truncated", "blank", "duplicate")


def _code(role: str, fault: str | None) -> int:
    """One byte for all that matters of a turn: its role's initial and whether it must go."""
    return ("sua".find(role[:1]) if role else -1) + 1 + 4 * min(_FAULTS.index(fault), 2)


@lru_cache(maxsize=None)
def _moves(code: int) -> tuple:
    """For each state before and after a turn, the least cost and its edits: insertions, then what happens to the turn."""
    initial, fault = ("", "s", "u", "a")[code % 4], code // 4
    table = []
    for before in _STATES:
        best = [(float("inf"), "")] * 4
        state, cost, letters = before, 0, ""
        for _ in _STATES:
            ends = [(state, COSTS[DELETE], DELETE)]
            if fault < 2:
                ends.append((_NEXT[state], COSTS[REROLE] + TRUNCATED_COST * fault, REROLE))
                if initial in _AFTER[state]:
                    ends.append((_AFTER[state][initial], COSTS[KEEP] + TRUNCATED_COST * fault, KEEP))
            for after, extra, letter in ends:
                best[after] = min(best[after], (cost + extra, letters + letter))
            state, cost, letters = _NEXT[state], cost + COSTS[INSERT], letters + INSERT
        table.append(best)
    return tuple(table)


def _forward(codes: bytes, costs: list) -> list:
    """Least cost to reach each state after all turns, from the costs before them."""
    for code in codes:
        moves = _moves(code)
        costs = [min(costs[q] + moves[q][r][0] for q in _STATES) for r in _STATES]
    return costs


def _backward(codes: bytes, costs: list) -> list:
    """Least cost to go from each state before all turns, given the costs to go after them."""
    for code in reversed(codes):
        moves = _moves(code)
        costs = [min(moves[q][r][0] + costs[r] for r in _STATES) for q in _STATES]
    return costs


def _crossing(codes: bytes, first: int, to_go: list) -> int:
    """The state after ``codes`` on the cheapest way from ``first``; of equally cheap ways, the one whose edits sort first.

    Costs so far and costs to go meet here. Only if several states give the least sum, the
    first half is walked back once more, and each state remembers where its best way crosses.
    """
    start = [0 if q == first else float("inf") for q in _STATES]
    total = [a + b for a, b in zip(_forward(codes, start), to_go)]
    best = [q for q in _STATES if total[q] == min(total)]
    if len(best) == 1:
        return best[0]
    costs, crossing = to_go, list(_STATES)
    for code in reversed(codes):
        moves = _moves(code)
        ways = [min((moves[q][r][0] + costs[r], moves[q][r][1], r) for r in _STATES) for q in _STATES]
        costs, crossing = [w[0] for w in ways], [crossing[w[2]] for w in ways]
    return crossing[first]


def _between(codes: bytes, first: int, last: int) -> list[str]:
    """The edits of each turn on the best way from one state to another: halves are solved on their own."""
    if len(codes) == 1:
        return [_moves(codes[0])[first][last][1]]
    middle = len(codes) // 2
    to_go = _backward(codes[middle:], [0 if q == last else float("inf") for q in _STATES])
    cut = _crossing(codes[:middle], first, to_go)
    return _between(codes[:middle], first, cut) + _between(codes[middle:], cut, last)


@lru_cache(maxsize=50_000)
def _short(codes: bytes) -> tuple[str, ...]:
    return _solve(codes)


def _solve(codes: bytes) -> tuple[str, ...]:
    last = _crossing(codes, 0, [n * COSTS[INSERT] for n in _MISSING])
    return (*_between(codes, 0, last), INSERT * _MISSING[last])


def find_edits(codes: bytes) -> tuple[str, ...]:
    """The edits for each turn, and those after the last one."""
    return _short(codes) if len(codes) <= 64 else _solve(codes)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn with the edit that repairs its conversation at the least cost, and the turns to insert.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; nulls in the last two count as empty. Turns are ordered by ``turn``,
    nulls first, then by role and content. A turn's ``fault`` is the first that holds of ``blank`` (no text),
    ``duplicate`` (role and text seen earlier in the conversation) and ``truncated`` (doesn't end in . ! or ?).

    Returns ``conv_id``, ``turn`` (null if inserted), ``edit`` (K keep, R give the role that is due, D delete,
    I insert an empty turn), ``cost``, ``fault``, ``follows`` (whether the given role may follow the one before, null for first
    and inserted turns), and ``role`` and ``text`` after the repair, null if deleted. Of equally cheap repairs the one
    whose edits sort first is taken. A conversation's rows come one after the other, in order.

    Each conversation is read twice in one pass over the sorted rows: first only a byte and a digest of every turn, which are
    enough to find the edits, then the texts one by one. So no conversation's texts are held at once.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    end = F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1))
    fault = F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated")
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    marked = turns.select("conv_id", "turn", role.alias("role"), digest.alias("digest"), fault.alias("fault"), text.alias("text"))
    twice = F.array(F.struct(F.lit(0).alias("reading"), F.lit(None).cast("string").alias("text")), F.struct(F.lit(1).alias("reading"), F.col("text").alias("text")))
    rows = marked.select("conv_id", "turn", "role", "digest", "fault", F.inline(twice))
    together = rows.repartition("conv_id").sortWithinPartitions("conv_id", "reading", "turn", "role", "digest")
    kinds = [f"{c} {turns.schema[c].dataType.simpleString()}" for c in ("conv_id", "turn")]
    schema = ", ".join([*kinds, "edit string, cost long, fault string, follows boolean, role string, text string"])
    return together.mapInArrow(_repaired, schema)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema, rows, size = None, [], 0

    def read() -> Iterator[tuple]:
        nonlocal schema
        for batch in batches:
            if schema is None:
                types = [batch.schema.field(c).type for c in ("conv_id", "turn")]
                types += [pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.string(), pa.string()]
                schema = pa.schema(zip(("conv_id", "turn", "edit", "cost", "fault", "follows", "role", "text"), types))
            yield from zip(*[batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "digest", "fault", "reading", "text")])

    for conversation, own in groupby(read(), key=lambda r: r[0]):
        for row in _edited(conversation, own):
            rows.append(row)
            size += 100 + len(row[-1] or "")
            if size > 4_000_000:
                yield _batch(rows, schema)
                rows, size = [], 0
    if rows:
        yield _batch(rows, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _edited(conversation, rows: Iterator[tuple]) -> Iterator[tuple]:
    codes, seen, edits = bytearray(), set(), None
    state, before, place = 0, None, 0

    def inserted(count: int) -> Iterator[tuple]:
        nonlocal state
        for _ in range(count):
            yield conversation, None, INSERT, COSTS[INSERT], None, None, _ROLE[state], ""
            state = _NEXT[state]

    for _, turn, role, digest, fault, reading, text in rows:
        if reading == 0:
            if fault != "blank" and digest in seen:
                fault = "duplicate"
            seen.add(digest)
            codes.append(_code(role, fault))
            continue
        if edits is None:
            edits, seen = find_edits(bytes(codes)), set()
        if fault != "blank" and digest in seen:
            fault = "duplicate"
        seen.add(digest)
        yield from inserted(len(edits[place]) - 1)
        edit = edits[place][-1]
        follows = None if before is None else before[:1] + role[:1] in _FOLLOWS
        cost, given = COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0), role
        if edit == DELETE:
            role = text = None
        elif edit == REROLE:
            role, state = _ROLE[state], _NEXT[state]
        else:
            state = _AFTER[state][role[0]]
        yield conversation, turn, edit, cost, fault, follows, role, text
        before, place = given, place + 1
    yield from inserted(len(edits[-1]))


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its edits, and a digest of what it became.

    ``repaired`` must come straight from ``repair_conversations``, with each conversation's rows in order. ``gaps`` counts
    the turn numbers missing between the first and the last. The digest covers ``role:text`` of each turn, joined by line ends,
    and is taken turn by turn.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return repaired.mapInArrow(_summaries, f"conv_id {kind}, {counts}, audit string, repaired_sha256 string")


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind, found = None, []

    def read() -> Iterator[tuple]:
        nonlocal kind
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            yield from zip(*[c.to_pylist() for c in batch.columns])

    def table() -> pa.RecordBatch:
        types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    for conversation, rows in groupby(read(), key=lambda r: r[0]):
        gaps = illegal = total = kept = 0
        faults, audit, digest, last = dict.fromkeys(_FAULTS, 0), [], hashlib.sha256(), None
        for _, turn, edit, cost, fault, follows, role, text in rows:
            if turn is not None:
                gaps += 0 if last is None or turn == last else turn - last - 1
                last = turn
            faults[fault] += 1
            illegal += follows is False
            total += cost
            audit.append(edit)
            if edit != DELETE:
                digest.update(f"{chr(10) if kept else ''}{role}:{text}".encode())
                kept += 1
        counts = [faults[f] for f in ("blank", "duplicate", "truncated")]
        found.append((conversation, gaps, *counts, illegal, total, "".join(audit), digest.hexdigest()))
        if len(found) >= 10_000:
            yield table()
            found = []
    if found:
        yield table()
