"""Conversations brought back to alternating turns with the fewest changes.

A sound conversation reads ``(system? (user assistant)+)?``.  Each damaged one is
aligned, in the manner of Wagner and Fischer, with every length of that string which
could still be cheapest.  Ukkonen's band leaves out cells that cost more than the best
alignment found so far.  Among the cheapest alignments the one whose edit letters come
first in ASCII order wins.

====== ======= ================================================================
letter cost    edit
====== ======= ================================================================
D      3       delete the turn; required for blank and duplicate turns
I      2       insert a user or assistant turn without text
K      0       keep the turn
R      2       change the turn's role to user or assistant
====== ======= ================================================================

A truncated turn that stays costs 1 more.

Conversations are read as a sorted stream and aligned in blocks of turns: a block is aligned
from each role the text before it can end in to each role it can end in itself, and
the blocks are chained at the lowest total.  This gives the same result as one large
alignment, in time and memory that don't grow with the square of the length.  Turns leave
memory as soon as all remaining alignments agree on them.  A single conversation stays
in one task, as its digest runs over its text in order.

Defined results for odd input: turns are ordered by turn, then role, then text, nulls first;
a null role or text counts as one blank; repeated rows are duplicates; an empty table
gives an empty result; columns other than conv_id, turn, role and text are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
#: Turns aligned at a time.
BLOCK = 32
#: Repaired turns and summaries sent on at a time.
OUT_ROWS = 2000
NEVER = 1 << 40

# What a conversation can end in: nothing yet, the system turn, a user turn, an assistant turn.
START, FINISHED = "", ("", "a")

EDITS = "conv_id long, turn long, edit string, fault string, old_role string, role string, text string"
SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


def next_roles(last: str, length: int) -> str:
    """``length`` alternating roles that may follow a turn of role ``last``."""
    first = "au" if last == "u" else "ua"
    return (first * (length // 2 + 1))[:length]


def align_to(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """Cheapest edits, first in ASCII order, that turn ``turns`` into ``target``; None beyond ``limit``.

    Each letter of ``turns`` is a role's initial, upper case if truncated, or ``-`` for a
    turn that must go.
    """
    n, m = len(turns), len(target)

    def cheapest(shift: int) -> int:
        return INSERT * max(shift, 0) + DELETE * max(-shift, 0)

    band = [s for s in range(-n, m + 1) if cheapest(s) + cheapest(m - n - s) <= limit]
    if not band:
        return None
    cost = [[NEVER] * (m + 2) for _ in range(n + 2)]

    def choices(i: int, j: int) -> Iterator[tuple[str, int, int, int]]:
        """(letter, whole cost from here, next turn, next target role), letters in ASCII order."""
        if i < n:
            yield "D", DELETE + cost[i + 1][j], i + 1, j
        if j < m and target[j] != "s":
            yield "I", INSERT + cost[i][j + 1], i, j + 1
        if i < n and j < m and turns[i] != "-":
            stays = cost[i + 1][j + 1] + (TRUNCATED if turns[i].isupper() else 0)
            if turns[i].lower() == target[j]:
                yield "K", stays, i + 1, j + 1
            if target[j] != "s":
                yield "R", REROLE + stays, i + 1, j + 1

    for i in range(n, -1, -1):
        for j in range(min(m, i + band[-1]), max(0, i + band[0]) - 1, -1):
            cost[i][j] = 0 if (i, j) == (n, m) else min((c[1] for c in choices(i, j)), default=NEVER)
    if cost[0][0] > limit:
        return None
    i, j, letters = 0, 0, []
    while (i, j) != (n, m):
        letter, _, i, j = next(c for c in choices(i, j) if c[1] == cost[i][j])
        letters.append(letter)
    return cost[0][0], "".join(letters)


@lru_cache(maxsize=1 << 16)
def align(turns: str, last: str) -> dict[str, tuple[int, str]]:
    """For each role the turns can end in, the cheapest edits after a turn of role ``last``."""
    usable = len(turns) - turns.count("-")
    gone = DELETE * (len(turns) - usable)
    best: dict[str, tuple[int, str]] = {}

    def attempt(target: str) -> None:
        end = target[-1:] or last
        incumbent = best.get(end, (NEVER, ""))
        found = align_to(turns, target, min(incumbent[0], gone + DELETE * usable + INSERT * len(target)))
        if found and found < incumbent:
            best[end] = found

    def attempt_length(length: int) -> None:
        attempt(next_roles(last, length))
        if last == START:
            attempt("s" + next_roles("s", length - 1))

    def feasible(length: int) -> bool:
        least = gone + max(INSERT * (length - usable), DELETE * (usable - length))
        return least <= max(best["u"][0], best["a"][0])

    attempt("")
    if last == START:
        attempt("s")
    nearest = max(usable, 1)
    attempt_length(nearest)
    attempt_length(nearest + 1)
    shorter, longer = nearest - 1, nearest + 2
    while shorter > 0 and feasible(shorter):
        attempt_length(shorter)
        shorter -= 1
    while feasible(longer):
        attempt_length(longer)
        longer += 1
    return best


def fault_of(text: str, repeated: bool) -> str | None:
    said = text.rstrip(SPACE)
    if not said:
        return "blank"
    if repeated:
        return "duplicate"
    return None if said[-1] in ".!?" else "truncated"


def initial_of(role: str, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return "-"
    letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
    return letter.upper() if fault == "truncated" else letter


def apply_edits(turns: list[tuple], letters: str, last: str) -> Iterator[tuple]:
    """(turn, edit, fault, old role, new role, new text) for each edit letter."""
    following = iter(turns)
    for letter in letters:
        turn, role, text, fault = (None, None, "", None) if letter == "I" else next(following)
        if letter == "D":
            yield turn, letter, fault, role, None, None
            continue
        last = role[:1] if letter == "K" else next_roles(last, 1)
        yield turn, letter, fault, role, role if letter == "K" else ROLES[last], text


def repair(turns: Iterator[tuple]) -> Iterator[tuple]:
    """The edits of one conversation from its (turn, role, text, fault) rows."""
    live: dict[str, tuple[int, str, tuple]] = {START: (0, "", ())}
    waiting: list[list[tuple]] = []
    numbered = enumerate(turns)
    for _, group in groupby(numbered, key=lambda pair: pair[0] // BLOCK):
        block = [turn for _, turn in group]
        pattern = "".join(initial_of(role, fault) for _, role, _, fault in block)
        reached: dict[str, tuple[int, str, tuple]] = {}
        for last, (cost, audit, path) in live.items():
            for end, (more, letters) in align(pattern, last).items():
                found = (cost + more, audit + letters, (*path, (last, letters)))
                if end not in reached or found < reached[end]:
                    reached[end] = found
        waiting.append(block)
        live = reached
        # Blocks on which all alignments agree are settled.
        paths = [path for _, _, path in live.values()]
        settled = 0
        while settled < len(waiting) - 1 and len({path[settled] for path in paths}) == 1:
            last, letters = paths[0][settled]
            yield from apply_edits(waiting[settled], letters, last)
            settled += 1
        if settled:
            done = sum(len(letters) for _, letters in paths[0][:settled])
            waiting = waiting[settled:]
            live = {end: (cost, audit[done:], path[settled:]) for end, (cost, audit, path) in live.items()}
    _, _, path = min(live[end] for end in FINISHED if end in live)
    for block, (last, letters) in zip(waiting, path):
        yield from apply_edits(block, letters, last)


def arrow_schema(names: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in names.split(", "))])


def batched(rows: Iterator[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    schema = arrow_schema(columns)
    waiting: list[tuple] = []

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)

    for row in rows:
        waiting.append(row)
        if len(waiting) == OUT_ROWS:
            yield packed()
            waiting = []
    if waiting:
        yield packed()


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Every edit of every conversation, grouped by conversation and in order.

    Repaired turns have a ``role`` and a ``text``; deleted ones have neither.  ``turn``,
    ``fault`` and ``old_role`` describe the source turn and are null for inserted ones.
    """
    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def every_edit():
            for conv_id, group in groupby(rows_of(batches), key=lambda row: row[0]):
                turns = ((turn, role, text, fault_of(text, again)) for _, turn, role, text, again in group)
                for edit in repair(turns):
                    yield conv_id, *edit
        return batched(every_edit(), EDITS)

    turns = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.coalesce(F.col("role"), F.lit(" ")).alias("role"),
                        F.coalesce(F.col("text"), F.lit(" ")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    # One shuffle: rows of one conversation stay together for the window and for the repair.
    marked = turns.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
    return marked.sortWithinPartitions("conv_id", "turn", "role", "text", "repeated").mapInArrow(edits, EDITS)


def summarise(edits: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its edits, a digest of the repaired text.

    ``edits`` must come as :func:`repair_conversations` returns them: grouped and in order.
    """
    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each():
            for conv_id, group in groupby(rows_of(batches), key=lambda row: row[0]):
                digest, audit, faults = hashlib.sha256(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
                first = latest = before = None
                distinct = illegal = cost = written = 0
                for _, turn, edit, fault, old_role, role, text in group:
                    audit.append(edit)
                    cost += {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[edit]
                    cost += TRUNCATED if fault == "truncated" and edit != "D" else 0
                    if edit != "I":
                        illegal += before is not None and before + old_role[:1] not in LEGAL_PAIRS
                        before = old_role[:1]
                        if fault:
                            faults[fault] += 1
                        if turn is not None and turn != latest:
                            first = turn if first is None else first
                            latest, distinct = turn, distinct + 1
                    if edit != "D":
                        digest.update((("\n" if written else "") + f"{role}:{text}").encode())
                        written += 1
                gaps = 0 if first is None else latest - first + 1 - distinct
                yield conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()
        return batched(each(), SUMMARY)

    return edits.mapInArrow(summaries, SUMMARY)
