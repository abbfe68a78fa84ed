"""Cheapest repair of conversations whose turns were lost, emptied, cut off, repeated or mislabelled.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant.  Four edits lead there: keep a
turn, give it another role, delete it, or insert an empty one.  The edits of a
conversation form a lattice: its nodes are how many turns are done and whose
turn came last.  A search from either end by lowest cost meets in the middle;
once no unfinished path can cost as little as the best one found, every
cheapest path is known, and the one whose edits read first in ASCII is taken.

Roles and faults decide the edits, so the search needs a few bytes of a turn.
Texts pass through once, in order, and are never held together, however long a
conversation is.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm.sorted_rows import batches_of, grouped_and_sorted, rows_of
from staywise.llm.tables import staged

BLANKS = " \t\n\x0b\x0c\r"
RETITLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: Whose turn came last: nobody's, the system's, the user's or the assistant's.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: A turn that has to go; other turns are the initial of their role, in upper case if cut off.
UNUSABLE = "-"


def _may_follow(last: int, speaker: int) -> bool:
    return last == NOBODY if speaker == SYSTEM else (last == USER) == (speaker == ASSISTANT)


def _edits(turn: str, last: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn after ``last``: letter, cost, and who has spoken last then."""
    yield "D", DELETE, last
    if turn != UNUSABLE:
        extra = CUT_OFF if turn.isupper() else 0
        speaker = SPEAKERS.get(turn.lower())
        if speaker is not None and _may_follow(last, speaker):
            yield "K", extra, speaker
        yield "R", RETITLE + extra, ASSISTANT if last == USER else USER


def _steps(shape: str, node: int) -> Iterator[tuple[str, int, int]]:
    """Edges of the lattice out of ``node``, which is four times the turns done plus who spoke last."""
    done, last = divmod(node, 4)
    yield "I", INSERT, 4 * done + (ASSISTANT if last == USER else USER)
    if done < len(shape):
        for letter, cost, then in _edits(shape[done], last):
            yield letter, cost, 4 * (done + 1) + then


def _steps_back(shape: str, node: int) -> Iterator[tuple[str, int, int]]:
    """The same edges against their direction."""
    done, last = divmod(node, 4)
    for before in range(4):
        if last == (ASSISTANT if before == USER else USER):
            yield "I", INSERT, 4 * done + before
        if done:
            for letter, cost, then in _edits(shape[done - 1], before):
                if then == last:
                    yield letter, cost, 4 * (done - 1) + before


def _meeting_costs(shape: str) -> tuple[int, dict[int, int], dict[int, int]]:
    """Least total cost, and costs from the start and to the end of the nodes that the two searches have settled.

    Every node of every cheapest path is settled by one of them.
    """
    sides = []
    for roots, steps in (([0], _steps), ([4 * len(shape), 4 * len(shape) + ASSISTANT], _steps_back)):
        sides.append((steps, {node: 0 for node in roots}, {}, [(0, node) for node in roots]))
    best = DELETE * len(shape)  # deleting every turn is always possible
    while sides[0][3] and sides[1][3] and sides[0][3][0][0] + sides[1][3][0][0] <= best:
        steps, reached, settled, heap = min(sides, key=lambda side: side[3][0][0])
        other = sides[1 if steps is _steps else 0][1]
        cost, node = heapq.heappop(heap)
        if node in settled:
            continue
        settled[node] = cost
        best = min(best, cost + other.get(node, best))
        for _, more, then in steps(shape, node):
            if cost + more < reached.get(then, best + 1):
                reached[then] = cost + more
                heapq.heappush(heap, (cost + more, then))
    return best, sides[0][2], sides[1][2]


@lru_cache(maxsize=4096)
def cheapest_edits(shape: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation, of equal ones those first in ASCII.

    ``shape`` has one character per turn: ``-`` if it must be deleted, else the
    initial of its role, in upper case if its text is cut off.
    """
    best, spent, left = _meeting_costs(shape)
    ends = {4 * len(shape), 4 * len(shape) + ASSISTANT}
    left |= dict.fromkeys(ends, 0)
    for node in sorted(spent, key=lambda node: (spent[node], node), reverse=True):  # carry the crossings back to the start
        if node not in left and any(left.get(then) == best - spent[node] - cost for _, cost, then in _steps(shape, node)):
            left[node] = best - spent[node]
    letters, here, rest = [], {0}, best
    while rest or not here & ends:
        steps = [step for node in here for step in _steps(shape, node) if left.get(step[2]) == rest - step[1]]
        letter, cost = min((letter, cost) for letter, cost, _ in steps)
        here, rest = {then for one, _, then in steps if one == letter}, rest - cost
        letters.append(letter)
    return best, "".join(letters)


PLAN = pa.schema([
    ("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()),
    ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
])
PLAN_SQL = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _plan(conv_id: int | None, turns: Iterator[tuple]) -> tuple:
    """Faults and cheapest edits of one conversation, whose turns come in order."""
    seen, shape, last, first_number, number = set(), [], None, None, None
    blank = duplicate = truncated = illegal = distinct = 0
    for _, turn, digest, initial, is_blank, is_cut_off in turns:
        if turn != number:  # numbers ascend, missing ones come first
            first_number, number, distinct = turn if distinct == 0 else first_number, turn, distinct + 1
        illegal += last is not None and last + initial not in ("su", "ua", "au")
        last = initial
        repeats = digest in seen
        seen.add(digest)
        blank += is_blank
        duplicate += repeats and not is_blank
        truncated += is_cut_off and not repeats and not is_blank
        known = initial if initial in SPEAKERS else "x"
        shape.append(UNUSABLE if is_blank or repeats else known.upper() if is_cut_off else known)
    gaps = number - first_number + 1 - distinct if distinct else 0
    return (conv_id, gaps, blank, duplicate, truncated, illegal, *cheapest_edits("".join(shape)))


def _complete(turns: DataFrame) -> DataFrame:
    """The four columns, a missing role or text as one space, and a digest of both that also orders equal turns."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit(" ")) for name in ("role", "text"))
    known = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    return known.withColumn("digest", F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation in ``turns`` (``conv_id, turn, role, text``).

    Turns are ordered by ``turn``, missing numbers first.  The first fault of a
    turn counts: ``blank`` text, ``duplicate`` of an earlier turn, or
    ``truncated`` (no full stop, question or exclamation mark at its end).
    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles
    do not follow each other.  ``audit`` has a letter for each edit: Keep,
    Retitle, Delete or Insert.  Missing roles and texts count as one space,
    roles other than the three known ones are never kept, rows without a
    ``conv_id`` form one conversation, and an empty table has no rows.
    """
    last = F.right(F.rtrim(F.col("text"), F.lit(BLANKS)), F.lit(1))
    narrow = _complete(turns).select(
        "conv_id", "turn", "digest", F.left("role", F.lit(1)).alias("initial"), (last == "").alias("is_blank"), (~last.isin(".", "!", "?")).alias("is_cut_off")
    )

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(rows_of(batches), key=itemgetter(0))
        return batches_of((_plan(conv_id, rows) for conv_id, rows in conversations), PLAN)

    return grouped_and_sorted(narrow, "conv_id", F.col("turn").asc_nulls_first(), "digest").mapInArrow(plan, PLAN_SQL)


def _edited(audit: str, turns: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """Apply edits to the turns of one conversation: letter, role and text of what remains."""
    last = ""
    for letter in audit:
        role, text = ("assistant" if last == "u" else "user"), ""
        if letter != "I":
            *_, own, text = next(turns)
            role = own if letter == "K" else role
        if letter != "D":
            yield letter, role, text
            last = role[:1]


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of each conversation in order, after one row that holds its edits."""
    heads = plans.select("conv_id", F.lit(0).alias("is_turn"), F.lit(None).cast("bigint").alias("turn"), F.lit(None).cast("binary").alias("digest"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    rows = heads.union(_complete(turns).select("conv_id", F.lit(1), "turn", "digest", "role", "text"))
    return grouped_and_sorted(rows, "conv_id", "is_turn", F.col("turn").asc_nulls_first(), "digest").select("conv_id", "role", "text")


def repaired_turns(turns: DataFrame, plans: DataFrame | None = None) -> DataFrame:
    """The repaired conversations: ``conv_id, turn`` (counted anew from 0), ``edit, role, text``."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv_id, own in groupby(rows_of(batches), key=itemgetter(0)):
                for place, edited in enumerate(_edited(next(own)[2], own)):
                    yield conv_id, place, *edited

        return batches_of(rows(), schema)

    return _with_plans(turns, plan_repairs(turns) if plans is None else plans).mapInArrow(repair, "conv_id bigint, turn bigint, edit string, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """``plan_repairs`` with ``repaired_sha256``, the digest of each repaired conversation.

    The digest covers the lines ``role:text`` of its turns, joined by line feeds.
    """
    plans = staged(plan_repairs(turns), "repair_plans")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv_id, own in groupby(rows_of(batches), key=itemgetter(0)):
                found, gap = hashlib.sha256(), ""
                for _, role, text in _edited(next(own)[2], own):
                    found.update(f"{gap}{role}:{text}".encode())
                    gap = "\n"
                yield conv_id, found.hexdigest()

        return batches_of(rows(), pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))

    digests = _with_plans(turns, plans).mapInArrow(digest, "conv_id bigint, repaired_sha256 string").withColumnRenamed("conv_id", "of_conv")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("of_conv"))).drop("of_conv")
