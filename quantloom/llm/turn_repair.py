"""The cheapest repair of a conversation's structure.

A conversation should be an optional system turn, then pairs of a user and an
assistant turn, without blank, repeated or cut-off texts. Edits are chosen by
dynamic programming over its turns: a state is the role that came last, and the
cost of finishing from each state is worked out from the end backwards.

These costs are kept only at checkpoints, one for each square root of the number
of turns. The block of turns between two checkpoints is worked out again when
the walk forward reaches it, and of the edits that lie on a cheapest path the
walk takes the one whose letter comes first. The work on turns is done block by
block on all executors: a block is summed up by its costs between any two
states, later by its edits for each state it can be entered in. Only these
summaries pass from block to block, so one huge conversation holds up nobody.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantloom.llm.ordering import with_total_before
from quantloom.llm.tables import written

DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
_NEVER = 1 << 40
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_KEEP = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None), "x": (None,) * 4}
#: Where the only role that can follow leads.
_NEXT = (2, 2, 3, 2)
#: Costs after the last turn: a user turn needs an answer, a system turn a pair.
_FINISHED = (0, 2 * INSERT, INSERT, 0)
#: What a turn is to the walk: its role's initial, in upper case if its text is
#: cut off, or this if it has to go.
_MUST_GO = "-"


def _edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of the ways to deal with a turn, letters ascending."""
    yield "D", DELETE, state
    if turn != _MUST_GO:
        extra = CUT_OFF * turn.isupper()
        if (kept := _KEEP[turn.lower()][state]) is not None:
            yield "K", extra, kept
        yield "R", REROLE + extra, _NEXT[state]


def _costs(turns: str, end: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Cost from each state before each turn, given those after the last."""
    out = [end]
    for turn in reversed(turns):
        best = [min(cost + out[-1][to] for _, cost, to in _edits(turn, state)) for state in range(4)]
        for _ in range(2):  # two turns can be inserted in a row
            best = [min(best[state], INSERT + best[_NEXT[state]]) for state in range(4)]
        out.append(tuple(min(b, _NEVER) for b in best))
    return out[::-1]


@lru_cache(maxsize=1 << 16)
def _between(turns: str) -> list[int]:
    """Costs from each state before a block to each state after it."""
    ends = [_costs(turns, tuple(0 if s == end else _NEVER for s in range(4)))[0] for end in range(4)]
    return [ends[end][start] for start in range(4) for end in range(4)]


@lru_cache(maxsize=1 << 16)
def _walked(turns: str, end: tuple[int, ...]) -> list[str]:
    """For each state before a block: the state after it, then its edits. Small
    letters stand for edits that make a turn the assistant's."""
    costs, out = _costs(turns, end), []
    for start in range(4):
        state, at, script = start, 0, []
        while at < len(turns):
            options = [(letter, cost + costs[at + 1][to], to, 1) for letter, cost, to in _edits(turns[at], state)]
            options.append(("I", INSERT + costs[at][_NEXT[state]], _NEXT[state], 0))
            letter, _, to, step = min(o for o in options if o[1] == costs[at][state])
            script.append(letter.lower() if letter in "IR" and to == 3 else letter)
            state, at = to, at + step
        out.append(f"{state}{''.join(script)}")
    return out


@F.pandas_udf(T.ArrayType(T.LongType()))
def _block_costs(turns: pd.Series) -> pd.Series:
    return turns.map(_between)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _block_edits(turns: pd.Series, end: pd.Series) -> pd.Series:
    return pd.Series([_walked(t, tuple(e.tolist())) for t, e in zip(turns, end, strict=True)], dtype=object)


def _with_checkpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs after each block; blocks come last first."""
    last, after = None, _FINISHED
    for batch in batches:
        ends = []
        for conversation, between in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist(), strict=True):
            if (conversation,) != last:
                last, after = (conversation,), _FINISHED
            # Costs are taken relative to the least, so that equal blocks stay equal.
            ends.append([cost - min(after) for cost in after])
            after = [min(between[4 * state + to] + after[to] for to in range(4)) for state in range(4)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ends, pa.list_(pa.int64()))],
                                         ["conversation", "block", "turns", "costs"])


def _with_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each block, given where the block before ends, as rows."""
    last, state = None, 0
    for batch in batches:
        rows: list[tuple] = []
        for conversation, place, ends, scripts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (conversation,) != last:
                last, state = (conversation,), 0
            script, state = scripts[state][1:], int(scripts[state][0])
            if ends:
                script += {1: "Ii", 2: "i"}.get(state, "")
            for letter in script:
                rows.append((conversation, place, len(rows), letter))
                place += letter not in "Ii"
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows, strict=True) if rows else [[]] * 4, (batch.schema.types[0], pa.int64(), pa.int64(), pa.string()), strict=True)],
            ["conversation", "place", "step", "letter"])


def _faults(text: Column, place: Column, first: Column) -> Column:
    """The first fault of a turn; NULL if it has none."""
    return (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(place > first, "duplicate")
            .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))


def repair_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row per edit, in the order of ``place`` and ``step`` within ``conv_id``.

    ``edit`` is K (keep), R (give another role), D (delete) or I (insert an empty
    turn). ``turn``, ``old_role`` and ``fault`` (blank, duplicate, truncated or
    NULL) describe the turn as it was, ``role`` and ``text`` as it is now; they
    are NULL for an inserted turn and a deleted one respectively.

    Turns are taken by number, those without one first, equal numbers by role and
    text. A null role or text counts as one space. Turns without a conversation
    form one. A repeated row is a duplicate. Other columns are not read.
    """
    blank = F.lit(" ")
    rows = turns.select(F.col(conv_id).alias("conversation"), F.col(turn).alias("turn"), F.coalesce(role, blank).alias("role"),
                        F.coalesce(text, blank).alias("text"), F.lit(1).alias("one"), F.rand(3).alias("spread"))
    ranked = with_total_before(rows, ["conversation", "turn", "role", "text", "spread"], "one", "rank")
    key = F.sha2("text", 256)
    firsts = ranked.groupBy(F.col("conversation").alias("owner"), F.col("role").alias("as"), key.alias("digest")).agg(F.min("rank").alias("first"))
    sizes = ranked.groupBy(F.col("conversation").alias("whole")).agg(F.min("rank").alias("start"), F.count("*").alias("size"))
    own = F.col("conversation").eqNullSafe(F.col("owner")) & (F.col("role") == F.col("as")) & (key == F.col("digest"))
    faulty = written(ranked.join(firsts, own).join(sizes, F.col("conversation").eqNullSafe(F.col("whole")))
                     .select("conversation", (F.col("rank") - F.col("start")).alias("place"), "size", "turn", "role", "text",
                             _faults(F.col("text"), F.col("rank"), F.col("first")).alias("fault")), "faulty_turns")

    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), _MUST_GO)
            .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    width = F.ceil(F.sqrt("size"))
    codes = F.transform(F.sort_array(F.collect_list(F.struct("place", code.alias("code")))), lambda t: t["code"])
    blocks = (faulty.groupBy("conversation", F.floor(F.col("place") / width).alias("block"))
              .agg(F.concat_ws("", codes).alias("turns"), F.min("place").alias("place"), F.max("size").alias("size")))
    kind = f"conversation {turns.schema[conv_id].dataType.simpleString()}"
    ends = F.struct("place", (F.col("place") + F.length("turns") == F.col("size")).alias("ends"))
    checked = (blocks.select("conversation", ends.alias("block"), "turns", _block_costs("turns").alias("between"))
               .repartition("conversation").sortWithinPartitions("conversation", F.desc("block"))
               .mapInArrow(_with_checkpoints, f"{kind}, block struct<place: bigint, ends: boolean>, turns string, costs array<bigint>"))
    edits = (checked.repartition("conversation", "block")
             .select("conversation", "block.*", _block_edits("turns", "costs").alias("scripts"))
             .repartition("conversation").sortWithinPartitions("conversation", "place")
             .mapInArrow(_with_edits, f"{kind}, place bigint, step bigint, letter string"))

    old = faulty.select(F.col("conversation").alias("owner"), F.col("place").alias("at"), "turn", F.col("role").alias("old_role"),
                        F.col("text").alias("old_text"), "fault")
    letter = F.upper("letter")
    is_old = F.col("conversation").eqNullSafe(F.col("owner")) & (F.col("place") == F.col("at")) & (letter != "I")
    new_role = (F.when(F.col("letter") == "K", F.col("old_role")).when(F.col("letter").isin("I", "R"), "user")
                .when(F.col("letter").isin("i", "r"), "assistant"))
    new_text = F.when(letter == "I", "").when(letter != "D", F.col("old_text"))
    return edits.join(old, is_old, "left").select(F.col("conversation").alias(conv_id), "place", "step", letter.alias("edit"), "turn",
                                                  "old_role", "fault", new_role.alias("role"), new_text.alias("text"))


_SUMMARY = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation of edits that come in order."""
    def result() -> pa.RecordBatch:
        counts["gaps"] = turns[-1] - turns[0] + 1 - numbers if turns else 0
        values = [conversation, *(counts[c] for c in _SUMMARY), "".join(audit), digest.hexdigest()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(
            values, (kind, *[pa.int64()] * len(_SUMMARY), pa.string(), pa.string()), strict=True)],
            ["conversation", *_SUMMARY, "audit", "repaired_sha256"])

    last = None
    for batch in batches:
        kind = batch.schema.types[0]
        for conversation_, edit, turn, old_role, fault, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (conversation_,) != last:
                if last:
                    yield result()
                conversation, last = conversation_, (conversation_,)
                counts, audit, digest = dict.fromkeys(_SUMMARY, 0), [], hashlib.sha256()
                turns, numbers, before, joint = [], 0, None, b""
            audit.append(edit)
            counts["cost"] += {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}[edit] + CUT_OFF * (fault == "truncated" and edit != "D")
            if edit != "I":
                if fault:
                    counts[fault] += 1
                counts["illegal"] += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
                if turn is not None and turns[-1:] != [turn]:
                    turns, numbers = [*turns[:1], turn], numbers + 1
            if edit != "D":
                digest.update(joint + f"{role}:{text}".encode())
                joint = b"\n"
    if last:
        yield result()


def repair_summary(edits: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """One row per conversation of ``repair_turns``.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the faults, ``illegal`` neighbours whose roles may not follow
    each other, all before the repair. ``cost`` and ``audit``, the letters of its
    edits, describe the repair, and ``repaired_sha256`` digests its lines
    ``role:text``.
    """
    kind = edits.schema[conv_id].dataType.simpleString()
    return (edits.repartition(conv_id).sortWithinPartitions(conv_id, "place", "step")
            .select(conv_id, "edit", F.col("turn").cast("bigint"), "old_role", "fault", "role", "text")
            .mapInArrow(_summed, f"conversation {kind}, {', '.join(f'{c} bigint' for c in _SUMMARY)}, audit string, repaired_sha256 string")
            .withColumnRenamed("conversation", conv_id))
