"""Repair of conversations whose turns break the order system, user, assistant.

A conversation is an optional system turn and then one or more pairs of a user and
an assistant turn, or nothing.  An LR parser for this grammar reads the turns.
Where a turn does not fit, it may be deleted, given another role, or preceded by an
inserted empty turn, each at a price.  All ways are followed at once on a
graph-structured stack: stacks with the same top state are merged, and the cheapest
one stays, of equally cheap ones that with the least edit letters.

A long conversation is cut into segments.  Each is parsed for every state in which
it may be entered; then only costs meet to choose the way through all segments.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartlake.operators.quantiles import join_groups
from chartlake.session import materialize, temporary_tables

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 2, 1, 5, 5
SEGMENT_TURNS = 1_000
ROLES = {"u": "user", "a": "assistant"}

# conversation -> (nothing) | pairs | s pairs ;  pairs -> u a | pairs u a
_SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 5, (3, "u"): 6, (4, "u"): 6, (6, "a"): 7}
_REDUCE = {5: 2, 7: 3}  # states that complete "pairs", with the length of the rule
_PAIRS = {0: 3, 1: 4}  # state after "pairs", by the state below it

Stack = tuple  # (state, the stack below)


def _push(stack: Stack, symbol: str) -> Stack | None:
    """Shift a role's initial and reduce; None if it does not fit."""
    state = _SHIFT.get((stack[0], symbol))
    if state is None:
        return None
    stack = (state, stack)
    if state in _REDUCE:
        for _ in range(_REDUCE[state]):
            stack = stack[1]
        stack = (_PAIRS[stack[0]], stack)
    return stack


def _stack_after(symbols: str) -> Stack:
    stack = (0, None)
    for symbol in symbols:
        stack = _push(stack, symbol)
    return stack


def _fitting(stack: Stack) -> str:
    """The role that may be inserted or given to a turn: there is always one."""
    return "u" if (stack[0], "u") in _SHIFT else "a"


#: A stack for each state that may be on top between two turns.
_ENTRIES = {stack[0]: stack for stack in map(_stack_after, ("", "s", "u", "ua", "sua", "uau"))}
#: Inserted turns that complete a conversation, by the state on top.
_FINISH = {0: 0, 1: 2, 2: 1, 3: 0, 4: 0, 6: 1}


def cheapest_edits(entry: int, turns: list[tuple[str, str | None, int]]) -> dict[int, tuple[int, str]]:
    """Cost and edit letters (D, I, K, R) of the best way from a state to each other one.

    A turn is its role's initial, its fault and its number of copies.  No insertion
    comes before a deletion, as the reverse order reads less.
    """
    tops = {entry: (0, "", _ENTRIES[entry])}
    for symbol, fault, copies in turns:
        merged: dict[int, tuple[int, str, Stack]] = {}

        def offer(cost: int, audit: str, stack: Stack | None) -> None:
            if stack is not None and (stack[0] not in merged or (cost, audit) < merged[stack[0]][:2]):
                merged[stack[0]] = cost, audit, stack

        forced = copies if fault in ("blank", "duplicate") else copies - 1
        kept = TRUNCATED_COST if fault == "truncated" else 0
        for cost, audit, stack in tops.values():
            offer(cost + copies * DELETE_COST, audit + "D" * copies, stack)
            if forced == copies:
                continue
            cost, rest = cost + kept + forced * DELETE_COST, "D" * forced
            for _ in range(3):  # two inserted turns lead back to where the same turns fit
                offer(cost, audit + "K" + rest, _push(stack, symbol))
                offer(cost + REROLE_COST, audit + "R" + rest, _push(stack, _fitting(stack)))
                cost, audit, stack = cost + INSERT_COST, audit + "I", _push(stack, _fitting(stack))
        tops = merged
    return {top: (cost, audit) for top, (cost, audit, _) in tops.items()}


def _segment(turns: list[dict], first: bool) -> dict:
    """Everything that the choice between ways needs to know about a segment."""
    marks = [(turn["role"][:1], turn["fault"], turn["copies"]) for turn in turns]
    paths = [(entry, end, cost, audit) for entry in ([0] if first else _ENTRIES) for end, (cost, audit) in cheapest_edits(entry, marks).items()]
    ranks = {audit: i for i, audit in enumerate(sorted({path[3] for path in paths}))}
    known = [turn["turn"] for turn in turns if turn["turn"] is not None]
    faults = {name: sum(copies for _, fault, copies in marks if fault == name) for name in ("blank", "duplicate", "truncated")}
    faults["duplicate"] += sum(copies - 1 for _, fault, copies in marks if fault not in ("blank", "duplicate"))
    faults["truncated"] -= sum(copies - 1 for _, fault, copies in marks if fault == "truncated")
    illegal = sum(one + two not in ("su", "ua", "au") for (one, *_), (two, *_) in zip(marks, marks[1:]))
    return {"conv_id": turns[0]["conv_id"], "turns": [{name: turn[name] for name in ("role", "text", "fault", "copies")} for turn in turns],
            "paths": [{"entry": entry, "end": end, "cost": cost, "rank": ranks[audit]} for entry, end, cost, audit in paths],
            "audits": [path[3] for path in paths], "first_role": marks[0][0], "last_role": marks[-1][0],
            "illegal": illegal + sum((copies - 1) * (2 * symbol not in ("su", "ua", "au")) for symbol, _, copies in marks),
            "first_turn": known[0] if known else None, "last_turn": known[-1] if known else None, "n_turns": len(set(known)), **faults}


def _fields(kind: pa.DataType, *names: str) -> list[pa.Field]:
    return [pa.field(name, kind) for name in names]


_TURN = [*_fields(pa.string(), "role", "text", "fault"), *_fields(pa.int64(), "copies")]
_PATH = [*_fields(pa.int32(), "entry", "end", "rank"), *_fields(pa.int64(), "cost")]
_FAULTS = _fields(pa.int64(), "blank", "duplicate", "truncated", "illegal")
_SEGMENT = pa.schema([
    *_fields(pa.int64(), "conv_id"), pa.field("turns", pa.list_(pa.struct(_TURN))), pa.field("paths", pa.list_(pa.struct(_PATH))),
    pa.field("audits", pa.list_(pa.string())), *_fields(pa.string(), "first_role", "last_role"), *_fields(pa.int64(), "first_turn", "last_turn", "n_turns"), *_FAULTS])
_CHOICE = [*_fields(pa.int64(), "at"), *_fields(pa.int32(), "path"), *_fields(pa.bool_(), "last")]
_REPORT = pa.schema([*_fields(pa.int64(), "conv_id", "gaps", "cost"), *_FAULTS, pa.field("chosen", pa.list_(pa.struct(_CHOICE)))])
_EDIT = pa.schema([*_fields(pa.int64(), "conv_id", "at"), *_fields(pa.int32(), "position"), *_fields(pa.string(), "edit", "role", "text")])
_DIGEST = pa.schema([*_fields(pa.int64(), "conv_id"), *_fields(pa.string(), "repaired_sha256")])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted turns into segments of one conversation each."""
    for batch in batches:
        rows, out, begin = batch.to_pylist(), [], 0
        for at in range(1, len(rows) + 1):
            if at == len(rows) or rows[at]["conv_id"] != rows[begin]["conv_id"] or at - begin == SEGMENT_TURNS:
                first = begin > 0 and rows[begin - 1]["conv_id"] != rows[begin]["conv_id"]
                out.append(_segment(rows[begin:at], first))
                begin = at
        if out:
            yield pa.RecordBatch.from_pylist(out, _SEGMENT)


def _choose(segments: list[dict]) -> tuple[int, list[int]]:
    """Least cost of a conversation, and the chosen path of each segment.

    Ways are compared by cost and then by their letters: first by the rank of those
    before a segment, then by the rank of those inside it."""
    tops, steps = {0: (0, 0)}, []
    for segment in segments:
        ways: dict[int, tuple] = {}
        for i, path in enumerate(segment["paths"]):
            if path["entry"] in tops:
                cost, rank = tops[path["entry"]]
                way = (cost + path["cost"], (rank, path["rank"]), i)
                if path["end"] not in ways or way < ways[path["end"]]:
                    ways[path["end"]] = way
        ranks = {letters: i for i, letters in enumerate(sorted({way[1] for way in ways.values()}))}
        tops = {end: (cost, ranks[letters]) for end, (cost, letters, _) in ways.items()}
        steps.append({end: i for end, (_, _, i) in ways.items()})
    cost, _, end = min((cost + _FINISH[end] * INSERT_COST, rank, end) for end, (cost, rank) in tops.items())
    chosen = []
    for segment, step in zip(reversed(segments), reversed(steps)):
        chosen.append(step[end])
        end = segment["paths"][step[end]]["entry"]
    return cost, chosen[::-1]


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            segments = row["segments"]
            cost, chosen = _choose(segments)
            turns = [s for s in segments if s["n_turns"]]
            distinct = sum(s["n_turns"] for s in turns) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(turns, turns[1:]))
            gaps = turns[-1]["last_turn"] - turns[0]["first_turn"] + 1 - distinct if turns else 0
            illegal = sum(s["illegal"] for s in segments) + sum(a["last_role"] + b["first_role"] not in ("su", "ua", "au") for a, b in zip(segments, segments[1:]))
            out.append({"conv_id": row["conv_id"], "gaps": min(gaps, 2**63 - 1), "illegal": illegal, "cost": cost,
                        **{name: sum(s[name] for s in segments) for name in ("blank", "duplicate", "truncated")},
                        "chosen": [{"at": s["at"], "path": i, "last": s is segments[-1]} for s, i in zip(segments, chosen, strict=True)]})
        if out:
            yield pa.RecordBatch.from_pylist(out, _REPORT)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the edit letters of each segment."""
    for batch in batches:
        for row in batch.to_pylist():
            stack, turns, out = _ENTRIES[row["entry"]], iter([turn for turn in row["turns"] for _ in range(turn["copies"])]), []
            for edit in row["audit"]:
                turn = {"role": None, "text": ""} if edit == "I" else next(turns)
                symbol = turn["role"][:1] if edit == "K" else _fitting(stack)
                role = turn["role"] if edit in "KD" else ROLES[symbol]
                stack = stack if edit == "D" else _push(stack, symbol)
                out.append({"conv_id": row["conv_id"], "at": row["at"], "position": len(out), "edit": edit, "role": role, "text": turn["text"]})
            yield pa.RecordBatch.from_pylist(out, _EDIT)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair all conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are read in order of ``turn`` (null first), then of role and text.  Each has
    one fault at most: ``blank`` (white space only), ``duplicate`` (role and text came
    before), or ``truncated`` (does not end in ``.``, ``!`` or ``?``).  Blank and
    duplicate turns are always deleted.

    Returns the report and the edits.  The report has a row for each conversation:
    ``gaps`` in the turn numbers, the turns with each fault, ``illegal`` neighbours,
    the ``cost`` and the letters of all edits, ``audit``.  The edits have a row for
    each letter, ordered by ``at`` and ``position``: D (deleted), I (inserted, with an
    empty text), K (kept) or R (another role), with the resulting role and text.

    A null role or text is a single space.  Rows without a ``conv_id`` are one
    conversation.  Other columns are ignored.
    """
    keys = ["conv_id", "turn", "role", "text"]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.groupBy(*keys).agg(F.count("*").alias("copies")).withColumn("digest", F.sha2("text", 256))
    said = ["conv_id", "role", "digest"]
    rows = join_groups(rows, rows.groupBy(*said).agg(F.min(F.struct("turn")).alias("first")), said)
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.struct("turn") > F.col("first"), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    ordered = rows.select(*keys, "copies", fault.alias("fault")).repartitionByRange(*keys).sortWithinPartitions(*keys)
    with temporary_tables(turns.sparkSession):
        segments = materialize(ordered.mapInArrow(_segments, from_arrow_schema(_SEGMENT)).withColumn("at", F.monotonically_increasing_id()), "turn-segments")
        summary = F.struct("at", *[name for name in segments.columns if name not in ("at", "conv_id", "turns", "audits")])
        reports = materialize(segments.groupBy("conv_id").agg(F.sort_array(F.collect_list(summary)).alias("segments"))
                              .mapInArrow(_reports, from_arrow_schema(_REPORT)), "conversation-reports")
        chosen = reports.select(F.explode("chosen").alias("x")).select("x.*")
        path = F.col("paths")[F.col("path")]
        closing = F.create_map(*[F.lit(x) for end, n in _FINISH.items() for x in (end, "I" * n)])[path["end"]]
        ways = materialize(segments.join(chosen, "at").select(
            "conv_id", "at", "turns", path["entry"].alias("entry"), F.concat(F.col("audits")[F.col("path")], F.when(F.col("last"), closing).otherwise("")).alias("audit")), "chosen-edits")
        letters = ways.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "audit"))).alias("x")).select("conv_id", F.array_join("x.audit", "").alias("audit"))
        report = materialize(join_groups(reports.drop("chosen"), letters, ["conv_id"]), "repair-report", keep=True)
        return report, materialize(ways.mapInArrow(_edited, from_arrow_schema(_EDIT)), "repair-edits", keep=True)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each conversation's sorted turns, which need not fit in memory."""
    found, digest = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if digest is None or row["conv_id"] != found:
                if digest is not None:
                    done.append({"conv_id": found, "repaired_sha256": digest.hexdigest()})
                found, digest = row["conv_id"], hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{row['role']}:{row['text']}".encode())
        yield pa.RecordBatch.from_pylist(done, _DIGEST)
    if digest is not None:
        yield pa.RecordBatch.from_pylist([{"conv_id": found, "repaired_sha256": digest.hexdigest()}], _DIGEST)


def repaired_digests(edits: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as ``role:text`` lines; no row
    for one without turns."""
    left = edits.where("edit != 'D'").repartition("conv_id").sortWithinPartitions("conv_id", "at", "position")
    return left.mapInArrow(_digests, from_arrow_schema(_DIGEST))
