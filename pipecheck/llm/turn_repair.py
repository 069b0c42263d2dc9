"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by user and assistant turns
in alternation. What a turn may be followed by depends on the last role only, so the cheapest
edits follow from four costs per turn: those of the rest of the conversation after no turn, a
system, a user and an assistant turn. The costs are found backwards. They are kept only at
checkpoints, about the square root of a conversation's turns apart; the walk forward recomputes
one stretch at a time and takes the least letter among the edits that keep to the least cost.

Stretches are independent of each other, so all tasks share those of one long conversation. Only
the last walk, which hashes the whole text in order, reads a conversation in a single task, as a
stream that holds one stretch at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pipecheck.llm.stage import save

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACE = " \t\n\v\f\r"
BLANK, DUPLICATE, CUT_OFF = 1, 2, 3
#: States: the role of the last turn. From each, the turns that may follow, and the one to insert.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOW = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
INSERTED = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Costs after the last turn: what is still to be inserted.
AT_END = [0, 6, 3, 0]
#: Turns of a stretch at least, as a power of two.
SHORTEST = 6

Turn = tuple[str, int]  # a role's first letter and the turn's fault


def choices(turn: Turn, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn after ``state``, by letter: (letter, cost, next state)."""
    initial, fault = turn
    found = [("D", DELETE, state)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED if fault == CUT_OFF else 0
        if initial in FOLLOW[state]:
            found.append(("K", extra, FOLLOW[state][initial]))
        found.append(("R", extra + REROLE, INSERTED[state]))
    return found


class Costs:
    """Steps of the backward search; turns alike share their table of edits."""

    def __init__(self):
        self._edits: dict[Turn, list] = {}

    def edits(self, turn: Turn) -> list[list[tuple[str, int, int]]]:
        if turn not in self._edits:
            self._edits[turn] = [choices(turn, state) for state in range(4)]
        return self._edits[turn]

    def before(self, turn: Turn, after: list[float]) -> list[float]:
        """Costs from a turn on, given those after it."""
        now = [min([cost + after[to] for _, cost, to in some]) for some in self.edits(turn)]
        for _ in range(3):  # turns inserted ahead of this one
            now = [min(cost, INSERT + now[to]) for cost, to in zip(now, INSERTED)]
        return now

    def walk(self, turns: list[Turn], after: list[float], state: int) -> tuple[list[tuple[str, int, int]], int]:
        """(letter, place of its turn, state) of the least edits through a stretch, and the last state."""
        costs = [after]
        for turn in reversed(turns):
            costs.append(self.before(turn, costs[-1]))
        out = []
        for place, turn in enumerate(turns):
            now, rest = costs[-1 - place], costs[-2 - place]
            while True:
                tight = [(letter, to) for letter, cost, to in self.edits(turn)[state] if cost + rest[to] == now[state]]
                if INSERT + now[INSERTED[state]] == now[state]:
                    tight.append(("I", INSERTED[state]))
                letter, state = min(tight)
                out.append((letter, place, state))
                if letter != "I":
                    break
        return out, state


def _crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Per stretch, the costs of going through it from each state to each state."""
    costs, far = Costs(), float("inf")
    for (conv, stretch), turns in groupby(_rows(batches), lambda r: (r["conv"], r["stretch"])):
        turns = [(r["initial"], r["fault"]) for r in turns]
        columns = []
        for end in range(4):
            after = [0 if state == end else far for state in range(4)]
            for turn in reversed(turns):
                after = costs.before(turn, after)
            columns.append(after)
        yield {"conv": conv, "stretch": stretch, "through": [float(c[s]) for s in range(4) for c in columns]}


def _checkpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Costs after each stretch; a conversation's stretches come last one first."""
    for conv, stretches in groupby(_rows(batches), lambda r: r["conv"]):
        after = AT_END
        for row in stretches:
            yield {"conv": conv, "stretch": row["stretch"], "after": [int(c) for c in after]}
            after = [min(row["through"][4 * s + to] + after[to] for to in range(4)) for s in range(4)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield from batch.slice(at, 256).to_pylist()


def _in_order(df: DataFrame, keys: list[str], order: list, work: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], out: str) -> DataFrame:
    """Apply ``work`` to rows dealt by ``keys`` and sorted by them and ``order``."""
    schema = to_arrow_schema(StructType.fromDDL(out))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = work(batches)
        while held := list(islice(done, 500)):
            yield pa.RecordBatch.from_pylist(held, schema)

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, out)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    costs = Costs()
    for conv, turns in groupby(_rows(batches), lambda r: r["conv"]):
        yield _repair_one(costs, conv, turns)


def _repair_one(costs: Costs, conv: object, turns: Iterator[dict]) -> dict:
    digest, audit, state, total = hashlib.sha256(), [], START, 0
    faults, illegal, distinct, first, last, before = [0] * 4, 0, 0, None, None, None
    written = False

    def write(role: str, text: str) -> None:
        nonlocal written
        digest.update(f"{'\n' if written else ''}{role}:{text}".encode())
        written = True

    for _, stretch in groupby(turns, lambda r: r["stretch"]):
        stretch = list(stretch)
        for row in stretch:
            faults[row["fault"]] += 1
            illegal += before is not None and before + row["initial"] not in ("su", "ua", "au")
            before = row["initial"]
            if row["turn"] is not None and row["turn"] != last:
                distinct, last = distinct + 1, row["turn"]
                first = last if first is None else first
        edits, state = costs.walk([(r["initial"], r["fault"]) for r in stretch], stretch[0]["after"] or AT_END, state)
        audit.append("".join(letter for letter, _, _ in edits))
        for letter, place, now in edits:
            row = stretch[place]
            if letter == "I":
                total += INSERT
                write(ROLES[now], "")
            elif letter == "D":
                total += DELETE
            else:
                total += (REROLE if letter == "R" else 0) + (TRUNCATED if row["fault"] == CUT_OFF else 0)
                write(row["role"] if letter == "K" else ROLES[now], row["text"])
    while AT_END[state]:
        state = INSERTED[state]
        total += INSERT
        audit.append("I")
        write(ROLES[state], "")
    return {
        "conv": conv, "gaps": last - first + 1 - distinct if distinct else 0, "blank": faults[BLANK], "duplicate": faults[DUPLICATE],
        "truncated": faults[CUT_OFF], "illegal": illegal, "cost": total, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def repair_turns(rows: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id") -> DataFrame:
    """Count the faults of every conversation and find its cheapest repair.

    ``rows`` has the id column, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    read by ``turn`` (nulls first), then role and text. A turn is blank (white space only), a
    duplicate (its role and text came before) or truncated (does not end in ``.``, ``!`` or ``?``); the
    first that holds counts. Edits and their costs: Keep 0, Rerole 3, Delete 4, Insert 3; a truncated
    turn that stays costs 3 more; blank and duplicate turns must go. Null roles and texts are empty.

    Returns the id, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours whose roles may not follow each other), ``cost``, ``audit`` (the edits' initials, the
    least in ASCII among the cheapest) and ``repaired_sha256`` (of ``role:text`` lines). Ids that only
    ``conversations`` has count as conversations without turns.
    """
    kind = rows.schema[id_column].dataType.simpleString()
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    order = ["conv", "turn", "role", "look"]
    turns = rows.select(F.col(id_column).alias("conv"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).withColumn("look", F.md5("text"))
    # A long conversation spreads over many tasks, yet every turn's place can be compared.
    turns = save(turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "turns")

    again = turns.groupBy("conv", "role", "look").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    spans = turns.groupBy("conv").agg(F.min("place").alias("start"), F.max("place").alias("end"), F.count("*").alias("n"))
    length = F.greatest(F.lit(SHORTEST), F.ceil(F.log2("n") / 2)).cast("int")
    stretch = lambda place: F.expr(f"shiftright({place} - start, length)")
    spans = spans.withColumn("length", length).select("conv", "start", "length", (stretch("end") > 0).alias("several"))
    ended = F.rtrim("text", F.lit(SPACE))
    fault = F.when(ended == "", BLANK).when(F.col("place") > F.col("first"), DUPLICATE).when(~F.right(ended, F.lit(1)).isin(".", "!", "?"), CUT_OFF).otherwise(0)
    turns = (
        _join(_join(turns, again, ["conv", "role", "look"]), spans, ["conv"])
        .select("conv", stretch("place").alias("stretch"), "place", "turn", "role", F.left("role", F.lit(1)).alias("initial"), "text", fault.alias("fault"), "several"))

    long_ones = turns.where("several").select("conv", "stretch", "place", "initial", "fault")
    through = save(_in_order(long_ones, ["conv", "stretch"], ["place"], _crossings, f"conv {kind}, stretch long, through array<double>"), "stretches")
    after = save(_in_order(through, ["conv"], [F.desc("stretch")], _checkpoints, f"conv {kind}, stretch long, after array<long>"), "checkpoints")

    ready = _join(turns, after, ["conv", "stretch"]).select("conv", "stretch", "place", "turn", "role", "initial", "text", "fault", "after")
    out = f"conv {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    result = _in_order(ready, ["conv"], ["place"], _repair, out)
    if conversations is not None:
        ids = conversations.select(F.col(id_column).alias("conv")).distinct()
        nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
        result = _join(ids, result, ["conv"]).select("conv", *[F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in result.columns[1:]])
    return result.withColumnRenamed("conv", id_column)


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on keys that may be null."""
    right = right.toDF(*[f"_{c}" if c in keys else c for c in right.columns])
    same = [left[k].eqNullSafe(right[f"_{k}"]) for k in keys]
    return left.join(right, same, "left").drop(*[f"_{k}" for k in keys])
