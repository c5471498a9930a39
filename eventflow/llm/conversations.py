"""Repair the order of roles in conversations with the fewest edits.

A conversation should read: perhaps one system turn, then pairs of a user turn
and an assistant turn.  A generalised LR parser reads the turns one by one.  For
each it may keep the turn, give it another role, delete it, or insert an empty
turn, each at a cost.  Parses whose stacks have equal tops can only go on alike,
so of these only the cheapest is followed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eventflow.llm.common import SPACES, saved
from eventflow.operators.scan import prefix_scan

#: Rules over the first letters of roles: system, user, assistant.
GRAMMAR = [("talk", ""), ("talk", "p"), ("talk", "sp"), ("p", "ua"), ("p", "pua")]
ROLES = {"u": "user", "a": "assistant"}  #: roles that a turn may be given
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  #: costs; the last is added for an unfinished turn that stays
LETTERS = 500  #: turns read before the letters of their edits are set apart
ROWS = 10_000  #: rows handed on at a time

State = frozenset  # of (rule, how many of its symbols are read)
Stack = tuple  # of states


@cache
def _closed(items: State) -> State:
    expected = {GRAMMAR[rule][1][read : read + 1] for rule, read in items}
    wider = items | {(rule, 0) for rule, (head, _) in enumerate(GRAMMAR) if head in expected}
    return items if wider == items else _closed(wider)


@cache
def _after(state: State, symbol: str) -> State:
    return _closed(frozenset((rule, read + 1) for rule, read in state if GRAMMAR[rule][1][read : read + 1] == symbol != ""))


@cache
def shifted(stack: Stack, role: str) -> Stack | None:
    """``stack`` after reading ``role``, finished pairs reduced; None where the grammar does not allow it."""
    state = _after(stack[-1], role)
    if not state:
        return None
    stack = (*stack, state)
    for rule, read in state:
        head, body = GRAMMAR[rule]
        if head == "p" and read == len(body):
            below = stack[: -len(body)]
            return (*below, _after(below[-1], head))
    return stack


START: Stack = (_closed(frozenset((rule, 0) for rule, (head, _) in enumerate(GRAMMAR) if head == "talk")),)


@cache
def complete(stack: Stack) -> bool:
    return any(GRAMMAR[rule][0] == "talk" and read == len(GRAMMAR[rule][1]) for rule, read in stack[-1])


class Parses:
    """The cheapest parse for each top of a stack: cost, rank, letters of its edits, stack, and letters set apart.

    Of equal costs the parse whose letters come first in the alphabet counts.
    So that a long conversation does not copy long strings, letters are set apart
    now and then; ``rank`` is the place of those among all parses.  Inserts at
    their end stay, which makes two such strings equal or different before
    either ends, so that rank and letters compare like the whole strings.
    """

    def __init__(self) -> None:
        self.tops = {START[-1]: (0, 0, "", START, None)}
        self.turns = 0

    @staticmethod
    def _keep(tops: dict, cost: int, rank: int, letters: str, stack: Stack | None, apart) -> bool:
        if stack is None:
            return False
        held = tops.get(stack[-1])
        if held is not None and held[:3] <= (cost, rank, letters):
            return False
        tops[stack[-1]] = (cost, rank, letters, stack, apart)
        return True

    def _insert(self) -> None:
        waiting = list(self.tops.values())
        for cost, rank, letters, stack, apart in waiting:
            for role in ROLES:
                step = (cost + INSERT, rank, letters + "I", shifted(stack, role), apart)
                if self._keep(self.tops, *step):
                    waiting.append(step)

    def read(self, role: str, fault: str | None) -> None:
        """Go on with a turn by the first letter of its role and what is wrong with it."""
        self._insert()
        tops: dict = {}
        extra = TRUNCATED if fault == "truncated" else 0
        for cost, rank, letters, stack, apart in self.tops.values():
            self._keep(tops, cost + DELETE, rank, letters + "D", stack, apart)
            if fault not in ("blank", "duplicate"):
                self._keep(tops, cost + extra, rank, letters + "K", shifted(stack, role), apart)
                for other in ROLES:
                    self._keep(tops, cost + REROLE + extra, rank, letters + "R", shifted(stack, other), apart)
        self.tops = tops
        self.turns += 1
        if self.turns % LETTERS == 0:
            self._set_apart()

    def _set_apart(self) -> None:
        order = sorted({(rank, letters.rstrip("I")) for _, rank, letters, _, _ in self.tops.values()})
        for top, (cost, rank, letters, stack, apart) in self.tops.items():
            past = letters.rstrip("I")
            self.tops[top] = (cost, order.index((rank, past)), letters[len(past) :], stack, (apart, past))

    def edits(self) -> str:
        """The letters of the cheapest edits that end in a complete conversation."""
        self._insert()
        _, _, letters, _, apart = min((t for t in self.tops.values() if complete(t[3])), key=lambda t: t[:3])
        parts = [letters]
        while apart:
            apart, past = apart
            parts.append(past)
        return "".join(reversed(parts))


def steps(edits: str, roles: list[str]) -> Iterator[list[dict]]:
    """Per turn its edits, each with the role it gives; turns inserted at the end belong to the last turn."""
    stack, turn, done = START, 0, []
    for at, edit in enumerate(edits):
        given = None
        if edit in "RI":
            given = next(r for r in ROLES if shifted(stack, r))
        if edit != "D":
            stack = shifted(stack, given or roles[turn])
        done.append({"edit": edit, "new_role": ROLES.get(given)})
        if edit != "I":
            turn += 1
        if at + 1 == len(edits) or (edit != "I" and turn < len(roles)):
            yield done
            done = []


_STEPS = T.ArrayType(T.StructType([T.StructField("edit", T.StringType()), T.StructField("new_role", T.StringType())]))


def repaired(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text), in order.

    One row per edit: conv_id, turn, place and step (its order in the
    conversation), edit (K keep, R new role, D delete, I insert), role and text
    after it (null if deleted), fault and illegal (whether the role may not
    follow the one before it) of the turn as it was; inserts have no turn, fault
    or text.  All rows but the deleted ones are the repaired conversation.

    Turns go by number, those without one first, then by role and text.  Null
    roles and texts count as one space.  Blank turns and repetitions of an earlier
    role and text are deleted; a text that does not end in a full stop, question
    or exclamation mark is ``truncated``.  Roles are told by their first letters; a
    turn of any other or of no role cannot be kept.  Null conv_ids form one
    conversation.  Other columns are ignored; an empty table gives an empty one.

    Texts are compared and edited on all tasks, however long a conversation is;
    only places, first letters and faults of its turns pass through one task, in
    order.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    numbered = saved(
        prefix_scan(
            rows.withColumn("_order", F.coalesce("turn", F.lit(-(1 << 63)))),
            ["_order", "role", "text"],
            {"place": ("sum", F.lit(1).cast("long"))},
            keys=["conv_id"],
        ).drop("_order"),
        "numbered-turns",
    )
    first = numbered.groupBy(F.col("conv_id").alias("_conv"), "role", "text").agg(F.min("place").alias("_place"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_place"))
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = (
        F.when(end == "", "blank")
        .when(F.col("_place").isNull(), "duplicate")
        .when(~end.isin(".", "!", "?"), "truncated")
    )
    judged = saved(numbered.join(first.select("_conv", "_place"), same, "left").select(*numbered.columns, fault.alias("fault")), "judged-turns")

    short = judged.select("conv_id", "place", F.left("role", F.lit(1)).alias("role"), "fault")
    schema = T.StructType(
        [T.StructField("_conv", judged.schema["conv_id"].dataType), T.StructField("_place", T.LongType()),
         T.StructField("illegal", T.BooleanType()), T.StructField("steps", _STEPS)]
    )
    arrow = to_arrow_schema(schema)

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        made = []
        for conv, group in groupby(records, key=lambda row: row[0]):
            parses, roles = Parses(), []
            for _, _, role, fault in group:
                parses.read(role, fault)
                roles.append(role)
            for at, done in enumerate(steps(parses.edits(), roles)):
                illegal = at > 0 and roles[at - 1] + roles[at] not in ("su", "ua", "au")
                made.append((conv, at + 1, illegal, done))
                if len(made) == ROWS:
                    yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, m)) for m in made], arrow)
                    made = []
        yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, m)) for m in made], arrow)

    # Few bytes but much work: a fixed number of tasks keeps adaptive execution from merging them.
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edits = short.repartition(tasks, "conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(parsed, schema)
    joined = judged.join(edits, same).select(*judged.columns, "illegal", F.posexplode("steps").alias("step", "_done"))
    edit, own = F.col("_done.edit"), F.col("_done.edit") != "I"
    return joined.select(
        "conv_id", F.when(own, F.col("turn")).alias("turn"), "place", "step", edit.alias("edit"),
        F.when(edit != "D", F.coalesce("_done.new_role", "role")).alias("role"),
        F.when(edit == "I", "").when(edit != "D", F.col("text")).alias("text"),
        F.when(own, F.col("fault")).alias("fault"), F.when(own, F.col("illegal")).alias("illegal"),
    )


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repaired`: what was wrong, the cost and letters of its edits, and a digest.

    ``gaps`` counts the turn numbers missing between the first and the last.  The
    digest is the SHA-256 of the repaired ``role:text`` lines, fed line by line.
    """
    given = [F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")]
    price = F.element_at(F.create_map(*[F.lit(x) for x in ("K", 0, "R", REROLE, "D", DELETE, "I", INSERT)]), F.col("edit"))
    unfinished = F.when((F.col("fault") == "truncated") & (F.col("edit") != "D"), TRUNCATED).otherwise(0)
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = edits.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *given,
        F.count_if("illegal").alias("illegal"),
        F.sum(price + unfinished).cast("long").alias("cost"),
    )
    schema = T.StructType(
        [edits.schema["conv_id"], T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())]
    )
    arrow = to_arrow_schema(schema)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        made = []
        for conv, group in groupby(records, key=lambda row: row[0]):
            digest, letters, begun = hashlib.sha256(), [], False
            for _, edit, line in group:
                letters.append(edit)
                if line is not None:
                    digest.update(("\n" * begun + line).encode())
                    begun = True
            made.append((conv, "".join(letters), digest.hexdigest()))
            if len(made) == ROWS:
                yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, m)) for m in made], arrow)
                made = []
        yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, m)) for m in made], arrow)

    lines = edits.select("conv_id", "place", "step", "edit", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "edit", "line")
    told = ordered.mapInArrow(digests, schema)
    return told.join(counts, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"
    )
