"""Repair of conversations whose turns break the order of roles.

A conversation is well formed when it has no turns, or an optional system turn
followed by pairs of a user and an assistant turn. Broken ones are parsed with
a generalised LR parser: each turn may be kept, given another role or deleted,
and empty turns may be inserted, at a cost each. All ways to go on are followed
at once. They form a graph-structured stack: ways with the same stack top merge
into the one of least (cost, audit), where the audit names the edits by their
initials, and each node links to the one below it.

What the parser does next depends on its stack tops, their costs relative to
each other and the order of their audits only, of which few combinations occur.
Each is worked out once per task; a turn then takes a table lookup and eight
bytes until its conversation ends, so very long conversations are streamed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.texts import stored

#: Stack top after reading a role's initial on a stack top. A finished pair is
#: reduced to ``turns`` at once.
SHIFTS = {
    ("start", "s"): "system",
    ("start", "u"): "user",
    ("system", "u"): "user",
    ("turns", "u"): "user",
    ("user", "a"): "turns",
}
#: Tops of finished conversations.
COMPLETE = ("start", "turns")
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE_SPACE = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class Costs:
    """Price of each edit; ``unfinished`` comes on top for a truncated turn
    that stays. Inserting must cost something."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    unfinished: int = 5


#: One way to read the turns so far: its stack top, its cost above the cheapest
#: way, and its audit as a rank among the ways plus what follows that common part.
Way = tuple[str, int, int, str]
#: The node below a way's top: the way it grew from, the edits' initials and
#: the initials of the roles they give ("-" for a deleted turn).
Link = tuple[int, str, str]


def _settled(ways: dict[str, tuple], costs: Costs) -> tuple[tuple[Way, ...], int, tuple[Link, ...]]:
    """Try insertions, drop hopeless ways and put the rest in normal form."""
    changed = True
    while changed:
        changed = False
        for top, (cost, rank, audit, origin, edits, roles) in list(ways.items()):
            for role in ROLES:
                after = SHIFTS.get((top, role))
                grown = (cost + costs.insert, rank, audit + "I", origin, edits + "I", roles + role)
                if after and (after not in ways or grown[:3] < ways[after][:3]):
                    ways[after] = grown
                    changed = True
    least = min(way[0] for way in ways.values())
    # From any top, two insertions and a deletion lead to where another one is.
    hopeless = least + 2 * costs.insert + costs.delete
    kept = {top: way for top, way in sorted(ways.items()) if way[0] <= hopeless}
    ranks, last = {}, None
    for rank, audit in sorted({way[1:3] for way in kept.values()}):
        if last is None or last[0] != rank or not audit.startswith(last[1]):
            last = rank, audit, (last[2] + 1 if last else 0)
        ranks[rank, audit] = last[2], audit[len(last[1]) :]
    state = tuple((top, way[0] - least, *ranks[way[1:3]]) for top, way in kept.items())
    return state, least, tuple(way[3:] for way in kept.values())


@lru_cache(maxsize=100_000)
def begin(costs: Costs) -> tuple[tuple[Way, ...], int, tuple[Link, ...]]:
    """The ways before the first turn."""
    return _settled({"start": (0, 0, "", 0, "", "")}, costs)


@lru_cache(maxsize=100_000)
def advance(state: tuple[Way, ...], role: str, fault: str, costs: Costs) -> tuple[tuple[Way, ...], int, tuple[Link, ...]]:
    """The ways after one more turn, what the cheapest one costs more than
    before, and a link for each."""
    ways: dict[str, tuple] = {}

    def offer(top: str | None, *way) -> None:
        if top and (top not in ways or way[:3] < ways[top][:3]):
            ways[top] = way

    for origin, (top, cost, rank, audit) in enumerate(state):
        offer(top, cost + costs.delete, rank, audit + "D", origin, "D", "-")
        if fault in (BLANK, DUPLICATE):
            continue
        cost += costs.unfinished if fault == TRUNCATED else 0
        offer(SHIFTS.get((top, role)), cost, rank, audit + "K", origin, "K", role)
        for other in ROLES:
            offer(SHIFTS.get((top, other)), cost + costs.rerole, rank, audit + "R", origin, "R", other)
    return _settled(ways, costs)


class Parse:
    """The graph-structured stack of one conversation."""

    def __init__(self, costs: Costs):
        self.costs = costs
        self.state, self.cost, links = begin(costs)
        self.links = [links]

    def read(self, role: str, fault: str) -> None:
        self.state, more, links = advance(self.state, role, fault, self.costs)
        self.cost += more
        self.links.append(links)

    def result(self) -> tuple[int, str, str]:
        """Least cost, audit, and the role initials that the edits give."""
        way = min((w for w in self.state if w[0] in COMPLETE), key=lambda w: w[1:])
        at, edits, roles = self.state.index(way), [], []
        for links in reversed(self.links):
            at, edit, role = links[at]
            edits.append(edit)
            roles.append(role)
        return self.cost + way[1], "".join(reversed(edits)), "".join(reversed(roles))


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and fault, the first that applies: blank,
    duplicate (role and text came earlier in the conversation), truncated (does
    not end with a full stop, question mark or exclamation mark), or empty."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(~F.col("text").rlike(f"[^{WHITE_SPACE}]"), BLANK)
        .when(F.row_number().over(earlier) > 1, DUPLICATE)
        .when(~F.col("text").rlike(rf"[.!?][{WHITE_SPACE}]*\z"), TRUNCATED)
        .otherwise("")
    )
    return rows.withColumn("fault", fault)


def repair_plans(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """The cheapest repair of every conversation.

    ``turns`` has conv_id, turn, role and text; further columns are ignored.
    Turns are read by turn (nulls first), then role and text. Returns conv_id;
    gaps, turn numbers missing between the first and the last; the numbers of
    blank, duplicate and truncated turns; illegal, neighbours whose roles may
    not follow each other; cost; audit, the initials of Keep, Rerole, Delete and
    Insert in order; and roles, the initial of each edit's role, "-" if deleted.
    Of equally cheap repairs the one of least audit is taken. A null role or
    text counts as empty, and turns without conv_id form one conversation."""
    kind = turns.schema["conv_id"].dataType
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType([T.StructField("conv_id", kind), *[T.StructField(n, T.LongType()) for n in names]])
    schema = schema.add("audit", T.StringType()).add("roles", T.StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parse = None, None
        done: list[tuple] = []

        def finish() -> None:
            gaps = last - first + 1 - distinct if distinct else 0
            done.append((current, gaps, *(counts.get(f, 0) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, *parse.result()))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=schema.names)

        types = None
        for batch in batches:
            types = [batch.schema.field("conv_id").type, *[pa.int64()] * len(names), pa.string(), pa.string()]
            for conv, turn, role, fault in zip(*(column.to_pylist() for column in batch.columns)):
                if parse is None or conv != current:
                    if parse is not None:
                        finish()
                    current, parse, before = conv, Parse(costs), None
                    first = last = None
                    distinct = illegal = 0
                    counts: dict[str, int] = {}
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                if fault:
                    counts[fault] = counts.get(fault, 0) + 1
                illegal += before is not None and before + role not in LEGAL_PAIRS
                before = role
                parse.read(role, fault)
            if done:
                yield batch_of(done)
                done.clear()
        if parse is not None:
            finish()
            yield batch_of(done)

    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", F.col("fault") == DUPLICATE]
    ordered = with_faults(turns).sortWithinPartitions(*order)
    return ordered.select("conv_id", "turn", F.substring("role", 1, 1).alias("role"), "fault").mapInArrow(run, schema)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after their repair: conv_id, position (from 1), turn
    (null if inserted), role and text, in order within each partition.

    ``plans`` comes from ``repair_plans`` over the same turns. It travels in
    front of each conversation's turns, so that these are streamed too."""
    fields = turns.select("conv_id", "turn").schema.fields
    schema = T.StructType([fields[0], T.StructField("position", T.LongType()), fields[1]])
    schema = schema.add("role", T.StringType()).add("text", T.StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, roles, at, position = None, "", "", 0, 0
        out: list[tuple] = []

        def put(turn: int | None, role: str, text: str) -> None:
            nonlocal position
            position += 1
            out.append((conv, position, turn, role, text))

        def insert() -> None:
            nonlocal at
            while at < len(audit) and audit[at] == "I":
                put(None, ROLES[roles[at]], "")
                at += 1

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=schema.names)

        types = None
        for batch in batches:
            kinds = {name: batch.schema.field(name).type for name in ("conv_id", "turn")}
            types = [kinds["conv_id"], pa.int64(), kinds["turn"], pa.string(), pa.string()]
            for key, is_turn, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if not is_turn:
                    insert()  # at the end of the conversation before
                    conv, audit, roles, at, position = key, role, text, 0, 0
                    continue
                insert()
                if audit[at] != "D":
                    put(turn, role if audit[at] == "K" else ROLES[roles[at]], text)
                at += 1
            if out:
                yield batch_of(out)
                out.clear()
        insert()
        if out:
            yield batch_of(out)

    rows = turns.select("conv_id", F.lit(True).alias("is_turn"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    heads = plans.select("conv_id", F.lit(False), F.lit(None).cast(fields[1].dataType), "audit", "roles")
    both = heads.union(rows).toDF("conv_id", "is_turn", "turn", "role", "text").repartition("conv_id")
    return both.sortWithinPartitions("conv_id", "is_turn", F.col("turn").asc_nulls_first(), "role", "text").mapInArrow(run, schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and sha256 of each conversation's lines ``role:text``, joined by
    line breaks. ``turns`` lie in order, each conversation in one partition."""
    kind = turns.schema["conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, types = None, None, None
        for batch in batches:
            types, done = [batch.schema.field("conv_id").type, pa.string()], []
            for conv, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                line = f"{role}:{text}"
                if digest is not None and conv == current:
                    digest.update(f"\n{line}".encode())
                    continue
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv, hashlib.sha256(line.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], types[0]), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])

    return turns.select("conv_id", "role", "text").mapInArrow(run, T.StructType([kind]).add("sha256", T.StringType()))


def repair_report(turns: DataFrame, every: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per conversation of ``every`` (column conv_id): the columns of
    ``repair_plans`` and repaired_sha256, the digest of the repaired turns as in
    ``conversation_digests``. Conversations without turns have zeros, an empty
    audit and the digest of the empty text."""
    plans = stored(repair_plans(turns, costs), "plans")
    digests = conversation_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "repaired")
    known = every.select("conv_id").distinct().withColumnRenamed("conv_id", "known")
    joined = known.join(plans, F.col("known").eqNullSafe(F.col("conv_id")), "left")
    joined = joined.join(digests, F.col("known").eqNullSafe(F.col("repaired")), "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return joined.select(
        F.col("known").alias("conv_id"),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        F.coalesce("roles", F.lit("")).alias("roles"),
    )
