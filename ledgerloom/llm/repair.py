"""Repair of conversations: the cheapest edits after which user and assistant take turns.

A repaired conversation is empty, or has an optional system message and then pairs
of a user's and an assistant's message.  Messages may be kept, given another role or
deleted, and empty ones inserted.  Blank and repeated messages have to go; a message
that breaks off costs more to keep than to delete.

Each message becomes a symbol for its role and fault.  Sequences of symbols are
compressed by Re-Pair: the most frequent pair becomes a rule, again and again, over
many conversations together.  Every rule gets one matrix with the cheapest way, and
the letters of its edits, from each state of the turn order to each other.  A rule's
matrix is the min-plus product of its two parts' matrices, so what conversations
share is worked out once.  Long conversations are cut into segments, whose matrices
are joined in order.

Defined results: null roles and texts count as one space.  Messages follow each other
by turn (nulls first), then by role, the text's opening and its digest.  Messages
without a conv_id take no part.  Without messages there are no rows.  Equally cheap
edits are settled by their letters (Delete, Insert, Keep, Rerole), least first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.llm.tables import stored
from ledgerloom.llm.texts import ROWS_PER_BATCH, bound_batches

#: Turn order: 0 nothing yet, 1 after the system message, 2 after a user's, 3 after an assistant's.
STATES = range(4)
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ENDS = (0, 3)
LEGAL = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
#: Symbols: twice the number of the role's initial, and one more if the text breaks off; the last one must go.
INITIALS = " sua"
MUST_GO = 2 * len(INITIALS)
BLANKS = " \t\n\x0b\x0c\r"
#: Symbols that are compressed together.
TOGETHER = 50_000

# A rope is a string or a pair of ropes.  A way is its cost and the rope of its edits, or None if there is none.
Rope = object
Way = tuple[int, Rope] | None
Matrix = list[list[Way]]


def spelled(rope: Rope) -> str:
    found, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            found.append(part)
        else:
            left += [part[1], part[0]]
    return "".join(found)


def cheaper(a: Way, b: Way) -> Way:
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return min(a, b, key=lambda way: way[0])
    return min(a, b, key=lambda way: spelled(way[1]))


def product(a: Matrix, b: Matrix) -> Matrix:
    """Cheapest ways through ``a`` and then ``b``."""
    made: Matrix = [[None] * len(STATES) for _ in STATES]
    for i in STATES:
        for middle in STATES:
            if (first := a[i][middle]) is None:
                continue
            for j in STATES:
                if (then := b[middle][j]) is not None:
                    made[i][j] = cheaper(made[i][j], (first[0] + then[0], (first[1], then[1])))
    return made


def _inserts() -> Matrix:
    """Ways from state to state by inserted messages alone."""
    made: Matrix = [[None] * len(STATES) for _ in STATES]
    for start in STATES:
        at, n = start, 0
        while made[start][at] is None:
            made[start][at] = (INSERT * n, "I" * n)
            at, n = NEXT[at, "a" if at == 2 else "u"], n + 1
    return made


INSERTS = _inserts()


def _symbol(symbol: int) -> Matrix:
    """Ways past one message, with inserted ones before it."""
    edits: Matrix = [[(DELETE, "D") if i == j else None for j in STATES] for i in STATES]
    if symbol != MUST_GO:
        role, extra = INITIALS[symbol // 2], BROKEN_OFF * (symbol % 2)
        for (i, initial), j in NEXT.items():
            if initial == role:
                edits[i][j] = cheaper(edits[i][j], (extra, "K"))
            elif initial in ROLES:
                edits[i][j] = cheaper(edits[i][j], (REROLE + extra, "R"))
    return product(INSERTS, edits)


SYMBOLS = [_symbol(s) for s in range(MUST_GO + 1)]


def compress(sequences: list[list[int]], least: int = 4, most_rules: int = 256) -> tuple[list[tuple[int, int]], list[tuple]]:
    """Re-Pair: the rules, numbered on from the symbols, and the sequences written with them.

    Pairs become rules while they occur ``least`` times.
    """
    text = np.concatenate([np.array([*s, -1]) for s in sequences])
    rules: list[tuple[int, int]] = []
    while len(rules) < most_rules:
        size = len(SYMBOLS) + len(rules)
        first, second = text[:-1], text[1:]
        whole = (first >= 0) & (second >= 0)
        counts = np.bincount((first * size + second)[whole], minlength=1)
        pair = int(counts.argmax())
        if counts[pair] < least:
            break
        a, b = divmod(pair, size)
        hits = np.flatnonzero(whole & (first == a) & (second == b))
        if a == b:  # of a run of one symbol, every other place starts a pair
            starts = np.flatnonzero(np.diff(hits, prepend=-2) > 1)
            run = np.repeat(hits[starts], np.diff([*starts, len(hits)]))
            hits = hits[(hits - run) % 2 == 0]
        text[hits] = size
        text = np.delete(text, hits + 1)
        rules.append((a, b))
    ends = np.flatnonzero(text < 0)
    return rules, [tuple(part[part >= 0].tolist()) for part in np.split(text, ends[:-1] + 1)]


def solve(sequences: list[list[int]]) -> list[Matrix]:
    """The matrix of every sequence; rules and equal sequences are worked out once."""
    rules, written = compress(sequences)
    matrices = list(SYMBOLS)
    for a, b in rules:
        matrices.append(product(matrices[a], matrices[b]))
    known = {s: reduce(product, [matrices[x] for x in s]) for s in set(written)}
    return [known[s] for s in written]


def _illegal(initials: list[str]) -> int:
    return sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))


Rows = Iterator[dict]


def _map_rows(df: DataFrame, run: Callable[[Rows], Iterator[list[dict]]], made: str) -> DataFrame:
    """Run a function over each partition's rows in order; it passes on lists of rows."""
    schema = to_arrow_schema(StructType.fromDDL(made))

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in run(row for batch in found for row in batch.to_pylist()):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return df.mapInArrow(batches, made)


ORDER = ("known", "at", "role", "opening", "digest", "copy")
START = "struct<known:boolean,at:bigint,role:string,opening:string,digest:binary,copy:bigint>"
SEGMENTS = (
    f"conv_id long, start {START}, turns array<long>, roles array<string>, digests array<binary>, illegal long, "
    "first string, last string, costs array<long>, edits array<string>"
)


def _segments(messages: Rows, most: int) -> Iterator[list[dict]]:
    """Cut ordered messages into segments of up to ``most``, each with its matrix, one row after the other."""
    held: list[list[dict]] = []

    def finished() -> list[dict]:
        made = []
        for rows, matrix in zip(held, solve([[r["symbol"] for r in rows] for rows in held]), strict=True):
            ways = [way for row in matrix for way in row]
            initials = [r["role"][:1] for r in rows]
            made.append(
                {
                    "conv_id": rows[0]["conv_id"],
                    "start": {name: rows[0][name] for name in ORDER},
                    "turns": [r["at"] if r["known"] else None for r in rows],
                    "roles": [r["role"] for r in rows],
                    "digests": [r["digest"] for r in rows],
                    "illegal": _illegal(initials),
                    "first": initials[0],
                    "last": initials[-1],
                    "costs": [way and way[0] for way in ways],
                    "edits": [way and spelled(way[1]) for way in ways],
                }
            )
        return made

    n = 0
    for row in messages:
        if not held or held[-1][0]["conv_id"] != row["conv_id"] or len(held[-1]) == most:
            if n >= TOGETHER:
                yield finished()
                held, n = [], 0
            held.append([])
        held[-1].append(row)
        n += 1
    if held:
        yield finished()


@dataclass(eq=False)
class Step:
    """The edits of one segment on a way through a conversation."""

    before: Step | None
    state: int
    edits: str


def _first_by_letters(a: Step, b: Step, tails: tuple[str, str] = ("", "")) -> bool:
    """Do the edits up to ``a`` come before those up to ``b``?  Looks no further back than where they part."""
    found: tuple[list[str], list[str]] = ([tails[0]], [tails[1]])
    while a is not b:
        found[0].append(a.edits)
        found[1].append(b.edits)
        a, b = a.before, b.before
    return "".join(reversed(found[0])) < "".join(reversed(found[1]))


@dataclass
class Conversation:
    """The cheapest way to each state after the segments seen so far."""

    conv_id: int
    ways: dict[int, tuple[int, Step | None]] = field(default_factory=lambda: {0: (0, None)})
    starts: list[dict] = field(default_factory=list)
    illegal: int = 0
    last: str | None = None

    def add(self, segment: dict) -> None:
        self.illegal += segment["illegal"] + (self.last is not None and self.last + segment["first"] not in LEGAL)
        self.last = segment["last"]
        self.starts.append(segment["start"])
        ways: dict[int, tuple[int, Step]] = {}
        for i, (cost, step) in self.ways.items():
            for j in STATES:
                if (more := segment["costs"][i * len(STATES) + j]) is None:
                    continue
                way = (cost + more, Step(step, i, segment["edits"][i * len(STATES) + j]))
                old = ways.get(j)
                if old is None or way[0] < old[0] or (way[0] == old[0] and _first_by_letters(way[1], old[1])):
                    ways[j] = way
        self.ways = ways

    def rows(self) -> Rows:
        """Edits by segment; the last one also carries what was found for the whole conversation."""
        best = None
        for state, (cost, step) in self.ways.items():
            for tail in (INSERTS[state][end] for end in ENDS):
                if tail is None:
                    continue
                way = (cost + tail[0], step, tail[1])
                if best is None or way[0] < best[0] or (
                    way[0] == best[0] and _first_by_letters(way[1], best[1], (way[2], best[2]))
                ):
                    best = way
        cost, step, tail = best
        steps = []
        while step is not None:
            steps.append(step)
            step = step.before
        steps.reverse()
        steps[-1] = Step(steps[-1].before, steps[-1].state, steps[-1].edits + tail)
        for n, (start, step) in enumerate(zip(self.starts, steps, strict=True), 1):
            whole = {"illegal": None, "cost": None, "audit": None}
            if n == len(steps):
                whole = {"illegal": self.illegal, "cost": cost, "audit": "".join(s.edits for s in steps)}
            yield {"conv_id": self.conv_id, "start": start, "state": step.state, "edits": step.edits} | whole


JOINED = f"conv_id long, start {START}, state int, edits string, illegal long, cost long, audit string"


def _join_segments(segments: Rows) -> Iterator[list[dict]]:
    """Join the segments of each conversation, which arrive in order."""
    now, made = None, []
    for segment in segments:
        if now is None or now.conv_id != segment["conv_id"]:
            made += now.rows() if now else []
            now = Conversation(segment["conv_id"])
            if len(made) >= ROWS_PER_BATCH:
                yield made
                made = []
        now.add(segment)
    yield made + list(now.rows() if now else [])


REPAIRED = f"conv_id long, start {START}, place int, edit string, role string, turn long, old_role string, digest binary"


def _apply(segment: dict) -> Rows:
    """The messages that a segment's edits leave."""
    state, rows = segment["state"], zip(segment["turns"], segment["roles"], segment["digests"], strict=True)
    for place, edit in enumerate(segment["edits"]):
        turn, role, digest = (None, None, None) if edit == "I" else next(rows)
        if edit == "D":
            continue
        initial = role[0] if edit == "K" else "a" if state == 2 else "u"
        state = NEXT[state, initial]
        yield {
            "conv_id": segment["conv_id"],
            "start": segment["start"],
            "place": place,
            "edit": edit,
            "role": role if edit == "K" else ROLES[initial],
            "turn": turn,
            "old_role": role,
            "digest": digest,
        }


def _apply_all(segments: Rows) -> Iterator[list[dict]]:
    messages = chain.from_iterable(map(_apply, segments))
    while rows := list(islice(messages, ROWS_PER_BATCH)):
        yield rows


def _different_messages(conversations: DataFrame) -> DataFrame:
    """One row for each different message of a turn, with its number of copies."""
    text = F.coalesce("text", F.lit(" "))
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").isNotNull().alias("known"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("at"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("text"),
    )
    same = rows.groupBy("conv_id", "known", "at", "role", "digest")
    return same.agg(F.count("*").alias("copies"), F.any_value("text").alias("text"))


def _faults(messages: DataFrame) -> DataFrame:
    """Every message with its first fault and its symbol."""
    ended = F.rtrim("text", F.lit(BLANKS))
    named = messages.select(
        "conv_id", "known", "at", "role", "digest", "copies",
        F.substring("text", 1, 32).alias("opening"),
        (ended == "").alias("blank"),
        (~F.right(ended, F.lit(1)).isin(".", "!", "?")).alias("broken_off"),
    )
    seen = messages.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("known", "at")).alias("first"))
    copies = named.join(seen, ["conv_id", "role", "digest"]).withColumn(
        "copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))
    )
    again = (F.col("copy") > 0) | (F.struct("known", "at") > F.col("first"))
    fault = F.when(F.col("blank"), "blank").when(again, "duplicate").when(F.col("broken_off"), "truncated")
    initial: Column = F.lit(0)
    for number, letter in enumerate(INITIALS[1:], 1):
        initial = F.when(F.left("role", F.lit(1)) == letter, number).otherwise(initial)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).otherwise(
        2 * initial + F.coalesce(F.col("fault") == "truncated", F.lit(False)).cast("int")
    )
    return copies.withColumn("fault", fault).select("conv_id", *ORDER, "fault", symbol.alias("symbol"))


def repair(conversations: DataFrame, segment: int = 4096) -> tuple[DataFrame, DataFrame]:
    """Find and apply the cheapest edits to the columns conv_id, turn, role and text.

    Returns a report and the repaired messages.  The report has a row per conv_id: gaps
    (turns missing between the first and the last), blank, duplicate and truncated
    messages, illegal neighbours, the cost and the letters of the edits.  A message has
    conv_id, place (sorts a conversation), edit, turn (null if inserted), role and text.
    Conversations of more than ``segment`` messages are worked out in parts.
    """
    bound_batches(conversations.sparkSession)
    messages = stored(_different_messages(conversations), "messages")
    marked = stored(_faults(messages), "faults")
    # Ranges cut long conversations too, so that none has to fit one task.
    order = ["conv_id", *ORDER]
    ordered = marked.repartitionByRange(*order).sortWithinPartitions(*order)
    segments = stored(_map_rows(ordered, partial(_segments, most=segment), SEGMENTS), "segments")
    light = segments.drop("turns", "roles", "digests").repartition("conv_id").sortWithinPartitions("conv_id", "start")
    joined = stored(_map_rows(light, _join_segments, JOINED), "edits")

    turn = F.when(F.col("known"), F.col("at"))
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
    )
    report = counts.join(joined.where("audit is not null").select("conv_id", "illegal", "cost", "audit"), "conv_id")

    edited = joined.select("conv_id", "start", "state", "edits").join(
        segments.select("conv_id", "start", "turns", "roles", "digests"), ["conv_id", "start"]
    )
    made = _map_rows(edited, _apply_all, REPAIRED).withColumn("place", F.struct("start", "place"))
    inserted = made.where("digest is null").withColumn("text", F.lit(""))
    texts = messages.select("conv_id", turn.alias("turn"), F.col("role").alias("old_role"), "digest", "text").alias("t")
    same = [F.col(f"m.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ("conv_id", "turn", "old_role", "digest")]
    left = made.where("digest is not null").alias("m").join(texts, same).select("m.*", "t.text")
    columns = ("conv_id", "place", "edit", "turn", "role", "text")
    return report, left.select(*columns).unionByName(inserted.select(*columns))
