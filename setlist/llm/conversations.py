"""Repairing the turn structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system message followed by pairs of a user
and an assistant message. Every message is kept, gets another role, or is deleted; missing
messages are inserted without text. Blank and repeated messages must be deleted, and a text
that breaks off costs extra while it stays.

The work is a shortest path over four states (nothing yet, system, user, assistant said last):

1. Messages become symbols of role and fault, without their texts. In the order of the
   conversations they are cut into pieces of bounded size, and equal neighbours in a piece are
   collapsed into runs.
2. From the last piece to the first, the cost of everything that follows is carried through
   each run at once, by cached binary powers of the symbol's min-plus transition. The choices
   inside a piece are then unrolled for every state it may start in.
3. The texts are merged with the chosen edits in one sorted pass.

Only symbols are examined for a conversation that fills many pieces; its texts stream through
the last pass, since a checksum over them has to be taken in order.

Nulls: a message without text is blank, one without a role has an unknown role, turns without
a number come first. Messages of one turn are ordered by role and text checksum. Equal rows are
repeated messages. An empty table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setlist.llm.components import stored
from setlist.sources.tables import new_run_dir

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the next message that may be new or take another role.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = ("", "system", "user", "assistant")
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: What may stand before a message that is kept with its role.
MAY_PRECEDE = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
LEGAL_PAIRS = ("su", "ua", "au")

#: Costs of the edits; a text that breaks off and stays costs as much as an edit of its role.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
NEVER = 1 << 60
#: Cost of completing a conversation in which nothing follows, by state.
AT_END = (0, 2 * INSERT, INSERT, 0)

#: Messages of one conversation examined at a time.
PIECE_ROWS = 4096
OUTPUT_ROWS = 2000

MUST_GO = "d"

Vector = tuple[int, ...]
Matrix = tuple[Vector, ...]

#: What has been worked out before; costs differ by a few edits, so there are few entries.
POWERS: dict[tuple[str, int], Matrix] = {}
CHOICES: dict[tuple[str, Vector], tuple[tuple[tuple[str, int], ...], Vector]] = {}


# Transitions of one message. A symbol is the role's initial, "x" for other roles, in upper
# case when the text breaks off; "d" stands for any message that must be deleted.


def without_insert(symbol: str, state: int) -> dict[str, tuple[int, int]]:
    """The edits possible for a message in ``state``: their cost and the state they lead to."""
    edits = {"D": (DELETE, state)}
    if symbol != MUST_GO:
        extra = TRUNCATED if symbol.isupper() else 0
        role = INITIALS.get(symbol.lower())
        if role is not None and state in MAY_PRECEDE[role]:
            edits["K"] = extra, role
        edits["R"] = REROLE + extra, NEXT[state]
    return edits


def transition(symbol: str) -> Matrix:
    """Least cost from each state to each, over one message and up to two inserts before it."""
    rows = []
    for state in range(4):
        costs, paid = [NEVER] * 4, 0
        for _ in range(3):
            for cost, target in without_insert(symbol, state).values():
                costs[target] = min(costs[target], paid + cost)
            state, paid = NEXT[state], paid + INSERT
        rows.append(tuple(costs))
    return tuple(rows)


def power(symbol: str, bit: int) -> Matrix:
    """The transition over ``2 ** bit`` equal messages."""
    known = POWERS.get((symbol, bit))
    if known is None:
        if bit == 0:
            known = transition(symbol)
        else:
            half = power(symbol, bit - 1)
            known = tuple(
                tuple(min(row[k] + half[k][j] for k in range(4)) for j in range(4)) for row in half
            )
        POWERS[symbol, bit] = known
    return known


def before_run(symbol: str, length: int, after: Vector) -> Vector:
    """Cost of what follows, by state, before a run of equal messages."""
    bit = 0
    while length:
        if length & 1:
            after = tuple(min(c + a for c, a in zip(row, after)) for row in power(symbol, bit))
        length, bit = length >> 1, bit + 1
    return after


def choices(symbol: str, after: Vector) -> tuple[tuple[tuple[str, int], ...], Vector]:
    """For one message, by state: the cheapest edits and where they lead, the first in
    alphabetical order where several are; and the costs before it, less the smallest."""
    known = CHOICES.get((symbol, after))
    if known is not None:
        return known
    before = before_run(symbol, 1, after)
    chosen = []
    for state in range(4):
        letters = ""
        while True:
            edits = without_insert(symbol, state)
            fits = {e for e, (cost, to) in edits.items() if cost + after[to] == before[state]}
            if "D" not in fits and INSERT + before[NEXT[state]] == before[state]:
                letters, state = letters + "I", NEXT[state]
                continue
            edit = min(fits)
            chosen.append((letters + edit, edits[edit][1]))
            break
    CHOICES[symbol, after] = known = tuple(chosen), relative(before)
    return known


def relative(costs: Vector) -> Vector:
    least = min(costs)
    return tuple(c - least for c in costs)


def unroll(runs: list[tuple[str, int]], after: Vector) -> list[tuple[tuple[str, int], ...]]:
    """The choices for every message of a piece, in order."""
    steps = []
    for symbol, length in reversed(runs):
        costs = relative(after)
        for _ in range(length):
            step, costs = choices(symbol, costs)
            steps.append(step)
        after = before_run(symbol, length, after)
    steps.reverse()
    return steps


def edits_from(steps: list[tuple[tuple[str, int], ...]], state: int) -> str:
    letters = []
    for step in steps:
        edit, state = step[state]
        letters.append(edit)
    return "".join(letters)


# Pass 1: pieces of messages in order, without texts.

PIECE_FIELDS = (
    "turn long, role string, id binary, place long, symbols string, lengths array<int>, "
    "blank long, duplicate long, truncated long, illegal long, first string, last string, "
    "low long, high long, turns long"
)


def as_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size from rows."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == OUTPUT_ROWS:
            yield to_batch(held, schema)
            held = []
    if held:
        yield to_batch(held, schema)


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.record_batch(
        [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
    )


def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def cut_pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Collapses messages in order (conversation, turn, role, id, place, symbol, fault) into
    pieces: the place and keys of their first message, their runs and their counts."""
    head, size = None, 0
    for conversation, turn, role, key, place, symbol, fault in rows:
        initial = (role or "")[:1]
        if head is None or conversation != head[0] or size == PIECE_ROWS:
            if head is not None:
                yield (*head, "".join(symbols), lengths, *faults, illegal, first, last, low, high, turns)
            head, size = (conversation, turn, role, key, place), 0
            symbols, lengths, faults, illegal = [], [], [0, 0, 0], 0
            first, last, low, high, turns = initial, None, None, None, 0
        if symbols and symbols[-1] == symbol:
            lengths[-1] += 1
        else:
            symbols.append(symbol)
            lengths.append(1)
        if fault:
            faults[fault - 1] += 1
        if last is not None and last + initial not in LEGAL_PAIRS:
            illegal += 1
        if turn is not None and turn != high:
            low, high, turns = turn if low is None else low, turn, turns + 1
        last, size = initial, size + 1
    if head is not None:
        yield (*head, "".join(symbols), lengths, *faults, illegal, first, last, low, high, turns)


# Pass 2: the edits of each piece, for every state that it may start in.

COUNTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
EDIT_FIELDS = f"turn long, role string, id binary, place long, edits array<string>, {COUNTS}"


def plan_edits(pieces: Iterator[tuple]) -> Iterator[tuple]:
    """The edits of every piece; pieces come from the last to the first of a conversation. The
    first piece also carries the counts of the whole conversation."""
    held = None
    for piece in pieces:
        conversation, turn, role, key, place, symbols, lengths = piece[:7]
        *faults, illegal, first, last, low, high, turns = piece[7:]
        if held is not None and held[0] == conversation:
            yield (*held, [edits_from(steps, s) for s in range(4)], *[None] * 6)
            illegal += total[3] + (last + following not in LEGAL_PAIRS)
            faults = [a + b for a, b in zip(faults, total)]
            turns += known - (high is not None and high == lowest)
            low, high = lowest if low is None else low, high if highest is None else highest
        else:
            if held is not None:
                yield (*held, [edits_from(steps, START)], *finished)
            after = AT_END
        runs = list(zip(symbols, lengths, strict=True))
        held, steps = (conversation, turn, role, key, place), unroll(runs, after)
        for symbol, length in reversed(runs):
            after = before_run(symbol, length, after)
        total, following, known, lowest, highest = [*faults, illegal], first, turns, low, high
        gaps = 0 if low is None else high - low + 1 - turns
        finished = (gaps, *total, after[START])
    if held is not None:
        yield (*held, [edits_from(steps, START)], *finished)


# Pass 3: texts and edits merged.


class Replay:
    """One conversation in the making: applies the planned edits to its messages in order."""

    def __init__(self) -> None:
        self.state, self.plans, self.edits, self.at = START, deque(), "", 0
        self.audit: list[str] = []

    def apply(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """The messages (edit, role, text) that come of the next one."""
        if self.at == len(self.edits):
            plan = self.plans.popleft()
            self.edits, self.at = plan[self.state if len(plan) > 1 else 0], 0
            self.audit.append(self.edits)
        while True:
            edit = self.edits[self.at]
            self.at += 1
            if edit == "D":
                return
            self.state = INITIALS[role[0]] if edit == "K" else NEXT[self.state]
            if edit != "I":
                yield edit, role if edit == "K" else ROLES[self.state], text
                return
            yield edit, ROLES[self.state], ""

    def finish(self) -> Iterator[tuple[str, str, str]]:
        """The messages missing at the end."""
        while AT_END[self.state]:
            self.state = NEXT[self.state]
            self.audit.append("I")
            yield "I", ROLES[self.state], ""


def replayed(rows: Iterator[tuple]) -> Iterator[tuple[object, Replay, tuple | None, Iterator]]:
    """For every message and every end of a conversation: the conversation, its state, its
    counts once it has ended, and the repaired messages that result."""
    replay = None
    for conversation, role, text, edits, *found in rows:
        if replay is None or conversation != current:
            if replay is not None:
                yield current, replay, counts, replay.finish()
            current, replay = conversation, Replay()
        if edits is None:
            yield current, replay, None, replay.apply(role, text)
        else:
            replay.plans.append(edits)
            counts = counts if found[0] is None else tuple(found)
    if replay is not None:
        yield current, replay, counts, replay.finish()


def report_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    digest, empty = hashlib.sha256(), True
    for conversation, replay, counts, messages in replayed(rows):
        for _, role, text in messages:
            digest.update(("" if empty else "\n").encode() + f"{role}:{text}".encode())
            empty = False
        if counts is not None:
            yield (conversation, *counts, "".join(replay.audit), digest.hexdigest())
            digest, empty = hashlib.sha256(), True


def message_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    place = 0
    for conversation, _, counts, messages in replayed(rows):
        for edit, role, text in messages:
            yield conversation, place, role, text, edit
            place += 1
        if counts is not None:
            place = 0


def _streamed(df: DataFrame, work, fields: str) -> DataFrame:
    """``work`` applied to the rows of each partition in order; the result has the
    conversation's column and ``fields``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    result = StructType([df.schema["conv_id"], *StructType.fromDDL(fields).fields])
    schema = to_arrow_schema(result)
    return df.mapInArrow(lambda batches: as_batches(work(records(batches)), schema), result)


def _merged(conversations: DataFrame, folder: str | None) -> DataFrame:
    """Messages with their texts, each piece's edits before its first message, in order."""
    folder = folder or new_run_dir(conversations.sparkSession, "conversations")
    text = F.coalesce(F.col("text"), F.lit(""))
    messages = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), "role",
        F.unhex(F.sha2(text, 256)).alias("id"), text.alias("text"),
    )
    end = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    same = Window.partitionBy("conv_id", "role", "id").orderBy("turn")
    fault = (
        F.when(F.col("end") == "", 1).when(F.col("copy") > 1, 2)
        .when(~F.col("end").isin(".", "!", "?"), 3).otherwise(0)
    )
    initial = F.substring(F.coalesce(F.col("role"), F.lit("")), 1, 1)
    known = F.when(initial.isin(*INITIALS), initial).otherwise("x")
    symbol = (
        F.when(F.col("fault").isin(1, 2), MUST_GO).when(F.col("fault") == 3, F.upper(known))
        .otherwise(known)
    )
    order = ["conv_id", "turn", "role", "id"]
    symbols = (
        messages.select(*order, end.alias("end"))
        .withColumn("copy", F.row_number().over(same))
        .select(*order, "copy", fault.alias("fault"))
        .repartitionByRange(*order).sortWithinPartitions(*order, "copy")
        .select(*order, F.monotonically_increasing_id().alias("place"), symbol.alias("symbol"), "fault")
    )
    pieces = stored(_streamed(symbols, cut_pieces, PIECE_FIELDS), folder, "pieces")
    backwards = pieces.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("place"))
    edits = _streamed(backwards, plan_edits, EDIT_FIELDS)
    both = messages.unionByName(edits, allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "id", F.col("edits").isNull(), "place"
    ).select("conv_id", "role", "text", "edits", *[c.split()[0] for c in COUNTS.split(", ")])


def repair_conversations(conversations: DataFrame, folder: str | None = None) -> DataFrame:
    """The repaired messages of a table with ``conv_id``, ``turn``, ``role`` and ``text``:
    ``conv_id``, ``place`` (from 0), ``role``, ``text`` and the ``edit`` that made them (Keep,
    Rerole or Insert)."""
    fields = "place long, role string, text string, edit string"
    return _streamed(_merged(conversations, folder), message_rows, fields)


def repair_report(conversations: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per conversation: its missing turn numbers (``gaps``), its messages by first
    fault, its neighbouring roles out of order (``illegal``), the ``cost`` and the initials of
    the cheapest edits (``audit``), and the checksum of the repaired ``role:text`` lines."""
    fields = f"{COUNTS}, audit string, repaired_sha256 string"
    return _streamed(_merged(conversations, folder), report_rows, fields)
