"""Repair the order of roles in conversations at the least cost.

A well-formed conversation is empty, or an optional system message followed by
pairs of a user's and an assistant's.  Every row may be kept, deleted or given
another role, and empty messages may be inserted.  These choices are the edges of a
directed acyclic graph, whose nodes are the places between rows and what the role
before them was.

An edge weighs one big integer.  Its high digits are the cost; below them every row
has three bytes of its own, which spell the edits made there, padded with zeros at
their end.  So the integer minimum over all paths is the cheapest repair and, of equally
cheap ones, the one whose edits come first in ASCII order.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache, reduce
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
# Costs of the edits, by their initials.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
# What was written last: nothing, a system message, a user's or an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
# The role a new or changed message gets after each of these.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
# Bytes for the edits of one row: two insertions at most are of use before it.
FIELD = 3
# Rows whose weights are added up before blocks are joined.
BLOCK = 512
# Stands for the place after the last row.
END = ("", "")


def _kept(state: int, initial: str) -> int | None:
    """What was written last after keeping a message with this role; None where it is out of place."""
    if initial == "s" and state == NOTHING:
        return SYSTEM
    return NEXT[state] if initial == NAMES[NEXT[state]][0] else None


@cache
def _edges(initial: str, fault: str) -> dict[tuple[int, int], tuple[int, int]]:
    """(cost, edits) of the best way over a row from one state to another."""
    found = defaultdict(list)
    for start in STATES:
        state = start
        for inserted in range(FIELD):
            if (initial, fault) == END:
                ways = [("", 0, state)]
            else:
                ways = [("D", DELETE, state)]
                if fault not in ("blank", "duplicate"):
                    extra = TRUNCATED if fault == "truncated" else 0
                    ways += [("K", KEEP + extra, _kept(state, initial)), ("R", REROLE + extra, NEXT[state])]
            for edit, cost, end in ways:
                if end is not None:
                    field = ("I" * inserted + edit).encode().ljust(FIELD, b"\0")
                    found[start, end].append((INSERT * inserted + cost, int.from_bytes(field)))
            state = NEXT[state]
    return {way: min(choices) for way, choices in found.items()}


def _shortest(a: dict, b: dict) -> dict:
    """Least weights from state to state over two stretches, one after the other."""
    paths = defaultdict(list)
    for (start, middle), first in a.items():
        for end in STATES:
            if (middle, end) in b:
                paths[start, end].append(first + b[middle, end])
    return {way: min(weights) for way, weights in paths.items()}


def _block(rows: list[tuple[str, str]], starts: tuple[int, ...]) -> tuple[dict, int]:
    """Least weights from each of ``starts`` over some rows, and the number of
    bits below the cost."""
    bits = 8 * FIELD * len(rows)
    steps = ({way: (cost << bits) + (edits << bits - 8 * FIELD * i) for way, (cost, edits) in _edges(*row).items()}
             for i, row in enumerate(rows, 1))
    return reduce(_shortest, steps, {(start, start): 0 for start in starts}), bits


def _joined(first: tuple[dict, int], second: tuple[dict, int]) -> tuple[dict, int]:
    """One block out of two neighbours."""
    (a, high), (b, low) = first, second
    a = {way: w << low for way, w in a.items()}
    b = {way: (w >> low << low + high) + (w & (1 << low) - 1) for way, w in b.items()}
    return _shortest(a, b), high + low


def cheapest_edits(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of rows (initial of the role, fault)."""
    rows = [*rows, END]
    blocks = [_block(rows[i:i + BLOCK], STATES if i else (NOTHING,)) for i in range(0, len(rows), BLOCK)]
    while len(blocks) > 1:
        pairs = [_joined(*pair) for pair in zip(blocks[::2], blocks[1::2])]
        blocks = pairs + blocks[2 * len(pairs):]
    weights, bits = blocks[0]
    best = min(weights[NOTHING, end] for end in (NOTHING, ASSISTANT) if (NOTHING, end) in weights)
    edits = (best & (1 << bits) - 1).to_bytes(bits // 8)
    return best >> bits, edits.replace(b"\0", b"").decode()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of about a megabyte of text or 10,000 rows."""
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(part) == 10_000 or size > 1 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part, size = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _messages(conversations: DataFrame) -> DataFrame:
    """Nulls of role and text as one space, and a hash of the text for the order."""
    text = F.coalesce("text", F.lit(" "))
    return conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                                F.xxhash64(text).alias("text_hash"))


def _judged(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row for each conversation; ``rows`` are (conv_id, turn, initial, fault) in order."""
    known: dict[tuple, tuple] = {}
    for conv_id, messages in groupby(rows, itemgetter(0)):
        marks, illegal, turns, least, last, before = [], 0, 0, None, None, None
        for _, turn, initial, fault in messages:
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            # Equal marks are one object, so that a long conversation holds one reference a row.
            marks.append(known.setdefault((initial or " ", fault), (initial or " ", fault)))
            if turn is not None and turn != last:
                turns, last = turns + 1, turn
                least = turn if least is None else least
        faults = Counter(fault for _, fault in marks)
        yield (conv_id, last - least + 1 - turns if turns else 0, *(faults[f] for f in ("blank", "duplicate", "truncated")),
               illegal, *cheapest_edits(marks))


def find_repairs(conversations: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` for
    every conversation in ``conversations`` (``conv_id, turn, role, text``).

    Rows are taken by turn, nulls first, and by role and a hash of the text where turns
    are equal.  A row's first fault counts: ``blank`` (nothing but white space),
    ``duplicate`` (role and text of an earlier row) or ``truncated`` (no full stop,
    question or exclamation mark at its end).  ``gaps`` counts turns missing between the
    first and the last one, ``illegal`` the neighbours whose roles may not follow each
    other.  ``audit`` has the initials of the edits: Keep, Rerole, Delete, Insert.  Null
    roles and texts are one space; rows with a null ``conv_id`` are one conversation.

    Texts aren't moved.  A conversation passes through one task, which holds a
    reference for each of its rows.
    """
    last = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    marks = _messages(conversations).select("conv_id", "turn", "role", "text_hash", last.alias("last"))
    same = Window.partitionBy("conv_id", "role", "text_hash").orderBy("turn")
    fault = (F.when(F.col("last") == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated").otherwise(""))
    ordered = (marks.withColumn("copy", F.row_number().over(same)).repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text_hash", "copy")
               .select("conv_id", F.col("turn").cast("long"), F.substring("role", 1, 1).alias("initial"), fault.alias("fault")))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([first.schema.field("conv_id"), *((c, pa.int64()) for c in counts), ("audit", pa.string())])
            yield from _batches(_judged(_rows(chain([first], batches))), schema)

    conv_id = conversations.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(judge, f"conv_id {conv_id}, {', '.join(f'{c} long' for c in counts)}, audit string")


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Messages of the repaired conversations; ``rows`` are (conv_id, role, text), and the
    first of each conversation has the edits as its text."""
    for conv_id, messages in groupby(rows, itemgetter(0)):
        messages = map(itemgetter(1, 2), messages)
        state, position = NOTHING, 0
        for edit in next(messages)[1]:
            role, text = ("", "") if edit == "I" else next(messages)
            if edit == "D":
                continue
            state = _kept(state, role[:1]) if edit == "K" else NEXT[state]
            position += 1
            yield conv_id, position, role if edit == "K" else NAMES[state], text, edit


def apply_repairs(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id, position, role, text, edit``: the messages of the repaired
    conversations, by what ``find_repairs`` returned for them.

    Inserted messages have an empty text.  A conversation's messages follow each other
    in one partition, in order; they stream through it and are never held together.
    """
    # The edits of a conversation travel ahead of its rows.
    edits = repairs.select("conv_id", F.lit(False).alias("is_row"), F.lit(None).cast("long").alias("turn"),
                           F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).cast("long").alias("text_hash"))
    rows = _messages(conversations).withColumn("is_row", F.lit(True)).unionByName(edits)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([first.schema.field("conv_id"), ("position", pa.int64()),
                                *((c, pa.string()) for c in ("role", "text", "edit"))])
            yield from _batches(_repaired(_rows(chain([first], batches))), schema)

    conv_id = conversations.schema["conv_id"].dataType.simpleString()
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_row", "turn", "role", "text_hash")
            .select("conv_id", "role", "text")
            .mapInArrow(repair, f"conv_id {conv_id}, position long, role string, text string, edit string"))
