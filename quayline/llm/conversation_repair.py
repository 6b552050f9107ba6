"""Repair of conversations by the cheapest edits that make their structure regular.

A regular conversation is empty, or turns of user and assistant in pairs after at most one
system turn. Blank and repeated turns have to go; broken-off ones are better dropped.

The cheapest edits come from dynamic programming from the last turn back to the first.
Costs are stored only at checkpoints, one for each block of turns; blocks are about as long
as the square root of the longest conversation. Walking forward, each block's costs are
computed again from the checkpoint behind it, and the edits read off. A worker thus holds
one block at a time, however long the conversation is.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.llm.storage import stored

# Costs of the edits; keeping a turn is free.
REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
NEVER = 1_000_000

# How far a regular conversation has come: at the start, after the system turn, after a
# user turn, after an assistant turn. The role that takes it further, and where to.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
REGULAR_ENDS = (0, NEVER, NEVER, 0)

# Turns between checkpoints, at least.
LEAST_BLOCK_BITS = 10

# A turn's code tells its role's initial and its fault.
# o is any initial but s, u and a.
SOUND, TRUNCATED, BLANK, DUPLICATE = "suao", "SUAO", "1234", "5678"
INITIALS = str.maketrans(TRUNCATED + BLANK + DUPLICATE, 3 * SOUND)
LEGAL_PAIRS = ("su", "ua", "au")

# Edits as letters: K keep, D delete, u and a change the role, U and A insert an empty turn.
AUDIT = str.maketrans("uaUA", "RRII")

WHITE_SPACE = " \t\n\v\f\r"
SORTED_CHARACTERS = 64  # turns equal in number, role and this much text are ordered by a hash


def _with_inserts(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end from each state, if turns may be inserted first."""
    costs = list(costs)
    for _ in range(3):
        for state, (_, following) in NEXT.items():
            costs[state] = min(costs[state], INSERT + costs[following])
    return tuple(costs)


def _edits(code: str, state: int, after: tuple[int, ...]) -> list[tuple[str, int, int]]:
    """What can be done with a turn: letter, cost from here to the end, and next state."""
    found = [("D", DELETE + after[state], state)]
    if code in BLANK + DUPLICATE:
        return found
    extra = BROKEN_OFF if code in TRUNCATED else 0
    role, following = NEXT[state]
    if code.lower() == role:
        found.append(("K", extra + after[following], following))
    if code.lower() == "s" and state == START:
        found.append(("K", extra + after[SYSTEM], SYSTEM))
    found.append((role, REROLE + extra + after[following], following))
    return found


@cache
def _before(code: str, after: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """Costs before a turn, given those after it, as their minimum and the rest above it.

    The rest takes few different values, so the cache stays small.
    """
    costs = _with_inserts(tuple(min(cost for _, cost, _ in _edits(code, state, after)) for state in range(4)))
    return min(costs), tuple(cost - min(costs) for cost in costs)


@cache
def _step(code: str, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The ASCII-least cheapest edits up to and with one turn, and the state behind them."""
    least, rest = _before(code, after)
    cost, letters = least + rest[state], ""
    while True:
        tight = {letter: following for letter, total, following in _edits(code, state, after) if total == cost}
        role, inserted = NEXT[state]
        if "D" in tight:
            return letters + "D", tight["D"]
        if INSERT + least + rest[inserted] == cost:
            letters, state, cost = letters + role.upper(), inserted, cost - INSERT
            continue
        letter = "K" if "K" in tight else role
        return letters + letter, tight[letter]


def costs_before(codes: str, after: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """Costs before a block of turns: the minimum, and the rest of each state above it."""
    total = 0
    for code in reversed(codes):
        least, after = _before(code, after)
        total += least
    return total, after


def walk(codes: str, state: int, after: tuple[int, ...]) -> tuple[list[str], int]:
    """The edits of each turn of a block, and the state behind it."""
    behind = [after]
    for code in reversed(codes[1:]):
        behind.append(_before(code, behind[-1])[1])
    edits = []
    for code in codes:
        letters, state = _step(code, state, behind.pop())
        edits.append(letters)
    return edits, state


def last_inserts(state: int) -> str:
    """Turns to insert behind the last turn."""
    return "A" if state == USER else "UA" if state == SYSTEM else ""


BEHIND_ALL = _with_inserts(REGULAR_ENDS)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], names: list[str], size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(dict(zip(names, row)))
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held)


def _checkpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The costs behind each block, and the cheapest total from its front to the end.
    A conversation's blocks come last first."""
    def found():
        for _, blocks in groupby(_rows(batches), lambda row: row[0]):
            total, after = 0, BEHIND_ALL
            for conv_id, first_row, codes in blocks:
                behind = after
                least, after = costs_before(codes, behind)
                total += least
                yield conv_id, first_row, codes, list(behind), total + after[START]

    yield from _batches(found(), ["conv_id", "first_row", "codes", "behind", "cost"])


def _walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of every turn of a block. A conversation's blocks come in order."""
    def found():
        for _, blocks in groupby(_rows(batches), lambda row: row[0]):
            state, last, cost = START, "", None
            for conv_id, first_row, codes, behind, total, is_last in blocks:
                edits, state = walk(codes, state, tuple(behind))
                if is_last:
                    edits[-1] += last_inserts(state)
                initials = last + codes.translate(INITIALS)
                illegal = len(initials) - 1 - sum(initials.count(pair) for pair in LEGAL_PAIRS)
                yield conv_id, first_row, edits, "".join(edits).translate(AUDIT), illegal, total if cost is None else 0
                last, cost = initials[-1], total

    yield from _batches(found(), ["conv_id", "first_row", "edits", "audit", "illegal", "cost"])


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns numbered in their order over all conversations, with a code that doesn't know
    repeated turns yet. A long conversation is spread over many tasks."""
    initial = F.substring("role", 1, 1)
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    code = F.when(end == "", F.translate(kind, SOUND, BLANK)).when(end.isin(".", "!", "?"), kind).otherwise(F.upper(kind))
    turns = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    turns = turns.select("*", code.alias("code"), F.left("text", F.lit(SORTED_CHARACTERS)).alias("head"),
                         F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256).alias("digest"),
                         F.monotonically_increasing_id().alias("tag"))
    order = ["conv_id", "turn", "role", "head", "digest", "tag"]
    return turns.repartitionByRange(*order).sortWithinPartitions(*order).drop("head", "tag").withColumn("row", F.monotonically_increasing_id())


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and one row per conversation on its faults and edits.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are taken by
    number, null first, and equal ones by role and text. A null role or text counts as one
    space; turns without a conversation are left out.

    A turn's first fault counts: ``blank`` (only white space), ``duplicate`` (role and text seen
    earlier in the conversation) or ``truncated`` (the last visible character is none of .!?).
    ``gaps`` are missing turn numbers, ``illegal`` neighbouring roles other than system-user,
    user-assistant and assistant-user. ``cost`` is that of the cheapest edits; ``audit`` lists
    them by initial (Keep, Rerole, Delete, Insert), the ASCII-least of equally cheap ones.

    The first table has ``conv_id, row, step, edit, role, text``, ordered by row and step.
    """
    ordered = stored(_ordered(turns), "turns")
    longest = ordered.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 1
    bits = max(LEAST_BLOCK_BITS, math.ceil(math.log2(longest) / 2))

    firsts = ordered.groupBy("conv_id", "digest").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("is_first"))
    repeated = F.col("is_first").isNull() & ~F.col("code").isin(*BLANK)
    coded = ordered.select("conv_id", "turn", "row", "code").join(firsts, "row", "left").withColumn(
        "code", F.when(repeated, F.translate("code", SOUND + TRUNCATED, 2 * DUPLICATE)).otherwise(F.col("code")))
    coded = stored(coded.drop("is_first"), "turn-codes")

    in_order = F.array_sort(F.collect_list(F.struct("row", "code")))
    blocks = coded.groupBy("conv_id", F.shiftright("row", bits).alias("block")).agg(in_order.alias("rows")).select(
        "conv_id", F.col("rows")[0]["row"].alias("first_row"), F.array_join("rows.code", "").alias("codes"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    backward = blocks.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("first_row")).mapInArrow(
        _checkpoints, f"conv_id {id_type}, first_row long, codes string, behind array<long>, cost long")
    ends = coded.groupBy("conv_id").agg(F.max("row").alias("last_row"))
    forward = backward.join(ends, "conv_id").withColumn("is_last", F.col("first_row") + F.length("codes") > F.col("last_row")).drop("last_row")
    walked = stored(forward.repartition("conv_id").sortWithinPartitions("conv_id", "first_row").mapInArrow(
        _walks, f"conv_id {id_type}, first_row long, edits array<string>, audit string, illegal long, cost long"), "turn-edits")

    per_block = walked.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_sort(F.collect_list(F.struct("first_row", "audit"))).alias("audits"))
    faults = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    per_number = coded.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("code").isin(*codes)).alias(name) for name, codes in faults.items()])
    counts = per_number.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"), *[F.sum(name).alias(name) for name in faults])
    report = counts.join(per_block, "conv_id").select("conv_id", "gaps", *faults, "illegal", "cost", F.array_join("audits.audit", "").alias("audit"))

    edits = F.get("edits", (F.col("row") - F.col("first_row")).cast("int"))
    applied = ordered.withColumn("block", F.shiftright("row", bits)).join(
        walked.select("conv_id", "first_row", "edits", F.shiftright("first_row", bits).alias("block")), ["conv_id", "block"])
    applied = applied.withColumn("edits", edits).withColumn("step", F.explode(F.sequence(F.lit(1), F.length("edits"))))
    applied = applied.withColumn("edit", F.substring("edits", F.col("step"), F.lit(1))).where("edit <> 'D'")
    role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    text = F.when(F.col("edit").isin("U", "A"), "").otherwise(F.col("text"))
    edit = F.translate("edit", "uaUA", "RRII")
    return applied.select("conv_id", "row", "step", edit.alias("edit"), role.alias("role"), text.alias("text")), report


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines, in the order of row and
    step. Texts pass through one at a time, so that no conversation is held whole."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for conv_id, lines in groupby(_rows(batches), lambda row: row[0]):
                digest, between = hashlib.sha256(), b""
                for _, role, text in lines:
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
                yield conv_id, digest.hexdigest()

        yield from _batches(found(), ["conv_id", "sha256"])

    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "row", "step").select("conv_id", "role", "text")
    return lines.mapInArrow(digests, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
