"""Repair of conversations whose turns are missing, empty, repeated, cut short or misattributed.

A sound conversation may begin with a system turn and then alternates between user
and assistant.  Every turn is kept, given another role or deleted, and empty turns
are inserted, at the lowest total cost; of equally cheap repairs, the one whose
edits read first in alphabetical order is taken.

A conversation is cut into blocks of bounded length, so that one of any length is
worked on by many tasks.  For each state in which the conversation may enter a
block and leave it, the block's cheapest edits are found; a second, much shorter
pass chains the blocks.  Turns travel as short codes; texts are only joined to the
turns that stay.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import batched, chain, count, groupby, pairwise, repeat
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordmill.llm.shared import join_lookup, stored

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
BLOCK_TURNS = 1000
WHITE = " \t\n\x0b\x0c\r"

# What has been said so far: nothing, a system turn, a user turn last, an assistant turn last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
SOUND = (NOTHING, ASSISTANT)
# The state that follows a turn of each role, by the states in which the role may speak.
SPEAKS = {
    "s": {NOTHING: SYSTEM},
    "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}


class Trails:
    """Sequences of edits that share their beginnings.

    A trail is a node that names its last edit and its ancestors 1, 2, 4, ... edits
    back.  A rolling hash of the whole sequence finds where two trails part in a
    logarithmic number of steps.
    """

    BASE, MODULUS = 1_000_003, (1 << 61) - 1

    def __init__(self) -> None:
        self.edits = [""]
        self.lengths = [0]
        self.hashes = [0]
        self.ancestors: list[list[int]] = [[]]

    def add(self, trail: int, edit: str) -> int:
        """``trail`` with one more edit."""
        back = [trail]
        while len(self.ancestors[back[-1]]) >= len(back):
            back.append(self.ancestors[back[-1]][len(back) - 1])
        self.edits.append(edit)
        self.lengths.append(self.lengths[trail] + 1)
        self.hashes.append((self.hashes[trail] * self.BASE + ord(edit)) % self.MODULUS)
        self.ancestors.append(back)
        return len(self.edits) - 1

    def cut(self, trail: int, length: int) -> int:
        """The first ``length`` edits of ``trail``."""
        while self.lengths[trail] > length:
            trail = self.ancestors[trail][(self.lengths[trail] - length).bit_length() - 1]
        return trail

    def text(self, trail: int, stop: int = 0) -> str:
        """The edits of ``trail`` after its ancestor ``stop``."""
        found = []
        while trail != stop:
            found.append(self.edits[trail])
            trail = self.ancestors[trail][0]
        return "".join(reversed(found))

    def before(self, a: int, b: int) -> bool:
        """Whether the edits of ``a`` sort before those of ``b``."""
        length = min(self.lengths[a], self.lengths[b])
        x, y = self.cut(a, length), self.cut(b, length)
        if self.hashes[x] == self.hashes[y]:
            return self.text(a) < self.text(b)
        for step in range(length.bit_length() - 1, -1, -1):
            if step < len(self.ancestors[x]) and self.hashes[self.ancestors[x][step]] != self.hashes[self.ancestors[y][step]]:
                x, y = self.ancestors[x][step], self.ancestors[y][step]
        parents = self.ancestors[x][0], self.ancestors[y][0]
        if parents[0] != parents[1] and self.text(parents[0]) != self.text(parents[1]):
            return self.text(a) < self.text(b)  # equal hashes of different edits
        return self.edits[x] < self.edits[y]


Best = dict[int, tuple[int, int]]  # the lowest cost and its trail, by state


def offer(best: Best, trails: Trails, state: int, cost: int, trail: int, edit: str) -> None:
    """Enter ``trail`` with one more edit for ``state``, unless a better one is there."""
    if state in best and best[state][0] < cost:
        return
    new = trails.add(trail, edit)
    if state not in best or cost < best[state][0] or trails.before(new, best[state][1]):
        best[state] = cost, new


def insert_turns(best: Best, trails: Trails) -> None:
    """Let an empty user turn, then an empty assistant turn, be inserted where that is cheaper."""
    for role in "ua":
        for state, after in SPEAKS[role].items():
            if state in best:
                offer(best, trails, after, best[state][0] + INSERT, best[state][1], "I")


@lru_cache(maxsize=100_000)
def block_edits(codes: str) -> list[tuple[int, int, int, str]]:
    """The cheapest edits of a block for each (state before, state after, cost, edits).

    A turn's code is its role's initial, in upper case if the turn is cut short, or
    ``-`` if it has to go.
    """
    found = []
    for first in STATES:
        trails = Trails()
        best: Best = {first: (0, 0)}
        for code in codes:
            insert_turns(best, trails)
            after: Best = {}
            for state, (cost, trail) in best.items():
                offer(after, trails, state, cost + DELETE, trail, "D")
                if code == "-":
                    continue
                stays = cost + TRUNCATED * code.isupper()
                if state in SPEAKS.get(code.lower(), ()):
                    offer(after, trails, SPEAKS[code.lower()][state], stays, trail, "K")
                role = "a" if state == USER else "u"
                offer(after, trails, SPEAKS[role][state], stays + REROLE, trail, "R")
            best = after
        found += [(first, last, cost, trails.text(trail)) for last, (cost, trail) in best.items()]
    return found


Trail = tuple["Trail | None", int, str]  # what came before, and a block's first state and edits


def chained(blocks: Iterable[list[tuple[int, int, int, str]]]) -> tuple[int, list[tuple[int, str]]]:
    """The lowest cost of a conversation, and each block's first state and edits; the last are those after all blocks."""
    best: dict[int, tuple[int, Trail | None]] = {NOTHING: (0, None)}

    def enter(after: dict[int, tuple[int, Trail | None]], state: int, cost: int, trail: Trail) -> None:
        if state in after and after[state][0] == cost:
            a, b, ours, theirs = trail, after[state][1], [], []
            while a is not b:  # back to where both part
                ours.append(a[2])
                theirs.append(b[2])
                a, b = a[0], b[0]
            if "".join(reversed(ours)) >= "".join(reversed(theirs)):
                return
        elif state in after and after[state][0] < cost:
            return
        after[state] = cost, trail

    for options in blocks:
        after: dict[int, tuple[int, Trail | None]] = {}
        for first, last, cost, edits in options:
            if first in best:
                enter(after, last, best[first][0] + cost, (best[first][1], first, edits))
        best = after
    ends: dict[int, tuple[int, Trail | None]] = {}
    for state, (cost, trail) in best.items():
        missing = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}[state]
        enter(ends, NOTHING, cost + INSERT * missing, (trail, state, "I" * missing))
    cost, trail = ends[NOTHING]
    found = []
    while trail:
        found.append(trail[1:])
        trail = trail[0]
    return cost, found[::-1]


def illegal_pairs(initials: str) -> int:
    """How many neighbouring turns no sound conversation has side by side."""
    return sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, 1000):
        yield pa.RecordBatch.from_pylist(list(part), schema)


def _cut_blocks(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Blocks of the sorted turns of a partition, numbered in their order."""

    def copies(turns: Iterator[dict]) -> Iterator[tuple[str, dict]]:
        for turn in turns:
            yield turn["code"], turn
            yield from repeat(("-", turn), turn["copies"] - 1)

    def blocks() -> Iterator[dict]:
        numbers = count(TaskContext.get().partitionId() << 33)
        for conversation, turns in groupby(_rows(batches), itemgetter("conv_id")):
            for own in batched(copies(turns), BLOCK_TURNS):
                codes, initials = "".join(c for c, _ in own), "".join(t["initial"] for _, t in own)
                options = [dict(zip(("first", "last", "cost", "edits"), o, strict=True)) for o in block_edits(codes)]
                yield {
                    "block": next(numbers), "conv_id": conversation, "codes": codes, "options": options,
                    "first": initials[0], "last": initials[-1], "illegal": illegal_pairs(initials),
                    "turns": [{"turn": t["turn"], "same": t["same"]} for c, t in own if c != "-"],
                }

    return _batches(blocks(), schema)


def _chain_blocks(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The edits of every block; a conversation's first block also has what holds for all of it."""

    def edits() -> Iterator[dict]:
        for _, group in groupby(_rows(batches), itemgetter("conv_id")):
            blocks = list(group)  # without the turns themselves
            cost, parts = chained([tuple(o.values()) for o in b["options"]] for b in blocks)
            *parts, (state, last), (_, end) = parts
            parts.append((state, last + end))
            illegal = sum(b["illegal"] for b in blocks) + sum(illegal_pairs(a["last"] + b["first"]) for a, b in pairwise(blocks))
            whole = {"illegal": illegal, "cost": cost, "audit": "".join(edits for _, edits in parts)}
            for block, (state, part) in zip(blocks, parts, strict=True):
                yield {"block": block["block"], "conv_id": block["conv_id"], "state": state, "edits": part} | whole
                whole = {}

    return _batches(edits(), schema)


def _apply_edits(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The turns that each block has after its edits; those kept or reroled refer to the original."""

    def turns() -> Iterator[dict]:
        for block in _rows(batches):
            codes, originals, state = iter(block["codes"]), iter(block["turns"]), block["state"]
            for place, edit in enumerate(block["edits"]):
                code = next(codes) if edit != "I" else "-"
                original = next(originals) if code != "-" else {}
                if edit == "D":
                    continue
                role = code.lower() if edit == "K" else "a" if state == USER else "u"
                state = SPEAKS[role][state]
                given = {} if edit == "K" else {"given": {"a": "assistant", "u": "user"}[role]}
                yield {"block": block["block"], "conv_id": block["conv_id"], "place": place, "edit": edit} | original | given

    return _batches(turns(), schema)


def _mapped(df: DataFrame, step: Callable[[Iterator[pa.RecordBatch], pa.Schema], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``step`` to the Arrow batches of each partition."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(lambda batches: step(batches, fields), schema)


def _same(*columns: Column) -> Column:
    """A digest that is equal for equal values, nulls included."""
    return F.unhex(F.sha2(F.concat(*[F.concat(F.coalesce(F.octet_length(c), F.lit(-1)), F.lit(":"), F.coalesce(c, F.lit(""))) for c in columns]), 256))


def repaired(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and the turns that its cheapest repair leaves.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not
    used.  A null role or text counts as one space, and rows with a null ``conv_id``
    are one conversation.  Turns go by number, null first, then by role and a digest
    of the text.  Roles are told apart by their first letter.

    The report has ``gaps`` (numbers missing between the lowest and highest),
    ``blank``, ``duplicate`` and ``truncated`` (turns by their first fault),
    ``illegal`` (neighbours that no sound conversation has), ``cost`` and ``audit``,
    the edits in order: Keep, Rerole, Delete and Insert.  The turns have ``conv_id``,
    ``block`` and ``place``, which give their order, ``turn``, ``role``, ``text`` and
    ``edit``.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("same", _same(F.col("conv_id").cast("string"), F.col("role"), F.col("text")))
    # Equal rows become one, so a turn with any number of copies is one row from here on.
    rows = stored(rows.groupBy("conv_id", "turn", "role", "same").agg(F.count("*").alias("copies"), F.first("text").alias("text")))

    number = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    again = rows.groupBy("same").agg(F.min(number).alias("earliest"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    ending = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    slim = rows.select("conv_id", "turn", "role", "same", "copies", ending.alias("ending"))
    slim = join_lookup(slim, stored(again), "same", F.lit(48), "left")
    blank = F.col("ending") == ""
    duplicate = ~blank & F.coalesce(number != F.col("earliest"), F.lit(False))
    truncated = ~blank & ~duplicate & ~F.col("ending").isin(".", "!", "?")
    initial = F.when(F.col("role") == "", " ").otherwise(F.left("role", F.lit(1)))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(blank | duplicate, "-").when(truncated, F.upper(known)).otherwise(known)
    slim = stored(slim.select(
        "conv_id", "turn", "role", "same", "copies", initial.alias("initial"), code.alias("code"),
        blank.alias("blank"), duplicate.alias("duplicate"), truncated.alias("truncated"),
    ))

    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("same")]
    blocks = stored(_mapped(
        slim.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "turn", "same", "copies", "initial", "code"),
        _cut_blocks,
        f"block long, conv_id {kind}, codes string, options array<struct<first: int, last: int, cost: long, edits: string>>, "
        "first string, last string, illegal long, turns array<struct<turn: long, same: binary>>",
    ))
    edits = stored(_mapped(
        blocks.drop("codes", "turns").repartition("conv_id").sortWithinPartitions("conv_id", "block"),
        _chain_blocks,
        f"block long, conv_id {kind}, state int, edits string, illegal long, cost long, audit string",
    ))

    counts = slim.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("duplicate"), F.col("copies")).when(~F.col("blank"), F.col("copies") - 1).otherwise(0)).alias("duplicate"),
        F.count(F.when(F.col("truncated"), 1)).alias("truncated"),
    )
    whole = edits.where("audit is not null").select(F.col("conv_id").alias("_conv"), "illegal", "cost", "audit")
    report = counts.join(whole, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")

    kept = _mapped(
        edits.select("block", "state", "edits").join(blocks.select("block", "conv_id", "codes", "turns"), "block"),
        _apply_edits,
        f"block long, conv_id {kind}, place int, edit string, turn long, same binary, given string",
    )
    texts = rows.select(F.col("same").alias("_same"), F.col("turn").alias("_turn"), "role", "text")
    found = kept.join(texts, (F.col("same") == F.col("_same")) & F.col("turn").eqNullSafe(F.col("_turn")), "left")
    left = found.select(
        "conv_id", "block", "place", "turn", F.coalesce("given", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit"
    )
    return report, left


def _hash_turns(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def hashes() -> Iterator[dict]:
        for conversation, turns in groupby(_rows(batches), itemgetter("conv_id")):
            digest, between = sha256(), b""
            for turn in turns:
                digest.update(between + turn["line"])
                between = b"\n"
            yield {"conv_id": conversation, "sha256": digest.hexdigest()}

    return _batches(hashes(), schema)


def transcript_hashes(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, read in order and never held together."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    line = F.concat("role", F.lit(":"), "text").cast("binary").alias("line")
    rows = turns.select("conv_id", "block", "place", line).repartition("conv_id").sortWithinPartitions("conv_id", "block", "place")
    return _mapped(rows.select("conv_id", "line"), _hash_turns, f"conv_id {kind}, sha256 string")
