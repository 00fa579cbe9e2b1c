"""Conversation repair against trying every sequence of edits, on made-up turns."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from wordmill.llm import conversations
from wordmill.llm.conversations import Trails, block_edits, chained, repaired, transcript_hashes

SOUND = re.compile("(s?(ua)+)?")


def cheapest(codes: str) -> tuple[int, str]:
    """Of all edits that leave a sound conversation, the lowest cost and the first edits of that cost."""
    found = []
    inserts = [("", ""), ("u", "I"), ("a", "I"), ("ua", "II"), ("au", "II")]

    def go(i: int, roles: str, cost: int, edits: str) -> None:
        for added, marks in inserts:
            now, paid, done = roles + added, cost + 3 * len(added), edits + marks
            if i == len(codes):
                if SOUND.fullmatch(now):
                    found.append((paid, done))
                continue
            go(i + 1, now, paid + 4, done + "D")
            if codes[i] != "-":
                stays = paid + 3 * codes[i].isupper()
                go(i + 1, now + codes[i].lower(), stays, done + "K")
                for role in "ua":
                    go(i + 1, now + role, stays + 3, done + "R")

    go(0, "", 0, "")
    return min(found)


@pytest.mark.parametrize("size", [0, 1, 2, 3])
def test_cheapest_edits_of_all_short_conversations(size):
    for codes in map("".join, product("suaxSUA-", repeat=size)):
        cost, parts = chained([block_edits(codes)] if codes else [])
        assert (cost, "".join(edits for _, edits in parts)) == cheapest(codes), codes


def test_any_cut_into_blocks_gives_the_same_edits():
    rng = random.Random(7)
    for _ in range(300):
        codes = "".join(rng.choices("suaxSUA-", k=rng.randint(2, 40)))
        cuts = sorted({0, len(codes), *rng.choices(range(len(codes)), k=4)})
        whole, parts = chained([block_edits(codes)]), chained(block_edits(codes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False))
        assert whole[0] == parts[0] and "".join(e for _, e in whole[1]) == "".join(e for _, e in parts[1])


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 3])
def test_trails_compare_like_their_texts(modulus, monkeypatch):
    """A tiny modulus makes hashes of different edits collide."""
    monkeypatch.setattr(Trails, "MODULUS", modulus)
    rng, trails = random.Random(3), Trails()
    nodes = [0]
    for _ in range(400):
        nodes.append(trails.add(rng.choice(nodes[-8:]), rng.choice("DIKR")))
    for _ in range(3000):
        a, b = rng.choices(nodes, k=2)
        assert trails.before(a, b) == (trails.text(a) < trails.text(b))


def expected(rows: list[tuple]) -> tuple[tuple, list[tuple[str, str]]]:
    """The report on one conversation's sorted rows, and its repaired turns."""
    codes, seen, faults = "", set(), [0, 0, 0]
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    for _, role, text in rows:
        last = text.encode().rstrip()[-1:]
        fault = 0 if not last else 1 if (role, text) in seen else 2 if last not in b".!?" else None
        seen.add((role, text))
        if fault is not None:
            faults[fault] += 1
        known = role[:1] if role[:1] in "sua" and role else "x"
        codes += "-" if fault in (0, 1) else known.upper() if fault == 2 else known
    cost, parts = chained([block_edits(codes)])
    audit, left, rest = "".join(e for _, e in parts), [], iter(rows)
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(rest)
        if edit != "D":
            before = left[-1][0][0] if left else ""
            left.append((role if edit == "K" else "assistant" if before == "u" else "user", text))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return (gaps, *faults, illegal, cost, audit), left


@pytest.mark.parametrize("block", [1000, 3])
def test_repaired_conversations(spark, block, monkeypatch):
    """Made-up turns: long and short conversations, nulls, empty texts, copies, and names that clash."""
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block)
    rng = random.Random(9)
    talks: dict[int | None, list[tuple]] = {}
    for i in [None, *range(60)]:
        turn, rows = 0, []
        for k in range(rng.choice([1, 3, 6, 80])):
            turn += rng.choice([1, 1, 1, 3])
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None])
            text = rng.choice([f"Made up {k}.", f"Cut {k}", "Same again!\n", "", " \t", None, "É ends here?"])
            rows += [(turn if k or i != 5 else None, role, text)] * rng.choice([1, 1, 1, 1, 2, 7])
        talks[i] = rows
    rows = [(i, *row, "x", "y") for i, own in talks.items() for row in own]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block string, same string").repartition(5)
    report, left = repaired(turns)
    wanted = {i: expected(own) for i, own in talks.items()}
    assert {r["conv_id"]: tuple(r)[1:] for r in report.collect()} == {i: w[0] for i, w in wanted.items()}
    found: dict[int | None, list[tuple[str, str]]] = {}
    for r in left.orderBy("block", "place").collect():
        found.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert found == {i: w[1] for i, w in wanted.items() if w[1]}
    hashes = {i: sha256("\n".join(f"{r}:{t}" for r, t in own).encode()).hexdigest() for i, own in found.items()}
    assert dict(transcript_hashes(left).collect()) == hashes


def test_no_conversations(spark):
    report, left = repaired(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))
    assert report.count() == left.count() == transcript_hashes(left).count() == 0
