"""The document operators against brute-force versions, on small made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import md5

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordmill.llm import language, quality
from wordmill.llm.decontamination import RADIUS, FingerprintIndex, benchmark_passages, fingerprints
from wordmill.llm.exact_dedup import exact_duplicates
from wordmill.llm.mixing import mixed
from wordmill.llm.passages import without_repeats
from wordmill.llm.sharding import permute, sharded, write_shards
from wordmill.llm.similar import similar_groups
from wordmill.llm.substrings import without_repeated_strings
from wordmill.llm.token_counts import SPACE, default_vocabulary, read_pieces, token_counts

SCHEMA = "doc_id long, text string, source string, keep_id string, shard string, node long"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdé", k=rng.randint(2, 6))) for _ in range(n)]


def made_up_texts() -> list[str | None]:
    """Random words with exact copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    base = [words(rng, rng.randint(60, 200)) for _ in range(25)]
    texts: list[str | None] = [" ".join(w) for w in base]
    texts += texts[:5] + [texts[0]] * 4
    for w in base[:10]:
        near = list(w)
        near[rng.randrange(len(near))] = "changed"
        texts.append("\t".join(near))
        texts.append(" ".join(words(rng, 20) + w[:55] + words(rng, 20)))
    texts += [None, "", " \n\t", "one", "one two", "same " * 300, "same " * 120, "x" * 900, " ".join(words(rng, 20_000))]
    return texts


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names clash with those the operators add."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", "x", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def linked(n: int, links: list[tuple[int, int]]) -> list[int]:
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("hashed", [None, lambda text: F.length(text)])
def test_exact_duplicates(docs, texts, hashed):
    options = {"hashed": hashed} if hashed else {}
    found = {r["doc_id"]: r for r in exact_duplicates(docs, "largest", **options).collect()}
    groups: dict[str, list[int]] = {}
    for i, t in texts.items():
        groups.setdefault(t or "", []).append(i)
    assert {i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in found.items()} == {
        i: (max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""])) for i, t in texts.items()
    }


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_similar_groups(docs, texts, n, percent):
    sets = []
    for t in texts.values():
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    links = [
        (a, b) for a in texts for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    found = {r[0]: (r[1], r[2]) for r in similar_groups(docs, n, percent).collect()}
    assert found == {i: (len(sets[i]), c) for i, c in enumerate(linked(len(texts), links))}


def test_long_near_copies_at_a_high_threshold(spark):
    """One set inside the other, 98.9 % alike, on both sides of a step in the number of histogram bins."""
    rng = random.Random(13)
    text = [str(rng.randrange(10**9)) for _ in range(23_150)]
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(text[:22_900]))], "doc_id long, text string")
    assert {r["component_id"] for r in similar_groups(docs, 3, 97).collect()} == {1}


def test_repeated_passages(docs, texts):
    length, first = 50, {}
    own = {i: (t or "").encode().split() for i, t in texts.items()}
    for i, w in own.items():
        for s in range(len(w) - length + 1):
            first.setdefault(tuple(w[s:s + length]), i)
    expected = {}
    for i, w in own.items():
        gone = {s + k for s in range(len(w) - length + 1) if first[tuple(w[s:s + length])] < i for k in range(length)}
        expected[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    assert {r[0]: tuple(r)[1:] for r in without_repeats(docs, length).collect()} == expected


def test_repeated_passages_with_doubled_ends(spark):
    """A passage of exactly one window is found when words at its ends are doubled in only one document."""
    rng = random.Random(11)
    rows, sizes = [], {}
    for i in range(0, 1200, 2):
        passage = words(rng, 50)
        first, last = passage[:rng.randint(1, 3)], passage[-rng.randint(1, 3):]
        rows.append((i, " ".join([*"vwxyz", *passage, *"vwxyz"])))
        rows.append((i + 1, " ".join([*first * (i % 3 != 0), *passage, *last * (i % 3 != 1)])))
        sizes[i], sizes[i + 1] = 0, 50
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in without_repeats(docs, 50).collect()} == sizes


def test_repeated_strings(docs, texts):
    length = 200
    own = {i: (t or "").encode() for i, t in texts.items()}
    times = Counter(md5(t[s:s + length]).digest() for t in own.values() for s in range(len(t) - length + 1))
    expected = {}
    for i, t in own.items():
        gone = np.zeros(len(t) + 1, bool)
        for s in range(len(t) - length + 1):
            if times[md5(t[s:s + length]).digest()] > 1:
                gone[s:s + length] = True
        kept = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        expected[i] = (len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept)
    found = {r[0]: (*tuple(r)[1:4], bytes(r[4])) for r in without_repeated_strings(docs, length).collect()}
    assert found == expected


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(3)
    rows = [(i, [None, "a", "b"][i % 3], rng.randint(0, 300)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = spark.createDataFrame([("a", 5.0), ("b", 2.0), (None, 1.0)], "source string, weight double")
    found = mixed(docs, weights).collect()
    assert sorted(found) == sorted(mixed(docs.repartition(5), weights).collect())
    assert sorted(r["doc_id"] for r in found) == list(range(900)) and max(r["copies"] for r in found) <= 3
    total = sum(r[2] for r in rows)
    for source, weight in (("a", 5), ("b", 2), (None, 1)):
        own = [r for r in found if r["source"] == source]
        assert own[0]["target"] == pytest.approx(total * weight / 8)
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], abs=5)


@pytest.mark.parametrize("n", [1, 2, 5, 1000])
def test_permutation_and_its_inverse(n):
    numbers = np.arange(n)
    placed = permute(numbers, n, seed=4)
    assert sorted(placed) == list(numbers) and (permute(placed, n, 4, inverse=True) == numbers).all()


def test_shards_are_even_gapless_and_written_in_order(spark, docs, texts, scratch):
    found = sharded(docs, 7).select("doc_id", "shard", "slot")
    rows = sorted(found.collect())
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(7)}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert rows == sorted(sharded(docs.repartition(5), 7).select("doc_id", "shard", "slot").collect())
    write_shards(found, str(scratch / "shards"))
    assert sorted(spark.read.parquet(str(scratch / "shards")).select("doc_id", "shard", "slot").collect()) == rows


@pytest.mark.parametrize("exact", [False, True])
def test_benchmark_passages(spark, docs, texts, exact):
    passage = texts[3].split()[10:45]
    edited = [*passage[:34], "other"]
    items = [(1, " ".join(passage).upper().replace("É", "é")), (2, "\n".join(edited)), (3, "never seen words in any text"), (4, "one"), (5, None), (None, "x")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_passages(docs, benchmark, exact=exact).collect()
    holders = {i for i, t in texts.items() if " ".join(passage) in " ".join((t or "").split())}
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, k) for i in holders for k in (1, 2)}
    assert {r["similarity"] for r in found if r["item_id"] == 1} == {1.0}
    assert benchmark_passages(docs, benchmark.limit(0), exact=exact).count() == 0
    assert benchmark_passages(docs.limit(0), benchmark, exact=exact).count() == 0


@pytest.mark.parametrize("exact", [False, True])
def test_edited_benchmark_passages(spark, exact):
    """One word changed in the middle of a 50-word item leaves 41 of 51 shingles shared."""
    rng = random.Random(12)
    items = [words(rng, 50) for _ in range(600)]
    texts = [" ".join([*words(rng, 15), *w[:25], "edited", *w[26:], *words(rng, 15)]) for w in items]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in benchmark_passages(docs, benchmark, exact=exact).collect()}
    assert found == {(i, i): pytest.approx(41 / 51) for i in range(600)}


def test_fingerprint_index_finds_all_within_the_radius():
    rng = np.random.default_rng(3)
    items = rng.integers(0, 1 << 63, (200, 30)).astype(np.uint64)
    edited = items.copy()
    edited[:, :6] = rng.integers(0, 1 << 63, (200, 6)).astype(np.uint64)
    index = FingerprintIndex(items)
    windows = np.concatenate([fingerprints(row, np.array([0]), 30, 1) for row in edited])
    prints = np.concatenate([fingerprints(row, np.array([0]), 30, 1) for row in items])
    expected = np.argwhere(np.bitwise_count(windows[:, None] ^ prints).sum(2) <= RADIUS)
    assert len(expected) > 100
    assert np.array_equal(np.concatenate(list(index.near(windows, 1))), expected)


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "or"]}
    rows = [
        (i, " ".join("".join(rng.choices(syllables[k], k=3)) for _ in range(60)), k)
        for i, k in enumerate(["aa", "bb"] * 60)
    ]
    learned = spark.createDataFrame([*rows[:60], (900, None, "aa"), (901, "text", None)], "doc_id long, text string, lang string")
    odd = [(500, None, None), (501, "", None), (502, "12 !?", None)]
    found = language.identified(spark.createDataFrame([*rows[60:], *odd], learned.schema), language.learn(learned))
    got = {r["doc_id"]: r["lang_pred"] for r in found.collect()}
    assert got == {i: k for i, _, k in rows[60:]} | dict.fromkeys((500, 501, 502), "und")
    assert {r["lang_pred"] for r in language.identified(learned, {}).collect()} == {"und"}


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, 40)).upper() if i % 2 else " ".join(words(rng, 40)), i % 2) for i in range(200)]
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, k) for i, _, k in rows[:100]] + [(5, None)], "doc_id long, label int")
    found = {r["doc_id"]: r["score"] for r in quality.scored(docs, quality.learn(docs, labels)).collect()}
    assert sum((found[i] >= 0.5) == bool(k) for i, _, k in rows[100:]) >= 97
    assert 0 <= found[900] == found[901] <= 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_token_counts_equal_the_tokenizer(docs, texts):
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *read_pieces(default_vocabulary())], 0, False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement=SPACE, prepend_scheme="always", split=True)
    found = dict(token_counts(docs).collect())
    assert found == {i: len(tokenizer.encode(t or "").tokens) for i, t in texts.items()}


def test_empty_tables(docs):
    none = docs.limit(0)
    weights = none.select("source", F.lit(1.0).alias("weight"))
    sizes = none.select("doc_id", "source", F.lit(1).alias("size"))
    for found in (
        exact_duplicates(none), similar_groups(none), without_repeats(none), without_repeated_strings(none),
        sharded(none), mixed(sizes, weights), language.identified(none, language.learn(none.withColumn("lang", F.lit("a")))),
        quality.scored(none, quality.learn(none, none.select("doc_id", F.lit(1).alias("label")))),
    ):
        assert found.count() == 0
