"""The ready-made jobs over a folder of tables against plain Python, on made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from wordmill.llm import queries

SYLLABLES = (["ka", "lo", "mi", "tu", "re", "so"], ["sch", "ung", "ein", "or", "ach", "ig"])


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(doc_id: int, folds: int) -> int:
    return crc32(str(doc_id).encode()) % folds


def digest(data: bytes) -> str:
    return sha256(data).hexdigest()


def made_up_texts() -> dict[int, str | None]:
    """Even ids are in one language and odd ids in another; from 200 on they repeat others in part or whole."""
    rng = random.Random(8)
    plain = {i: ["".join(rng.choices(SYLLABLES[i % 2], k=3)) for _ in range(rng.randint(60, 160))] for i in range(120)}
    texts: dict[int, str | None] = {i: " ".join(w) for i, w in plain.items()}
    for i in range(20):
        texts[200 + i] = texts[i]
        edited = list(plain[20 + i])
        edited[len(edited) // 2] = "kalomi"
        texts[220 + i] = " ".join(edited)
        texts[240 + i] = "\n".join([*plain[60 + i][-20:], *plain[40 + i][5:5 + 48 + i % 4], *plain[80 + i][:20]])
    return texts | {300: None, 301: "", 302: " \t", 303: "12 !?", 304: "kalo mitu", 305: "KALO mitu", 306: texts[2], 307: "mitu " * 130}


TEXTS = made_up_texts()
SOURCES = {i: "a" if i % 10 == 0 else "b" if i % 3 == 0 else None if i % 3 == 1 else "c" for i in TEXTS}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Documents and quality labels; those that no model may learn from are marked wrongly on purpose."""
    folder = tmp_path_factory.mktemp("tables")
    docs = [(i, t, SOURCES[i], "zz" if fold(i, 4) == 2 else ("aa", "bb")[i % 2]) for i, t in TEXTS.items()]
    spark.createDataFrame(docs, "doc_id long, text string, source string, lang string").write.parquet(str(folder / "documents.parquet"))
    labels = [(i, 1 - i % 2 if fold(i, 3) == 1 else i % 2) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def by_id(df, *columns: str) -> dict[int, tuple]:
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len(TEXTS)
    return {r[0]: tuple(r[1:]) for r in rows}


def test_exact_duplicates(spark, tables):
    groups: dict[str, list[int]] = {}
    for i, text in TEXTS.items():
        groups.setdefault(text or "", []).append(i)
    expected = {i: (max(g), len(g), i == max(g), digest(t.encode())) for t, g in groups.items() for i in g}
    assert by_id(queries.exact_duplicate_report(spark, tables), "keep_id", "group_size", "kept", "text_sha256") == expected


def test_mix_reaches_the_capped_targets(spark, tables):
    sizes = {i: len(words_of(t)) for i, t in TEXTS.items()}
    own = Counter()
    for i, n in sizes.items():
        own[SOURCES[i]] += n
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    targets: dict[str | None, float] = {}
    while True:
        rest = sum(own.values()) - sum(targets.values())
        total = sum(w for s, w in weights.items() if s not in targets)
        share = {s: rest * w / total for s, w in weights.items() if s not in targets}
        above = {s: 3.0 * own[s] for s in share if share[s] > 3 * own[s]}
        if not above:
            targets |= share
            break
        targets |= above
    assert targets["a"] == 3 * own["a"]
    found = by_id(queries.source_mix(spark, tables), "size", "source_size", "target", "taken")
    taken = Counter()
    for i, (size, source_size, target, words) in found.items():
        assert (size, source_size) == (sizes[i], own[SOURCES[i]]) and target == pytest.approx(targets[SOURCES[i]])
        assert words <= 3 * size
        taken[SOURCES[i]] += words
    assert all(abs(taken[s] - targets[s]) <= 10 for s in targets)


def test_shards(spark, tables):
    found = by_id(queries.shard_places(spark, tables), "size", "text_crc32", "law", "shard", "slot")
    for i, text in TEXTS.items():
        data = (text or "").encode()
        assert found[i][:3] == (len(data) + 1, crc32(data), "rows")
    slots = [sorted(slot for *_, s, slot in found.values() if s == shard) for shard in range(16)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


def test_models_learn_nothing_from_held_out_rows(spark, tables):
    quality = by_id(queries.quality_scores(spark, tables), "held_out", "score", "predicted")
    assert all(held == (fold(i, 3) == 1) and predicted == (score >= 0.5) for i, (held, score, predicted) in quality.items())
    assert sum(quality[i][2] == i % 2 for i in range(120)) >= 117
    languages = by_id(queries.document_languages(spark, tables), "held_out", "lang_pred")
    assert all(held == (fold(i, 4) == 2) for i, (held, _) in languages.items())
    assert all(languages[i][1] == ("aa", "bb")[i % 2] for i in range(120))
    assert {languages[i][1] for i in range(300, 304)} == {"und"}


def test_similar_groups(spark, tables):
    sets = {}
    for i, text in TEXTS.items():
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words_of(text)]
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    component = {i: i for i in sets}
    links = [(i, k) for i in sets for k in sets if i < k and sets[i] and 100 * len(sets[i] & sets[k]) >= 90 * len(sets[i] | sets[k])]
    for _ in links:
        for i, k in links:
            component[i] = component[k] = min(component[i], component[k])
    assert len(links) > 30
    expected = {i: (len(s), component[i]) for i, s in sets.items()}
    assert by_id(queries.similar_document_groups(spark, tables), "n_shingles", "component_id") == expected


def test_repeated_passages(spark, tables):
    first: dict[tuple, int] = {}
    expected = {}
    for i in sorted(TEXTS):
        w = words_of(TEXTS[i])
        gone = set()
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k:k + 50]), i) < i:
                gone.update(range(k, k + 50))
        expected[i] = (len(w), len(gone), digest(" ".join(x for k, x in enumerate(w) if k not in gone).encode()))
    assert by_id(queries.passages_removed(spark, tables), "n_words", "n_removed", "kept_sha256") == expected


def test_repeated_strings(spark, tables):
    data = {i: (t or "").encode() for i, t in TEXTS.items()}
    times = Counter(d[k:k + 200] for d in data.values() for k in range(len(d) - 199))
    expected = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for k in range(len(d) - 199):
            if times[d[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        spans = len(re.findall(b"\1+", gone))
        expected[i] = (len(d), sum(gone), spans, digest(bytes(x for x, g in zip(d, gone, strict=True) if not g)))
    found = queries.strings_removed(spark, tables)
    assert by_id(found, "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected
