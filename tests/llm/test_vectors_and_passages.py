"""Clustering, periodic runs and similar word sets against brute-force versions, on made-up rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import centroids, jaccard, repeats

PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from old trees"


def lloyd(vectors, clusters, rounds, dimensions):
    """Plain rounds over whole numbers of any size."""
    sound = lambda v: v is not None and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)
    rows = [(i, [int(np.floor(1024 * x)) for x in v]) for i, v in vectors if sound(v)]
    first = sorted(rows, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:clusters]
    centres = [list(v) for _, v in first]
    for turn in range(rounds + 1):
        away = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres] for _, v in rows]
        label = [d.index(min(d)) for d in away]
        if turn == rounds:
            return sorted((i, c, d[c]) for (i, _), c, d in zip(rows, label, away))
        for c in range(len(centres)):
            own = [v for (_, v), x in zip(rows, label) if x == c]
            if own:
                centres[c] = [sum(x) // len(own) for x in zip(*own)]


@pytest.mark.parametrize("width, tile", [(32, 1 << 19), (3, 40)])
def test_clusters_equal_plain_rounds(spark, width, tile):
    rng = random.Random(4)
    vectors = [(i, [rng.gauss(i % 4, 0.7) for _ in range(8)]) for i in range(300)]
    vectors += [(1000, [0.5] * 8), (1001, [0.5] * 8), (1002, None), (1003, [0.1] * 7), (1004, []), (1005, [None] + [0.0] * 7)]
    vectors += [(1006, [float("nan")] * 8), (1007, [float("inf")] + [0.0] * 7)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(3)
    single = [(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in vectors]
    got, centres = centroids.clustered(table, clusters=5, rounds=6, dimensions=8, width=width, tile=tile)
    assert sorted(tuple(r) for r in got.collect()) == lloyd(single, 5, 6, 8)
    assert centres.shape == (5, 8)


def test_few_repeated_and_huge_vectors(spark):
    shape = "vec_id long, embedding array<float>, cluster string"
    got, centres = centroids.clustered(spark.createDataFrame([], shape))
    assert got.count() == 0 and len(centres) == 0
    rows = [(1, [1.0, 2.0], "x"), (1, [1.0, 2.0], "y"), (None, [3e38, -3e38], None)]
    got, centres = centroids.clustered(spark.createDataFrame(rows, shape), clusters=8, dimensions=2)
    assert len(centres) == 3
    assert sorted((r.vec_id or 0, r.distance) for r in got.collect()) == [(0, 0), (1, 0), (1, 0)]


def plain_runs(words):
    """All runs by comparing the words with themselves at every distance."""
    least = {}
    for period in range(len(words) // 4, 0, -1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + period
                if length >= max(6, 4 * period):
                    least[start, length] = period
                start = None
    return sorted(((s, n, p) for (s, n), p in least.items()), key=lambda r: (r[0], r[2]))


def made_texts():
    rng = random.Random(7)
    for _ in range(600):
        n, k = rng.randint(0, 60), rng.choice([1, 2, 3, 6])
        words = [str(rng.randint(0, k)) for _ in range(n)]
        if n and rng.random() < 0.7:
            a = rng.randrange(n)
            p = 1 + (n - a) // rng.randint(3, 10)
            words = [words[i] if i < a else words[a + (i - a) % p] for i in range(n)]
        yield rng.choice([" ", "\n", " \t"]).join(words)


def test_runs_and_collapsed_texts_equal_a_comparison_at_every_distance(spark):
    texts = [*made_texts(), None, "", " \n", "a " * 20_000, "b c d " * 5000, PROSE, "É é " * 10, "x\x1cy " * 6, "x" * 100_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    for r in repeats.collapsed_runs(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = plain_runs(words) if len(words) < 10_000 else [(0, len(words), 1 + 2 * (words[0] == "b"))]
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert [tuple(x) for x in r.runs] == runs
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert repeats.run_report(docs.limit(0)).count() == 0


def word_sets(texts):
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        width = min(3, len(words))
        yield frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1)) if words else frozenset()


def expected_groups(ids, sets, percent):
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = lambda g: min((d for d, x in zip(ids, group) if x == g and d is not None), default=None)
    return Counter((d, len(s), least(g)) for d, s, g in zip(ids, sets, group))


@pytest.mark.parametrize("part", [1000, 7])
def test_similar_sets_equal_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(jaccard, "PART_SETS", part)
    rng = random.Random(part)
    texts = [None, "", " ", "one", "ONE", "one two", "İ i", PROSE, PROSE.upper(), PROSE, "w " * 5000]
    for size in (8, 12, 21, 22, 40, 130, 400):
        source = [f"w{rng.randrange(3000)}" for _ in range(size)]
        for _ in range(25):
            copy = list(source)
            for _ in range(rng.randint(0, max(1, size // 25))):
                copy[rng.randrange(size)] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(copy[: rng.choice([size, size - 1, size - size // 20])]))
    ids = [None if i == 9 else i for i in range(len(texts))]
    docs = spark.createDataFrame(zip(ids, texts, ids), "doc_id long, text string, root long")
    got = Counter(tuple(r) for r in jaccard.grouped(docs).collect())
    assert got == expected_groups(ids, list(word_sets(texts)), 90)


def test_common_counts_in_small_fragments(monkeypatch):
    monkeypatch.setattr(jaccard, "FRAGMENT", 64)
    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(0, 1 << 60, 300, np.uint64))
    sets = [np.union1d(base[rng.random(len(base)) > 0.05], rng.integers(0, 99, 9, np.uint64)) for _ in range(60)]
    same = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 90 * len(np.union1d(a, b))
    want = {(i, j) for j in range(60) for i in range(j) if same(sets[i], sets[j])}
    assert set(zip(*(x.tolist() for x in jaccard.similar(sets)))) == want and want


def test_no_documents_have_no_similar_sets(spark):
    assert jaccard.grouped(spark.createDataFrame([], "doc_id long, text string")).count() == 0
