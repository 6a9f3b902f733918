"""Spelling variants, repeated stretches and near embeddings against plain Python, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from vitrine.llm import embedding_neighbours, periodic_runs, spelling_variants
from vitrine.llm.queries import run_digests


def _is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants(spark):
    pick, words = random.Random(3), set()
    for length in range(4, 13):
        for _ in range(4):
            word = "".join(pick.choice("aabé") for _ in range(length))
            for _ in range(6):
                words.add(word)
                i, kind = pick.randrange(len(word)), pick.randrange(3)
                word = word[:i] + ("" if kind == 0 else pick.choice("abéz")) + word[i + (kind != 1) :]
    counts = {w: pick.choice([1, 3, 4, 6, 7, 13, 28, 60]) for w in words}
    each = [w.upper() if w.isascii() and pick.random() < 0.3 else w for w, n in counts.items() for _ in range(n)]
    pick.shuffle(each)
    rows = [(i, " 1".join(each[i::40]), "x") for i in range(40)] + [(-1, None, "x"), (-2, "", None), (-3, "É ?", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")

    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in kept if _is_near(w, v)] for w in kept}
    best = {w: min(v, key=lambda x: (-kept[x], x.encode())) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if kept[b] >= 2 * kept[w]}

    def root(w):
        return root(form[w]) if w in form else w

    expected = {(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}
    found = spelling_variants.spelling_variants(docs).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert any(root(w) != f for w, f in form.items()), "some chain has two steps"


def _runs(words):
    """Every maximal run, by trying all periods."""
    found, n = [], len(words)
    for period in range(1, n // 2 + 1):
        i = 0
        while i + period < n:
            end = i
            while end + period < n and words[end] == words[end + period]:
                end += 1
            size = end - i + period
            part = words[i : i + size]
            smaller = any(part[q:] == part[: size - q] for q in range(1, period))
            if size >= max(12, 2 * period) and not smaller:
                found.append((i, size, period))
            i = max(end, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force(spark):
    pick, texts = random.Random(8), []
    for _ in range(300):
        words = [pick.choice("ab cd é A a".split()[: pick.choice([1, 2, 5])]) for _ in range(pick.choice([3, 12, 30, 70]))]
        if pick.random() < 0.6:
            start, period = pick.randrange(len(words)), pick.randint(1, 9)
            words = [w if i < start else words[min(start + (i - start) % period, i)] for i, w in enumerate(words)]
        texts.append(pick.choice([" ", "\n", " \t"]).join(words))
    texts += [None, "", " \n", texts[0], "la " * 20_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = {r.row.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts[:-1]):
        words = (text or "").split()
        runs = _runs(words)
        gone = {k for start, size, period in runs for k in range(start + period, start + size)}
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed_text == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert found[i].n_words == len(words)
    assert [tuple(r) for r in found[len(texts) - 1].runs] == [(0, 20_000, 1)]


def test_first_of_equally_long_runs_is_reported(spark):
    text = " ".join(["x y"] * 6 + ["stop"] + ["z"] * 12)
    row = run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 12, 2, 6000)


def _groups(vectors, cosine=0.9):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= cosine
    np.fill_diagonal(linked, False)
    root = np.arange(len(unit))
    for _ in range(len(unit)):
        least = np.minimum(root, np.where(linked, root, len(unit)).min(1))
        if np.array_equal(least, root):
            break
        root = least
    return linked.sum(1), root


@pytest.mark.parametrize("cell, block", [(1024, 2048), (8, 16)])
def test_near_embeddings(spark, monkeypatch, cell, block):
    """Large and small cells, whole and split into blocks, miss few links and add none."""
    monkeypatch.setattr(embedding_neighbours, "CELL", cell)
    monkeypatch.setattr(embedding_neighbours, "BLOCK", block)
    noise = np.random.default_rng(5)
    spread = noise.choice([0.05, 0.2, 0.33], 800)[:, None]
    vectors = np.repeat(noise.normal(size=(40, 16)), 20, 0) + noise.normal(size=(800, 16)) * spread
    vectors[300:420] = vectors[300] + noise.normal(size=(120, 16)) * 0.05
    vectors = np.concatenate([vectors, np.tile(vectors[3], (30, 1)), 2 * vectors[5:6]]).astype(np.float32)
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)]
    nan, infinite = float("nan"), float("inf")
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [nan] + [1.0] * 15, [infinite] * 16]
    rows += [(10_000 + i, v, 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_neighbours.near_embeddings(table).collect()}
    links, root = _groups(vectors.astype(float))
    assert len(found) == len(rows)
    assert all(found[i][0] <= n for i, n in enumerate(links.tolist()))
    assert sum(found[i][0] for i in range(len(links))) >= 0.97 * links.sum()
    assert np.mean([found[i][1] == r for i, r in enumerate(root.tolist())]) >= 0.97
    assert all(found[i] == (0, i) for i in range(10_000, 10_000 + len(odd)))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert spelling_variants.spelling_variants(docs).isEmpty()
    assert periodic_runs.collapse_runs(docs).isEmpty()
    assert embedding_neighbours.near_embeddings(vectors).isEmpty()
    assert Counter(run_digests(docs).columns)["doc_id"] == 1
