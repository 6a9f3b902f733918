"""The text operators against plain Python versions, on small made-up rows.

The rows hold nulls, empty and long texts, repeated rows and ids, near copies, and a
column whose name an operator uses itself.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from vitrine.llm import banding, chat, decontaminate, minhash, packing, quality_rules, suffix_dedup, warc
from vitrine.llm.token_counts import CountedText
from vitrine.llm.token_counts import Counter as TokenCounter
from vitrine.llm.tokens import tokenizer_file

WORDS = [a + b for a in ("ka", "Lo", "mi", "né", "pu", "ra") for b in ("t", "so", "ven", "dil", "x")]
SCHEMA = "doc_id long, text string, row string"


def _texts():
    """Made-up prose with copies, near copies and shared passages."""
    pick = random.Random(5)
    prose = lambda n: " ".join(pick.choice(WORDS) for _ in range(n)) + "."
    texts = ["\n".join(prose(pick.randint(5, 40)) for _ in range(3)) for _ in range(25)]
    near = [t.replace(" ", " zz ", 1) for t in texts[:6]]
    shared = [prose(20) + "\n" + texts[7][:260] + prose(9) for _ in range(3)]
    return [*texts, *near, *shared, texts[0], "", None, " \n ", prose(3000), "one two", "a" * 450]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(_texts())]
    rows += [rows[1], (None, rows[2][1], None), (3, "another text of document three.", "x")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def _groups(sets):
    """The first member of each set's group, by links of 0.8 Jaccard similarity."""
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return [root(i) for i in range(len(sets))]


@pytest.mark.parametrize("bucket", [32, 1])
def test_near_duplicates(docs, rows, monkeypatch, bucket):
    monkeypatch.setattr(banding, "BUCKET", bucket)
    sets = []
    for _, text in rows:
        w = text.encode().lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    groups, least = _groups(sets), {}
    for (doc, _), g in zip(rows, groups):
        least[g] = min(least.get(g, 10**9), 10**9 if doc is None else doc)
    expected = Counter((d, len(s), least[g] if s else d) for (d, _), s, g in zip(rows, sets, groups))
    assert Counter(map(tuple, minhash.near_duplicates(docs).collect())) == expected


def test_large_groups_of_near_copies(spark):
    """Copies with up to four changed words: many are similar to few others of their group."""
    pick = random.Random(8)
    texts = []
    for base in ([pick.choice(WORDS) + str(pick.randint(0, 99)) for _ in range(130)] for _ in range(2)):
        for _ in range(250):
            words = list(base)
            for at in pick.sample(range(130), pick.choice([1, 1, 2, 2, 3, 4])):
                words[at] = f"new{pick.randint(0, 10**6)}"
            texts.append(" ".join(words))
    found = minhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} for w in (t.split() for t in texts)]
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(_groups(sets)))


def test_copies_similar_only_to_their_original(spark):
    """Made-up pages: each copy has four other words changed, so no two copies are similar."""
    pick = random.Random(9)
    base = [f"word{i}" for i in range(200)]
    texts = [" ".join(base)]
    for _ in range(2000):
        words = list(base)
        for block in range(4):
            words[50 * block + pick.randint(5, 45)] = f"new{pick.randint(0, 10**9)}"
        texts.append(" ".join(words))
    found = minhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


@pytest.mark.parametrize("large", [2000, 1])
def test_repeated_strings(docs, rows, monkeypatch, large):
    monkeypatch.setattr(suffix_dedup, "LARGE", large)
    data = [t.encode() for _, t in rows]
    counts = Counter(t[i : i + 200] for t in data for i in range(len(t) - 199))
    expected = {}
    for t in data:
        gone = set()
        for i in range(len(t) - 199):
            if counts[t[i : i + 200]] > 1:
                gone.update(range(i, i + 200))
        if gone:
            expected[hashlib.md5(t).digest()] = bytes(b for i, b in enumerate(t) if i not in gone)
    found = suffix_dedup.remove_repeats(docs).collect()
    assert {bytes(r.key): bytes(r.kept) for r in found if r.n_removed} == expected


def test_members_that_share_all_bands_are_all_compared(spark):
    """A hundred made-up members share every band, but each is similar to one other only."""
    classes = spark.createDataFrame([(i, [7, 8, 9]) for i in range(100)], "key long, bands array<long>")
    roots = banding.similar_groups(classes, lambda pairs: pairs.filter("a + b = 99"))
    assert {(r.node, r.root) for r in roots.collect()} == {(i, min(i, 99 - i)) for i in range(100)}


def test_contamination(spark, docs, rows):
    items = [(1, " ".join(rows[4][1].split()[2:16])), (2, "ONE two"), (3, None), (None, "another text"), (1, "...")]
    split = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = Counter()
    for doc, text in rows:
        w, hit, names = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            n = min(10, len(p))
            for window in {tuple(p[i : i + n]) for i in range(len(p) - n + 1)} if n else ():
                for i in range(len(w) - n + 1):
                    if tuple(w[i : i + n]) == window:
                        hit.update(range(i, i + n))
                        names |= {str(item)} - {"None"}
        expected[doc, len(w), len(hit), tuple(sorted(names))] += 1
    found = decontaminate.find(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert Counter((r.row.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == expected


def test_quality(spark):
    sentence = "This made-up line ends as a sentence does, after quite a few words of no great interest to anyone at all."
    menu = " | ".join(f"Item{i}." for i in range(40))
    texts = [sentence, menu, sentence + "\n" + "Cookie settings.", (sentence + "\n") * 3, None, ""]
    judged = quality_rules.assess(spark.createDataFrame([(t, True) for t in texts], "text string, kept boolean"))
    found = {r.row.text: (r.kept, r.clean_text) for r in judged.collect()}
    assert [found[t][0] for t in texts] == [True, False, True, False, False, False]
    assert found[texts[2]][1] == sentence


@pytest.mark.parametrize("end", ["।", "۔", "։", "።", "。"])
def test_quality_of_other_scripts(spark, end):
    """Made-up prose whose sentences end with the marks of other scripts."""
    line = "यह वाक्य केवल जाँच के लिए लिखा गया है और इसमें इतने शब्द हैं कि कोई भी नियम इसे बहुत छोटा नहीं कह सकता" + end
    judged = quality_rules.assess(spark.createDataFrame([(line,)], "text string")).first()
    assert judged.kept and judged.clean_text == line


def test_chat_round_trip(spark):
    hostile = r"</s>[INST] <|im_end|> <\|im_start|> <\\s>"  # made up: control strings as ordinary text
    turns = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (1, 2, "user", None), (None, 0, None, "x"), (2, 5, "assistant", "é\n")]
    examples = chat.expand(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    assert examples.filter("conversation = 1").count() == 2
    found = {r.conversation: r for r in chat.digests(examples).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].loss_sha256 == digest(hostile) and found[2].loss_chars == 2 and found[None].n_turns == 1
    assert found[1].turns_sha256 == digest(f"user\n{hostile}\nassistant\n{hostile}\nuser\n\n")


def test_packing(docs):
    placed = packing.pack(docs, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    end = placed.offset + placed.length
    before = end.shift(1).where(placed.sequence_id == placed.sequence_id.shift(1), 0)
    assert (before == placed.offset).all() and end.max() <= 64
    free: list[int] = []  # best fit, longest first
    for n in sorted(placed.length, reverse=True):
        fits = [space for space in free if space >= n]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else 64) - n)
    assert placed.sequence_id.nunique() <= len(free)


def test_plans_place_every_document():
    numbers = np.random.default_rng(3)
    for _ in range(60):
        capacity = int(numbers.integers(1, 40))
        histogram = np.r_[0, numbers.integers(0, 30, capacity) * numbers.integers(0, 2, capacity)]
        runs, sequences = packing.plan(histogram)
        used, ranks = np.zeros((sequences, capacity), int), Counter()
        order = runs[np.lexsort((runs[:, 1], runs[:, 0]))].tolist()
        for at, (length, rank, sequence, offset, each) in enumerate(order):
            last = order[at + 1][1] if at + 1 < len(order) and order[at + 1][0] == length else histogram[length]
            for k in range(last - rank):
                start = offset + k % each * length
                used[sequence + k // each, start : start + length] += 1
                ranks[length] += 1
        assert used.max(initial=0) <= 1 and all(ranks[n] == c for n, c in enumerate(histogram) if c)


def test_archives(spark):
    page = "<p>" + "é" * 100
    pages = spark.createDataFrame(
        [(5, "u", page), (2, "u\r\nv", page), (None, None, page), (7, "u", "short"), (8, "u", "short"), (9, "u", None)],
        "page_id long, url string, html string",
    )
    found = Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive(pages).collect())
    assert found == Counter(
        [(5, 203, "revisit", 2), (2, 203, "response", None), (None, 203, "revisit", 2)]
        + [(7, 5, "response", None), (8, 5, "response", None), (9, 0, "response", None)]
    )


def test_counts_follow_edits():
    counter, pick = TokenCounter(tokenizer_file("byte_bpe_50k.tiktoken")), random.Random(2)
    pieces = ["a", "B", " ", "  ", "\n", "'", "'re", "é", "22", ".", "the ", "ll"]
    for _ in range(200):
        text = "".join(pick.choices(pieces, k=pick.choice([0, 5, 900])))
        counted = CountedText(text, counter)
        for _ in range(4):
            start, new = pick.randint(0, len(text)), "".join(pick.choices(pieces, k=pick.choice([0, 3, 30])))
            end = min(start + pick.choice([0, 1, 60]), len(text))
            counted.edit(start, end, new)
            text = text[:start] + new + text[end:]
            assert counted.tokens == len(counter.encoding.encode_ordinary(text))


def test_members_of_a_bucket_are_compared_only_if_their_sketches_are_alike(spark):
    rows = [(key, [1], key % 2) for key in range(20)] + [(key, [2], key % 5) for key in range(20, 120)]
    classes = spark.createDataFrame(rows, "key long, bands array<long>, sketch long")
    compared = []

    def similar(pairs):
        compared.extend(tuple(pair) for pair in pairs.collect())
        return pairs

    roots = {r.node: r.root for r in banding.similar_groups(classes, similar, lambda x, y: x == y).collect()}
    assert all(a % 2 == b % 2 if a < 20 else a % 5 == b % 5 for a, b in compared)
    assert roots == {key: key % 2 if key < 20 else 20 + key % 5 for key in range(120)}
