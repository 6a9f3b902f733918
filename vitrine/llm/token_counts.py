"""Token counts that follow edits without encoding whole documents again.

A document is split into pre-tokens, which the tokenizer encodes one by one. Their
lengths and token counts are the leaves of a segment tree. An edit re-splits the
text from the pre-token before it until the new boundaries meet the old ones, encodes
only those pre-tokens, and updates the sums on their way to the root.

Null texts count as empty. Positions are in code points of the text as the edits
before left it, and are clipped to it; null replacements delete. Edits are applied
by number; edits without a document are ignored, and rows that repeat an id all get
its edits. The edits of one document must fit in one row.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tokens import tokenizer_file

#: How the byte-level vocabulary splits text before encoding.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 64
#: A pre-token's end depends on this many characters after it.
AHEAD = 2


class Counter:
    """Tokens of single pre-tokens, remembered ``most`` at a time."""

    def __init__(self, path: str, most: int = 300_000):
        import regex
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pattern = regex.compile(PATTERN)
        self.most, self.known = most, {}

    def __call__(self, piece: str) -> int:
        if piece not in self.known:
            if len(self.known) > self.most:
                self.known.clear()
            self.known[piece] = len(self.encoding.encode_ordinary(piece))
        return self.known[piece]


class CountedText:
    """A text with the segment tree of its pre-tokens."""

    def __init__(self, text: str, counter: Counter):
        self.text, self.counter, self.encoded = text, counter, 0
        pieces = counter.pattern.findall(text)
        self._build([(len(p), counter(p)) for p in pieces])

    def _build(self, pieces: list[tuple[int, int]]) -> None:
        self.leaves = [pieces[i : i + LEAF] for i in range(0, len(pieces), LEAF)] or [[]]
        self.size = 1 << (len(self.leaves) - 1).bit_length()
        self.sums = [(0, 0)] * (2 * self.size)
        for i, leaf in enumerate(self.leaves):
            self.sums[self.size + i] = self._total(leaf)
        for node in range(self.size - 1, 0, -1):
            self._add_up(node)

    @staticmethod
    def _total(leaf: list[tuple[int, int]]) -> tuple[int, int]:
        return sum(n for n, _ in leaf), sum(t for _, t in leaf)

    def _add_up(self, node: int) -> None:
        (a, b), (c, d) = self.sums[2 * node], self.sums[2 * node + 1]
        self.sums[node] = a + c, b + d

    def _update(self, leaf: int) -> None:
        node = self.size + leaf
        self.sums[node] = self._total(self.leaves[leaf])
        while node > 1:
            node //= 2
            self._add_up(node)

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def _find(self, place: int) -> tuple[int, int, int]:
        """The first pre-token that ends after ``place``: leaf, number in it, start."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if start + self.sums[node][0] <= place:
                start += self.sums[node][0]
                node += 1
        leaf = min(node - self.size, len(self.leaves) - 1)
        if node - self.size > leaf:  # past the end
            start -= self.sums[self.size + leaf][0]
        for i, (n, _) in enumerate(self.leaves[leaf]):
            if start + n > place:
                return leaf, i, start
            start += n
        return leaf, len(self.leaves[leaf]), start

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to ``end``."""
        start = min(max(start, 0), len(self.text))
        end = min(max(end, start), len(self.text))
        leaf, first, old = self._find(max(start - AHEAD, 0)) if self.text else (0, 0, 0)
        self.text = self.text[:start] + new + self.text[end:]
        moved, at, made = len(new) - (end - start), old, []
        last, skip = leaf, first
        while True:
            # Walk the old boundaries up to the new one; behind the edit, equal ones end the work.
            while last < len(self.leaves) and (old < end or old + moved < at):
                if skip < len(self.leaves[last]):
                    old += self.leaves[last][skip][0]
                    skip += 1
                else:
                    last, skip = last + 1, 0
            if old >= end and old + moved == at:
                break
            piece = self.counter.pattern.match(self.text, at).group()
            made.append((len(piece), self.counter(piece)))
            at += len(piece)
        self.encoded += len(made)
        rest = self.leaves[last][skip:] if last < len(self.leaves) else []
        last = min(last, len(self.leaves) - 1)
        self.leaves[leaf] = self.leaves[leaf][:first] + made + rest
        for i in range(leaf + 1, last + 1):
            self.leaves[i] = []
        if len(self.leaves[leaf]) > 8 * LEAF:
            self._build([p for one in self.leaves for p in one])
        else:
            for i in range(leaf, last + 1):
                self._update(i)


def _counts(path: str):
    """Arrow batches (doc_id, text, edits) to the counts before and after the edits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(path)
        for batch in batches:
            rows = []
            for text, edits in zip(batch.column("text"), batch.column("edits")):
                counted, edits = CountedText(text.as_py() or "", counter), edits.as_py() or []
                before = counted.tokens
                for edit in edits:
                    counted.edit(edit["start"] or 0, edit["end"] or 0, edit["new"] or "")
                rows.append((len(edits), before, counted.tokens, counted.encoded))
            made = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)]
            names = ["doc_id", "n_edits", "tokens_before", "tokens_after", "n_encoded_again"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *made], names=names)

    return run


def count_edited(
    docs: DataFrame, edits: DataFrame, doc_id: str = "doc_id", text: str = "text", vocabulary: str | None = None
) -> DataFrame:
    """Token counts of all documents before and after their edits.

    ``edits``: ``doc_id``, ``number``, ``start``, ``end`` and ``new`` (the text that
    replaces start to end). ``vocabulary``: a file of ranks. Returns ``doc_id``,
    ``n_edits``, ``tokens_before``, ``tokens_after`` and ``n_encoded_again``, the
    pre-tokens that the edits made it encode.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    grouped = edits.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("number", "start", "end", "new"))).alias("edits")
    )
    kind = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_edits long, tokens_before long, tokens_after long, n_encoded_again long"
    path = vocabulary or tokenizer_file("byte_bpe_50k.tiktoken")
    return source.join(grouped, "doc_id", "left").mapInArrow(_counts(path), schema)
