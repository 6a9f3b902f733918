"""Token ids of texts by the lower-casing word tokenizer, one distinct word at a time."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The encoder of a vocabulary file, with the words it has learnt in earlier tasks of this process."""
    return WordTokens(path)


class WordTokens:
    """Ids of whole texts, as little-endian 32-bit numbers.

    The tokenizer drops white space and never merges across it, so a text's ids are those
    of its words in turn. It also lower-cases words and parts letters from punctuation, so a
    word of ASCII letters and the punctuation after it are encoded once each, in lower case.
    Both words and their parts are remembered, up to ``most_words`` and ``most_parts``.
    """

    LETTERS = re.compile(rb"([A-Za-z]+)([!-/:-@\[-`{-~]*)")

    def __init__(self, path: str, most_words: int = 300_000, most_parts: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.most_words, self.most_parts = most_words, most_parts
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[bytes, bytes] = {b"": b""}

    def _learn(self, words: set[bytes]) -> None:
        split = {}
        for w in words:
            found = self.LETTERS.fullmatch(w)
            split[w] = (found[1].lower(), found[2]) if found else (w, b"")
        new = list({part for pair in split.values() for part in pair if part not in self.parts})
        for i in range(0, len(new), 5000):
            few = new[i : i + 5000]
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in few], add_special_tokens=False)
            self.parts.update((w, array("I", e.ids).tobytes()) for w, e in zip(few, encoded))
        self.known.update((w, self.parts[a] + self.parts[b]) for w, (a, b) in split.items())
        if len(self.parts) > self.most_parts:
            self.parts = {b"": b""}

    def encode(self, text: str | None) -> bytes:
        words = (text or "").encode().split()
        new = {w for w in words if w not in self.known}
        if new:
            if len(self.known) > self.most_words:
                self.known.clear()
                new = set(words)
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))
