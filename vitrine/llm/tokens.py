"""Exact token ids of whole texts, looked up word by word.

The tokenizer splits at white space and drops it, so no token crosses a blank and
a text's ids are its blank-separated chunks' ids joined. Each worker encodes a chunk
once and keeps its ids; most of a corpus is then dictionary lookups.
"""

from __future__ import annotations

import os
from functools import cached_property
from string import punctuation

import numpy as np


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a public tokenizer file; the folder defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Ids (unsigned 32-bit, little-endian, as bytes) of chunks between blanks.

    About twice `max_chunks` chunks are remembered; the bound costs time and never changes a result.
    A job broadcasts its encoder: only the path travels, each worker loads the tokenizer when it first
    needs it, keeps it and its memory between the job's tasks, and drops both when the next job starts.
    """

    def __init__(self, path: str, max_chunks: int = 300_000):
        self._path, self._max = path, max_chunks
        self._known: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}  # what was known before the last time the memory was full

    def __reduce__(self) -> tuple:
        return WordEncoder, (self._path, self._max)

    @cached_property
    def _tokenizer(self):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self._path)

    @cached_property
    def _ends_word(self) -> np.ndarray:
        vocab = self._tokenizer.get_vocab()
        ends = np.zeros(max(vocab.values(), default=0) + 1, dtype=bool)
        ends[[i for piece, i in vocab.items() if piece.endswith("</w>")]] = True
        return ends

    @staticmethod
    def chunks(text: str | None) -> list[str]:
        """What stands between blanks. The tokenizer ignores case but for special strings, so fewer chunks differ in lower case."""
        if not text:
            return []
        if "<|" not in text and "Σ" not in text and "İ" not in text:
            text = text.lower()
        return text.replace("\n", " ").split(" ")

    def encode(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk of one text."""
        return self.encode_texts([chunks])[0]

    def encode_texts(self, texts: list[list[str]]) -> list[list[bytes]]:
        """The ids of each chunk of several texts; what is new in them is encoded together."""
        if len(self._known) > self._max:
            self._old, self._known = self._known, {}
        found = [list(map(self._known.get, chunks)) for chunks in texts]
        gaps = [[i for i, ids in enumerate(row) if ids is None] for row in found]
        self._learn({chunks[i] for chunks, row in zip(texts, gaps) for i in row})
        for chunks, ids, row in zip(texts, found, gaps):
            for i in row:
                ids[i] = self._known[chunks[i]]
        return found

    def _learn(self, new: set[str]) -> None:
        known, old = self._known, self._old
        words, other = [], []
        closed: list[tuple[str, str]] = []  # a word with punctuation behind it, and the word
        for c in new:
            if c in old:
                known[c] = old[c]
            elif c.isalpha():
                words.append(c)
            elif (word := c.rstrip(punctuation)).isalpha():
                closed.append((c, word))
            else:
                other.append(c)
        parts = []
        for c in {part for c, word in closed for part in (word, c[len(word):])}:
            if c in old:
                known[c] = old[c]
            elif c not in known and c not in new:
                parts.append(c)
        self._learn_words(words + [c for c in parts if c.isalpha()])
        self._learn_each(other + [c for c in parts if not c.isalpha()])
        for c, word in closed:
            known[c] = known[word] + known[c[len(word):]]

    def _learn_words(self, words: list[str]) -> None:
        """Words of letters only: encode many in one text and cut the ids after each word's last token."""
        for lo in range(0, len(words), 1000):
            part = words[lo:lo + 1000]
            ids = np.array(self._tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, dtype="<u4")
            cuts = np.flatnonzero(self._ends_word[ids]) + 1
            if len(cuts) == len(part):
                raw, start = ids.tobytes(), 0
                for w, end in zip(part, (cuts * 4).tolist()):
                    self._known[w] = raw[start:end]
                    start = end
            else:  # a letter that the tokenizer's own tables do not know as one
                self._learn_each(part)

    def _learn_each(self, texts: list[str]) -> None:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False) if texts else []
        self._known.update((t, np.array(e.ids, dtype="<u4").tobytes()) for t, e in zip(texts, found))
