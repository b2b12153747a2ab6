"""Fill-in-the-middle examples: cut a document at two lines and move the middle to its end.

To find where line k ends, a text is cut into chunks at places that its own content sets (a rolling
hash of the last bytes). Copies and shared passages thus give the same chunks, whatever stands
before them. What a worker once learnt about a chunk (line ends and characters) it keeps under the
chunk's bytes; adding up those counts leads to the chunk that holds a cut, and to its place there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import texts_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
WINDOW = 16  # bytes that the rolling hash sees
LEAST, MOST = 512, 16_384  # bytes of a chunk; a text's last one may be shorter
CUT_BITS = np.uint32(0x7FF << 13)  # a place where these bits of the hash are zero may end a chunk
BLOCK = 1 << 20
_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)
OUTPUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def _candidates(data: np.ndarray) -> np.ndarray:
    """Places (number of bytes before them) where the hash of the last WINDOW bytes allows a cut."""
    found = []
    for lo in range(0, len(data), BLOCK):
        ahead = min(lo, WINDOW - 1)
        h = _GEAR[data[lo - ahead:lo + BLOCK]]
        step = 1
        while step < WINDOW:  # after each step, h covers twice as many bytes
            h[step:] += h[:-step] << np.uint32(step)
            step *= 2
        found.append(np.flatnonzero(h[ahead:] & CUT_BITS == 0) + lo + 1)
    return np.concatenate(found) if found else np.empty(0, np.int64)


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end. Only the bytes near a place, and the chunk's size, decide on a cut."""
    ends, at, n = [], 0, len(text)
    candidates = _candidates(np.frombuffer(text, np.uint8))
    while n - at > LEAST:
        i = np.searchsorted(candidates, at + LEAST)
        at = min(at + MOST, int(candidates[i]) if i < len(candidates) else n, n)
        ends.append(at)
    if at < n:
        ends.append(n)
    return ends


class ChunkMemory:
    """Per chunk: where its lines end (bytes), the characters up to each of these places, and all its characters.

    A dictionary compares whole keys, so a chunk only meets what was learnt from equal bytes. About
    twice `max_bytes` of chunks are remembered; the bound costs time and never changes a result.
    """

    def __init__(self, max_bytes: int = 16 << 20):
        self._max, self._size = max_bytes, 0
        self._known: dict[bytes, tuple[np.ndarray, np.ndarray, int]] = {}
        self._old: dict[bytes, tuple[np.ndarray, np.ndarray, int]] = {}

    def summary(self, chunk: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        found = self._known.get(chunk)
        if found is None:
            found = self._old.get(chunk) or self._learn(chunk)
            self._size += len(chunk)
            if self._size > self._max:
                self._old, self._known, self._size = self._known, {}, len(chunk)
            self._known[chunk] = found
        return found

    @staticmethod
    def _learn(chunk: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        data = np.frombuffer(chunk, np.uint8)
        ends = np.flatnonzero(data == 10) + 1
        if chunk.isascii():
            return ends, ends, len(chunk)
        characters = np.cumsum((data & 0xC0) != 0x80)  # all bytes but those that continue a character
        return ends, characters[ends - 1], int(characters[-1])


class Lines:
    """The lines of one text, known by its chunks' summaries."""

    def __init__(self, text: bytes, memory: ChunkMemory):
        ends = chunk_ends(text)
        self._starts = [0, *ends]
        self._found = [memory.summary(text[a:b]) for a, b in zip(self._starts, ends)]
        self._breaks = np.cumsum([0, *(len(f[0]) for f in self._found)])
        self._characters = np.cumsum([0, *(f[2] for f in self._found)])
        self.count = int(self._breaks[-1]) + (bool(text) and not text.endswith(b"\n"))

    def end(self, k: int) -> tuple[int, int]:
        """Bytes and characters of the first k lines."""
        if k == 0:
            return 0, 0
        if k > self._breaks[-1]:  # the last line has no line break
            return self._starts[-1], int(self._characters[-1])
        i = int(np.searchsorted(self._breaks, k)) - 1
        ends, characters, _ = self._found[i]
        j = k - int(self._breaks[i]) - 1
        return self._starts[i] + int(ends[j]), int(self._characters[i]) + int(characters[j])


def rearranged(doc_id: int | None, text: str, memory: ChunkMemory, percent: int, spm_percent: int, seed: int) -> tuple:
    """One row of OUTPUT without its id."""
    raw = text.encode("utf-8", "surrogatepass")
    lines = Lines(raw, memory)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or h3 % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return lines.count, "plain", None, None, text
    (a, before), (b, upto) = (lines.end(k) for k in sorted((h1 % (lines.count + 1), h2 % (lines.count + 1))))
    prefix, middle, suffix = (part.decode("utf-8", "surrogatepass") for part in (raw[:a], raw[a:b], raw[b:]))
    if h4 % 100 < spm_percent:
        return lines.count, "spm", before, upto - before, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return lines.count, "psm", before, upto - before, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, percent: int = 100, spm_percent: int = 50, seed: int = 7) -> DataFrame:
    """Rearrange `percent` of the documents so that a model learns to fill in their middle.

    Returns doc_id, n (lines), form, prefix_chars, middle_chars and output. In form psm the output is
    <P>prefix<S>suffix<M>middle, in form spm (`spm_percent` of them) <S>suffix<P>prefix<M>middle, in form
    plain the text as it was. Cuts lie at line ends and hang on doc_id and `seed` alone. Empty texts, null
    ones (which count as empty) and those that hold a mark stay plain. Repeated rows give repeated
    results; a null doc_id counts as an empty one; other columns are ignored.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, types = ChunkMemory(), [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        names = [c.split()[0] for c in OUTPUT.split(", ")]
        for b in batches:
            found = [rearranged(i, t or "", memory, percent, spm_percent, seed) for i, t in zip(b["doc_id"].to_pylist(), b["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([b["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 5, types))], names)

    return texts_of(docs).mapInArrow(rows, OUTPUT)


def original_text(output: Column, form: Column) -> Column:
    """The text that an output was made from. Rearranged texts hold each mark once, so the marks part it."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    join = lambda *order: F.concat(*(F.get(parts, F.lit(i)) for i in order))
    return F.when(form == "psm", join(1, 3, 2)).when(form == "spm", join(2, 3, 1)).otherwise(output)
