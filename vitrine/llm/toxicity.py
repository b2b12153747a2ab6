"""Toxicity scoring of texts that may hide their words.

Writers disguise words by leetspeak, spacing and repetition. Such runs become a lattice
of the letters they may stand for; Viterbi decoding under a character language model of
the corpus restores the likeliest spelling. A naive Bayes lexicon, learned from labelled
documents after the same restoration, scores the restored text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import texts_of
from vitrine.session import Stash

# Letters that a digit or sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou"}
SIGNS = re.escape("".join(LOOKALIKES))
WORD = re.compile(r"[^\W\d_]+")
SIGN = re.compile(f"[{SIGNS}]")
# Words with look-alikes among letters; equal neighbours; and three or more letters or look-alikes set apart.
WITH_SIGNS = re.compile(rf"(?<![\w{SIGNS}])(?=[\w{SIGNS}]*[^\W\d_][{SIGNS}]|[{SIGNS}]+[^\W\d_])[\w{SIGNS}]+")
DOUBLED = re.compile(r"(.)\1")
REPEATED = re.compile(r"(.)\1{3,}")
SET_APART = re.compile(rf"(?<!\w)(?:[^\W_]|[{SIGNS}])(?:[ .\-_*](?:[^\W_]|[{SIGNS}])){{2,}}(?!\w)")
STEM = 5  # letters that related words share
LONGEST = 40  # characters of a disguised run that is remembered
MOST_ENDS = 30  # final signs that may belong to a word
CODES = 1 << 21
STRETCH = 1 << 20  # characters counted at once
BLANKS = np.array([32, 32], np.int64)
# Blank, a-z and the accented letters below 256, numbered from 0: their counts fit a small array.
COMMON = np.array([32, *range(97, 123), *range(0xC0, 0x100)], np.int64)
PLACE = np.zeros(256, np.int64)
PLACE[COMMON] = np.arange(len(COMMON))


def _codes(text: str) -> np.ndarray:
    """Lower-cased characters as code points; everything but letters is 32, a blank."""
    raw = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    letter = (raw >= 97) & ((raw <= 122) | (raw >= 0xC0))
    return np.where(letter, raw, 32)


def _stretches(texts: Iterator[str]) -> Iterator[np.ndarray]:
    """Codes of all texts, each between blanks, in stretches of bounded length; each goes on with the last two codes before it."""
    held, size = [BLANKS], 0
    for text in texts:
        for lo in range(0, max(1, len(text)), STRETCH):
            held.append(_codes(text[lo:lo + STRETCH]))
            size += len(held[-1])
            if size >= STRETCH:
                whole = np.concatenate(held)
                yield whole
                held, size = [whole[-2:]], 0
        held.append(BLANKS)
    yield np.concatenate(held)


def count_characters(docs: DataFrame) -> DataFrame:
    """Counts of three letters in a row (words padded by blanks) over all texts: gram, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        dense = np.zeros(1 << 21, np.int64)
        for c in _stretches(t.as_py() for b in batches for t in b["text"] if t.is_valid):
            a, m, z = c[:-2], c[1:-1], c[2:]
            small = (a < 256) & (m < 256) & (z < 256)
            dense += np.bincount((PLACE[a[small]] << 14) + (PLACE[m[small]] << 7) + PLACE[z[small]], minlength=len(dense))
            rest, n = np.unique((a[~small] << 42) + (m[~small] << 21) + z[~small], return_counts=True)
            total.update(dict(zip(rest.tolist(), n.tolist())))
        k = np.flatnonzero(dense)
        grams = np.concatenate([(COMMON[k >> 14] << 42) + COMMON[k >> 7 & 127] * CODES + COMMON[k & 127], np.fromiter(total, np.int64, len(total))])
        yield pa.RecordBatch.from_pydict({"gram": grams, "n": np.concatenate([dense[k], np.fromiter(total.values(), np.int64, len(total))])})

    return texts_of(docs).select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def disguised(low: str, words: set[str]) -> Iterator[tuple[str, bool]]:
    """Runs of a lower-cased text with these words that may hide others, and whether a run may hold several."""
    if SIGN.search(low):
        yield from ((m[0], False) for m in WITH_SIGNS.finditer(low))
    yield from ((w, False) for w in words if DOUBLED.search(w))
    for m in SET_APART.finditer(low):
        run = m[0][::2]
        if any(map(str.isalpha, run)):
            yield run, True
            # As one word, with or without a one-letter word on either side.
            yield from ((x, False) for x in (run, run[1:], run[:-1], run[1:-1]) if len(x) > 2)


class CharacterModel:
    """Smoothed log-probability of a letter after the two before it."""

    def __init__(self, grams: dict[int, int]):
        self.grams = grams
        self.contexts: Counter = Counter()
        for g, n in grams.items():
            self.contexts[g >> 21] += n

    def log_p(self, a: str, b: str, c: str) -> float:
        k = (ord(a) << 21) + ord(b)
        return math.log((self.grams.get((k << 21) + ord(c), 0) + 0.1) / (self.contexts.get(k, 0) + 4.0))


class Restorer:
    """Viterbi decoding of disguised runs; one run is decoded once per worker."""

    def __init__(self, model: CharacterModel):
        self.model = model
        self.log_p = lru_cache(100_000)(model.log_p)
        self._remembered = lru_cache(200_000)(self._decode)

    def __reduce__(self):
        return Restorer, (self.model,)

    def decode(self, run: str, breaks: bool = False) -> frozenset[str]:
        """The likeliest words behind a run. No word has more than three equal letters in a row, so longer repetitions say no more."""
        run = REPEATED.sub(r"\1\1\1", run)
        return (self._remembered if len(run) <= LONGEST else self._decode)(run, breaks)

    def _decode(self, run: str, breaks: bool) -> frozenset[str]:
        """Decode by character lattice and language model.

        Each step emits one letter that the character may stand for; a repeated character
        may also emit nothing, at a small cost. With `breaks`, a new word may start at any
        letter. Final signs may be letters or punctuation, so the word may end before each of them.
        """
        log_p, found = self.log_p, set()
        # Texts are chains (text before, letter), so a long run costs no copies.
        states: dict[tuple[str, str], tuple[float, tuple | None]] = {(" ", " "): (0.0, None)}

        def settle() -> None:
            (_, chain), letters = max(states.items(), key=lambda x: x[1][0] + log_p(*x[0], " "))[1], []
            while chain:
                chain, c = chain
                letters.append(c)
            found.update("".join(reversed(letters)).split())

        previous, end = "", len(run.rstrip("".join(LOOKALIKES)))
        for i, char in enumerate(run):
            letters = LOOKALIKES.get(char, char if char.isalpha() else "")
            if 0 < end <= i < end + MOST_ENDS and char != previous and not breaks:
                settle()
            after: dict[tuple[str, str], tuple[float, tuple | None]] = {}
            for (a, b), (score, text) in states.items():
                moves = [((b, c), score + log_p(a, b, c), (text, c)) for c in letters]
                if breaks and b != " ":
                    rest = score + log_p(a, b, " ")
                    moves += [((" ", c), rest + log_p(b, " ", c), ((text, " "), c)) for c in letters]
                if char == previous or not letters:
                    moves.append(((a, b), score - 1.0, text))
                for key, s, t in moves:
                    if key not in after or s > after[key][0]:
                        after[key] = (s, t)
            states, previous = after, char
        settle()
        return frozenset(found)

    def words(self, text: str | None) -> set[str]:
        """The distinct words of a text and of its restored runs in lower case, and their stems (`stem*`)."""
        if not text:
            return set()
        low = text.lower()
        found = set(WORD.findall(low))
        for run, breaks in list(disguised(low, found)):
            found |= self.decode(run, breaks)
        return found | {w[:STEM] + "*" for w in found if len(w) > STEM}


def count_words(labelled: DataFrame, restorer: Restorer) -> DataFrame:
    """Documents of each label (toxic 0 or 1) that hold a restored word: word, toxic, n. The empty word counts documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for b in batches:
            for text, toxic in zip(b["text"], b["toxic"].to_pylist()):
                seen.update((w, toxic) for w in (restorer.words(text.as_py()) | {""}))
            if len(seen) > 300_000:
                yield out(seen)
                seen.clear()
        yield out(seen)

    def out(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in seen], pa.string()), pa.array([t for _, t in seen], pa.int32()), pa.array(seen.values(), pa.int64())], ["word", "toxic", "n"])

    return labelled.mapInArrow(count, "word string, toxic int, n long")


def lexicon(counts: DataFrame, least_precision: float = 0.9, most_words: int = 20_000) -> tuple[dict[str, float], float]:
    """Words that mark toxic documents with their log-odds, and the log-odds of a text without any.

    A word enters if at least that share of the documents with it are toxic and its excess there is
    more than chance would give one of so many words (log-likelihood ratio against their
    number). Of more than `most_words` the strongest stay, which bounds what every task receives.
    """
    toxic = F.col("toxic") == 1
    table = Stash(counts.sparkSession).put("word-counts", counts.groupBy("word").agg(
        F.sum(F.when(toxic, F.col("n")).otherwise(0)).alias("k1"), F.sum(F.when(toxic, 0).otherwise(F.col("n"))).alias("k0")))
    total, n_words = table.filter("word = ''").first(), table.count()
    if not total or not total["k1"] or not total["k0"]:
        return {}, -1.0
    n1, n0 = total["k1"], total["k0"]
    share = n1 / (n1 + n0)
    k1, k0 = F.col("k1"), F.col("k0")
    evidence = 2 * (k1 * F.log(k1 / ((k1 + k0) * F.lit(share))) + F.when(k0 > 0, k0 * F.log(k0 / ((k1 + k0) * F.lit(1 - share)))).otherwise(0))
    odds = F.log((k1 + 0.5) / (n1 + 1)) - F.log((k0 + 0.5) / (n0 + 1))
    least_odds = math.log(least_precision / (1 - least_precision)) - math.log(n1 / n0)
    rows = (table.filter((F.col("word") != "") & (k1 > 1)).select("*", odds.alias("odds"), evidence.alias("evidence"))
            .filter((F.col("odds") >= least_odds) & (F.col("evidence") >= 2 * math.log(n_words)))
            .orderBy(F.desc("evidence"), "word").limit(most_words).collect())
    absent = sum(math.log((1 - r["k1"] / (n1 + 1)) / (1 - r["k0"] / (n0 + 1))) for r in rows)
    return {r["word"]: r["odds"] for r in rows}, max(math.log(n1 / n0) + absent, -8.0)


def fit(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> tuple[Restorer, dict[str, float], float]:
    """Character model from all of `docs`; lexicon from the documents that `labels` (doc_id, toxic) names.

    The lexicon learns from about `most_labelled` of them, picked by hash, so their ids can go
    to every task and no other text moves. A document with several labels counts once, as toxic if any says so; null labels are ignored.
    """
    restorer = Restorer(CharacterModel({r["gram"]: r["n"] for r in count_characters(docs).toLocalIterator()}))
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = most_labelled / max(1, known.count())
    known = F.broadcast(known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, share))))
    # Copies of one text say no more than one of them.
    labelled = (texts_of(docs).join(known, "doc_id")
                .groupBy(F.xxhash64("text").alias("h")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")).select("text", "toxic"))
    return restorer, *lexicon(count_words(labelled, restorer))


def score(docs: DataFrame, restorer: Restorer, odds: dict[str, float], base: float) -> DataFrame:
    """Score every document: doc_id, score (0 to 1, higher is likelier toxic), n_marked (lexicon words found).

    Null and empty texts get the score of a text without any lexicon word.
    """
    marked = frozenset(odds)
    shared = docs.sparkSession.sparkContext.broadcast(restorer)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = shared.value
        for b in batches:
            hits = [marked & restorer.words(t.as_py()) for t in b["text"]]
            logits = [max(-30.0, min(30.0, base + math.fsum(odds[w] for w in h))) for h in hits]
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array([1 / (1 + math.exp(-x)) for x in logits], pa.float64()), pa.array(map(len, hits), pa.int64())], ["doc_id", "score", "n_marked"])

    return texts_of(docs).mapInArrow(rate, "doc_id long, score double, n_marked long")
