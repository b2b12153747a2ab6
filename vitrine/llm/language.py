"""Language identification by segmentation-marginalised unigrams.

Every language has a probability for each piece of one fixed public vocabulary. A
word's likelihood is the sum over all its segmentations into pieces, found by the
forward algorithm; a document's is the product over its words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import texts_of

WORD = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
START = "▁"
SMOOTHING = 0.05
UNSEEN_CHARACTER = 1e-9
WORDS_HELD = 100_000
DOCUMENTS_AT_ONCE = 200


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case. The pattern takes signs such as ½ or ² for letters too; runs of these alone are no words."""
    return [w for w in WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))] if text else []


def count_pieces(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Piece counts per language over all documents that have a text and a language: lang, piece, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path)
        words: dict[str, Counter] = defaultdict(Counter)
        totals: dict[str, np.ndarray] = {}

        def settle() -> None:
            for lang, seen in words.items():
                found = processor.encode(list(seen), num_threads=1)
                ids = np.fromiter((i for x in found for i in x), np.int64)
                weights = np.repeat(np.fromiter(seen.values(), np.float64, len(seen)), [len(x) for x in found])
                totals[lang] = totals.get(lang, 0) + np.bincount(ids, weights, processor.get_piece_size())
            words.clear()

        for b in batches:
            for lang, text in zip(b["lang"].to_pylist(), b["text"]):
                words[lang].update(words_of(text.as_py()))
            if sum(map(len, words.values())) > WORDS_HELD:
                settle()
        settle()
        for lang, n in totals.items():
            ids = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(ids), "piece": [processor.id_to_piece(i) for i in ids.tolist()], "n": n[ids]})

    known = docs.select(F.col("lang").cast("string"), F.col("text").cast("string")).dropna()
    counts = known.mapInArrow(count, "lang string, piece string, n double")
    return counts.groupBy("lang", "piece").agg(F.sum("n").alias("n"))


class PieceModel:
    """Piece probabilities of each language as a trie, and a memory of the words scored so far."""

    def __init__(self, counts: pd.DataFrame, max_words: int = 150_000):
        self.langs = sorted(counts["lang"].unique())
        table = counts.pivot_table(index="piece", columns="lang", values="n", aggfunc="sum", fill_value=0.0).reindex(columns=self.langs)
        table = table[~table.index.str.startswith("<")]
        chances = (table.to_numpy(float) + SMOOTHING) / (table.to_numpy(float).sum(0) + SMOOTHING * len(table))
        self.longest = max(map(len, table.index), default=1)
        self._max = max_words
        # State 0 leads nowhere and state 1 is the root; `chance` of a state that is no piece is 0.
        self.letters = np.array(sorted({ord(c) for piece in table.index for c in piece} | {ord(START)}), np.int64)
        states = {"": 1}
        for piece in table.index:
            for k in range(1, len(piece) + 1):
                states.setdefault(piece[:k], len(states) + 1)
        self.next = np.zeros((len(states) + 1, len(self.letters) + 1), np.int32)  # last column: any other letter
        for prefix, state in states.items():
            if prefix:
                self.next[states[prefix[:-1]], np.searchsorted(self.letters, ord(prefix[-1]))] = state
        self.chance = np.zeros((len(states) + 1, len(self.langs)))
        self.chance[[states[p] for p in table.index]] = chances

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_rows", "_known")}

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word in each language: the forward algorithm over all segmentations.

        Words of one length advance together. Each step scales the likelihoods, so
        that long words stay within range.
        """
        out, by_length = np.empty((len(words), len(self.langs))), defaultdict(list)
        for i, w in enumerate(words):
            by_length[len(w)].append(i)
        for length, rows in by_length.items():
            text = "".join(START + words[i] for i in rows)
            codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").reshape(len(rows), length + 1)
            letters = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
            letters[self.letters[letters] != codes] = len(self.letters)
            out[rows] = self._forward(letters)
        return out

    def _forward(self, letters: np.ndarray) -> np.ndarray:
        n, length = letters.shape
        ahead = np.zeros((self.longest + 1, n, len(self.langs)))  # likelihood of reaching each of the next positions
        ahead[0], log_scale = 1.0, np.zeros((n, len(self.langs)))
        for i in range(length):
            here, state = ahead[0], np.ones(n, np.int32)
            for k in range(min(self.longest, length - i)):
                state = self.next[state, letters[:, i + k]]
                chance = self.chance[state]
                if k == 0:
                    chance = np.where(chance > 0, chance, UNSEEN_CHARACTER)
                elif not state.any():
                    break
                ahead[k + 1] += here * chance
            ahead = np.concatenate([ahead[1:], np.zeros_like(ahead[:1])])
            log_scale += np.log(ahead[0])
            ahead /= ahead[0].copy()
        return log_scale

    def learn(self, words: set[str]) -> None:
        """Remember the scores of words; beyond `max_words` the memory starts afresh."""
        if not hasattr(self, "_rows") or len(self._rows) + len(words) > self._max:
            self._rows, self._known = {}, np.empty((1024, len(self.langs)))
        new = [w for w in words if w not in self._rows]
        first = len(self._rows)
        self._rows.update(zip(new, range(first, first + len(new))))
        if len(self._rows) > len(self._known):
            self._known = np.concatenate([self._known[:first], np.empty((2 * len(self._rows), len(self.langs)))])
        self._known[first:first + len(new)] = self.score_words(new)

    def documents(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Log-likelihood of each document's words in each language."""
        rows = getattr(self, "_rows", {})
        if any(w not in rows for words in texts for w in words):
            self.learn({w for words in texts for w in words})
        return [self._known[list(map(self._rows.__getitem__, words))].sum(0) for words in texts]


def fit(docs: DataFrame, vocabulary_path: str) -> PieceModel:
    """Learn piece probabilities from the labelled documents.

    The driver receives at most one number per language and piece of the fixed vocabulary.
    """
    return PieceModel(count_pieces(docs, vocabulary_path).toPandas())


def identify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Predict each document's language: doc_id, lang_pred, score, letters, fit.

    The score is the posterior of the predicted language under equal priors. A text that
    is null or has no letter is `und` with score 0, as is every text if nothing was
    learned. Ties go to the first language in alphabetical order. `fit` is the log-likelihood per
    letter in the predicted language; unlike the score it is low for a language that was not learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a worker keeps it, and its memory of words, between tasks

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in (b.slice(i, DOCUMENTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, DOCUMENTS_AT_ONCE)):
            texts = [words_of(t) for t in part["text"].to_pylist()]
            langs, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            letters, fits = [sum(map(len, words)) for words in texts], [0.0] * len(texts)
            known = [i for i, words in enumerate(texts) if words and model.langs]
            for i, fit in zip(known, model.documents([texts[i] for i in known])):
                best = int(fit.argmax())
                langs[i], scores[i] = model.langs[best], float(1 / np.exp(fit - fit[best]).sum())
                fits[i] = float(fit[best]) / letters[i]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(letters, pa.int64()), pa.array(fits, pa.float64())],
                                             ["doc_id", "lang_pred", "score", "letters", "fit"])

    return texts_of(docs).mapInArrow(predict, "doc_id long, lang_pred string, score double, letters long, fit double")


def foreign(found: DataFrame, labelled: DataFrame, spreads: float = 20.0) -> DataFrame:
    """Rows of `found` whose text fits its predicted language far worse than documents that `labelled` (doc_id, lang) names.

    The floor is per language: the median fit less `spreads` times the distance to the lowest
    twentieth, wider for short texts, whose fit varies more. It lies far out because clean texts
    that mix known languages or repeat words fit badly too; a few wrong labels do not move it.
    """
    size = F.sqrt(F.least("letters", F.lit(400)))
    own = found.join(labelled.select("doc_id", F.col("lang").alias("lang_pred")), ["doc_id", "lang_pred"])
    middle = {r["lang_pred"]: r["m"] for r in own.groupBy("lang_pred").agg(F.percentile_approx("fit", 0.5, 10_000).alias("m")).collect()}
    off = F.lit(None).cast("double")
    for lang, m in middle.items():
        off = F.when(F.col("lang_pred") == lang, (F.col("fit") - m) * size).otherwise(off)
    low = {r["lang_pred"]: r["q"] for r in own.groupBy("lang_pred").agg(F.percentile_approx(off, 0.05, 10_000).alias("q")).collect()}
    floor = F.lit(None).cast("double")
    for lang, q in low.items():
        floor = F.when(F.col("lang_pred") == lang, spreads * min(q, -0.5)).otherwise(floor)
    return found.filter(off < floor)
