"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of one fixed, public vocabulary.
A word can be cut into pieces in many ways; the forward algorithm adds up the
probabilities of all of them, so no single segmentation has to be chosen. A
text's likelihood in a language is the product over its words, and the share of
the best language among all gives the score.

Piece probabilities are fitted by expectation maximisation on the words of a
bounded sample of documents per language.

Null texts and texts without a letter get ``und`` and score 0, as do all texts
when there is nothing to learn from. Repeated rows get equal predictions; extra
columns are ignored.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
MAX_WORD = 48
CACHED_WORDS = 400_000
LETTER = regex.compile(r"\p{L}")
# Scales a piece's probability by its length, so that long words don't underflow.
_PER_BYTE = 16.0
_ENDS = bytes(range(0x41)) + b"[\\]^_`{|}~\x7f"
_TO_SPACE = bytes.maketrans(_ENDS, b" " * len(_ENDS))


def words_of(text: str) -> list[bytes]:
    """Lower-case words without ASCII digits and punctuation, at most ``MAX_WORD`` bytes each.

    Longer runs without a space are cut into words of that length.
    """
    words = text.lower().encode("utf-8", "replace").translate(_TO_SPACE).split()
    if words and max(map(len, words)) > MAX_WORD:
        return [w[i : i + MAX_WORD] for w in words for i in range(0, len(w), MAX_WORD)]
    return words


class Pieces:
    """The vocabulary as an automaton that finds all pieces in a list of words."""

    def __init__(self, vocabulary: bytes):
        pieces = {base64.b64decode(line.split()[0]).decode("latin-1") for line in vocabulary.splitlines() if line}
        lower = {p for p in pieces if p.encode("latin-1").translate(_TO_SPACE).lower() == p.encode("latin-1")}
        usable = sorted(p for p in lower if " " not in p[1:]) + [chr(b) for b in range(256) if chr(b) not in lower]
        self.length = np.array([len(p) for p in usable])
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(usable):
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()

    def __len__(self) -> int:
        return len(self.length)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each occurrence's piece, and its start and end in the words laid side by side.

        A word takes up one place more than it has bytes; it starts with a space.
        """
        laid = "Ā".join(" " + w.decode("latin-1") for w in words)
        found = np.fromiter(chain.from_iterable(self.automaton.iter(laid)), np.int64).reshape(-1, 2)
        ends, pieces = found[:, 0] + 1, found[:, 1]
        return pieces, ends - self.length[pieces], ends


@lru_cache(maxsize=1)
def pieces_of(vocabulary: bytes) -> Pieces:
    """The automaton of a vocabulary file's content, built once in each process."""
    return Pieces(vocabulary)


def _steps(place: np.ndarray, within: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Occurrences by their place in the word: their indices in order of ``place``,
    where each distinct place begins among them, and these places."""
    order = np.lexsort((place, within))
    bounds = np.searchsorted(within[order], np.arange(within.max() + 2))
    for a, b in zip(bounds, bounds[1:]):
        if a < b:
            step = order[a:b]
            places = place[step]
            heads = np.concatenate([[0], np.flatnonzero(places[1:] != places[:-1]) + 1])
            yield step, heads, places[heads]


@dataclass
class Lattice:
    """All pieces of a batch of words, with where they start and end."""

    pieces: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    last: np.ndarray
    word: np.ndarray

    @classmethod
    def of(cls, words: list[bytes], vocabulary: Pieces) -> Lattice:
        pieces, start, end = vocabulary.find(words)
        sizes = np.array([len(w) + 1 for w in words])
        first = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        word = np.repeat(np.arange(len(words)), sizes + 1)[start]
        return cls(pieces, start, end, first, first + sizes, word)

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Summed probability of all segmentations up to each place (one column per language)."""
        sums = np.zeros((self.last[-1] + 1, weights.shape[1]))
        sums[self.first] = 1
        for step, heads, places in _steps(self.end, self.end - self.first[self.word]):
            sums[places] = np.add.reduceat(sums[self.start[step]] * weights[self.pieces[step]], heads)
        return sums

    def backward(self, weights: np.ndarray) -> np.ndarray:
        """Summed probability of all segmentations from each place to its word's end."""
        sums = np.zeros((self.last[-1] + 1, weights.shape[1]))
        sums[self.last] = 1
        for step, heads, places in _steps(self.start, self.last[self.word] - self.start):
            sums[places] = np.add.reduceat(sums[self.end[step]] * weights[self.pieces[step]], heads)
        return sums


def fit_pieces(counts: dict[bytes, int], vocabulary: Pieces, rounds: int = 4, smoothing: float = 0.1) -> np.ndarray:
    """Piece probabilities of one language by expectation maximisation on its words' counts."""
    lattice = Lattice.of(list(counts), vocabulary)
    times = np.array(list(counts.values()), float)
    scale = _PER_BYTE**vocabulary.length
    probability = np.full(len(vocabulary), 1 / len(vocabulary))
    for _ in range(rounds):
        weights = (probability * scale)[:, None]
        forward, backward = lattice.forward(weights)[:, 0], lattice.backward(weights)[:, 0]
        uses = forward[lattice.start] * weights[lattice.pieces, 0] * backward[lattice.end]
        uses *= (times / forward[lattice.last])[lattice.word]
        expected = np.bincount(lattice.pieces, uses, len(vocabulary)) + smoothing
        probability = expected / expected.sum()
    return probability


@dataclass
class LanguageModel:
    """Names of the languages and the logarithms of their piece probabilities (a column each)."""

    languages: list[str]
    log_probabilities: np.ndarray

    def word_scores(self, words: list[bytes], vocabulary: Pieces) -> np.ndarray:
        """Log likelihood of each word in each language."""
        lattice = Lattice.of(words, vocabulary)
        weights = np.exp(self.log_probabilities + np.log(_PER_BYTE) * vocabulary.length[:, None])
        sizes = (lattice.last - lattice.first)[:, None]
        return np.log(lattice.forward(weights)[lattice.last]) - np.log(_PER_BYTE) * sizes


def fit_language_model(
    docs: DataFrame, vocabulary: bytes, sample_documents: int = 400, id_column: str = "doc_id"
) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``sample_documents`` documents per language.

    The sample takes documents whose hashed id falls below a share that each
    language's count sets; nulls in either column are left out. The counts, a row
    per language, are broadcast, so texts stay where they are.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(id_column, "lang", "text")
    totals = known.groupBy(F.col("lang").alias("of_lang")).count()
    place = F.pmod(F.xxhash64(id_column), F.lit(1_000_003)) / 1_000_003
    sample = known.join(F.broadcast(totals), F.col("lang") == F.col("of_lang")).where(place < sample_documents / F.col("count"))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter((lang, w) for lang, text in zip(batch["lang"], batch["text"]) for w in words_of(text))
            yield pd.DataFrame([(lang, w, n) for (lang, w), n in counts.items()], columns=["lang", "word", "n"])

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counts = dict(zip(rows["word"].map(bytes), rows["n"]))
        return pd.DataFrame({"lang": [key[0]], "p": [np.log(fit_pieces(counts, pieces_of(shared.value)))]})

    words = sample.select("lang", "text").mapInPandas(count, "lang string, word binary, n long")
    fitted = (
        words.groupBy("lang", "word").agg(F.sum("n").alias("n"))
        .groupBy("lang").applyInPandas(fit, "lang string, p array<double>")
        .orderBy("lang").collect()
    )
    return LanguageModel([r["lang"] for r in fitted], np.array([r["p"] for r in fitted]).T)


def predict_languages(docs: DataFrame, model: LanguageModel, vocabulary: bytes, id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score`` (the predicted language's share of the likelihood)."""
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((model, vocabulary))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        learned, content = shared.value
        vocabulary = pieces_of(content)
        places: dict[bytes, int] = {}
        scores = np.zeros((0, len(learned.languages)))
        for batch in batches:
            texts = [t if t and learned.languages and LETTER.search(t) else "" for t in batch["text"]]
            words = [words_of(t) for t in texts]
            if len(places) > CACHED_WORDS:
                places, scores = {}, scores[:0]
            new = list(set().union(*words).difference(places))
            for i in range(0, len(new), 20_000):
                part = new[i : i + 20_000]
                places.update(zip(part, range(len(places), len(places) + len(part))))
                scores = np.concatenate([scores, learned.word_scores(part, vocabulary)])
            names, shares = [], []
            for found in words:
                total = scores[np.fromiter(map(places.__getitem__, found), np.int64, len(found))].sum(0)
                best = int(total.argmax()) if found else -1
                names.append(learned.languages[best] if found else UNKNOWN)
                shares.append(1 / np.exp(total - total[best]).sum() if found else 0.0)
            yield pd.DataFrame({"id": batch["id"], "lang_pred": names, "score": shares})

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), "text")
    return rows.mapInPandas(predict, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_column)
