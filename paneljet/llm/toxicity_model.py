"""Toxicity by compression distance: two zstandard dictionaries, one per class.

Text compresses better with a dictionary of text like it. From labelled
documents come two dictionaries: one of the beginnings of words that mark toxic
documents, one of ordinary words that look like them. Every short window of a text
is compressed with each of them, and the bytes that the toxic dictionary saves over
the ordinary one are its evidence. A document's score is a logistic function,
calibrated on the labelled sample, of how much and how often its windows save.

Before that, each letter is replaced by a code of its word up to there. Equal codes
mean equal beginnings, so a toxic word is never found in the middle of a longer one,
as happens in languages that build words from common parts. In scripts
without spaces, the letters between two punctuation marks count as a word.

Windows are short enough for zstandard to store unmatched bytes as they are, and
end in a run of line breaks that always compresses, so each matched byte shows
in the length.

Null and empty texts save nothing and get the lowest scores. Repeated rows get
equal scores; extra columns are ignored. Without a toxic document to learn from,
every score is 0; with toxic ones only, it is the share of toxic labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneljet.llm.tables import stored, text_bytes

SHORTEST, LONGEST = 4, 12
WINDOW = 40
OVERLAP = 16
EDGE, BREAK = b"\x02", b"\x00"
_TAIL = b"\n" * 40


def coded(text: bytes | None) -> bytes:
    """The words of a text in lower case, an edge before each, every byte as a code of its word up to there."""
    words = re.sub(r"\W+", " ", (text or b"").decode("utf-8", "replace").lower()).strip()
    letters = np.frombuffer((" " + words).encode(), np.uint8)
    at = np.arange(len(letters))
    edge = letters == ord(" ")
    start = np.maximum.accumulate(np.where(edge, at, 0))
    powers = np.full(int((at - start).max()) + 1, 0x9E3779B97F4A7C15, np.uint64).cumprod()
    sums = (letters * powers[at - start]).cumsum()
    mixed = (sums - sums[start]) * np.uint64(0xD6E8FEB86659FD93)
    return np.where(edge, EDGE[0], (mixed >> np.uint64(40)) % np.uint64(240) + np.uint64(16)).astype(np.uint8).tobytes()


def _heads(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a coded text have their edges, and the first letters of each as one number."""
    codes = np.frombuffer(text + BREAK * SHORTEST, np.uint8)
    at = np.flatnonzero(codes == EDGE[0])
    return at, sum(codes[at + 1 + i].astype(np.int64) << 8 * i for i in range(SHORTEST))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    parameters = zstandard.ZstdCompressionParameters.from_level(
        3,
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=len(EDGE) + SHORTEST,
        write_checksum=0,
        write_content_size=0,
        write_dict_id=0,
    )
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=dictionary)


@dataclass
class ToxicityModel:
    """Dictionary contents of both classes and the calibration of their savings.

    An empty ``toxic`` means that there was nothing to learn from: all scores are 0.
    """

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(6))

    def features(self, texts: Iterable[bytes | None]) -> np.ndarray:
        """Per text: 1, its savings in all, away from the best window, in that window and in the mean, and its length."""
        rows = []
        by_toxic, by_ordinary = _compressor(self.toxic), _compressor(self.ordinary)
        heads = np.unique(_heads(self.toxic)[1])
        step = WINDOW - OVERLAP
        for text in map(coded, texts):
            windows = -(-max(1, len(text) - OVERLAP) // step)
            # Only windows with the first letters of a marked word can save anything.
            at, found = _heads(text)
            at = at[np.isin(found, heads)]
            first = np.maximum(-((WINDOW - SHORTEST - 1 - at) // step), 0)
            some = {i for a, b in zip(first, at // step, strict=True) for i in range(a, min(b + 1, windows))}
            parts = [text[i * step : i * step + WINDOW] + _TAIL for i in some]
            gain = [max(len(by_ordinary.compress(w)) - len(by_toxic.compress(w)), 0) for w in parts]
            total, best, where = sum(gain), *max(zip(gain, some, strict=True), default=(0, 0))
            apart = sum(g for g, i in zip(gain, some, strict=True) if abs(i - where) > 1)
            rows.append((1.0, np.log1p(total), np.log1p(apart), np.log1p(best), np.sqrt(total / windows), np.log(windows)))
        return np.array(rows, float).reshape(-1, 6)

    def score(self, texts: Iterable[bytes | None]) -> np.ndarray:
        if not self.toxic:
            return np.zeros(sum(1 for _ in texts))
        return _logistic(self.features(texts) @ self.weights)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _calibrate(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 1e-6
    for _ in range(50):
        p = _logistic(x @ weights)
        gradient = x.T @ (y - p) - penalty * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), gradient)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _words(text: bytes) -> set[bytes]:
    return set(text.split(EDGE)[1:])


def _beginnings(word: bytes) -> set[bytes]:
    return {word[:size] for size in range(SHORTEST, min(len(word), LONGEST) + 1)}


def _dictionary(parts: list[bytes]) -> bytes:
    """The parts as words of a dictionary, the first one last, where zstandard finds it cheapest."""
    return b"".join(BREAK + EDGE + part for part in reversed(parts)) or BREAK


def _class_counts(sample: DataFrame, items) -> DataFrame:
    """In how many toxic and ordinary documents each item of ``items(text)`` occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter(), Counter()
        for batch in batches:
            for label, text in zip(batch["label"], batch["text"], strict=True):
                counts[label].update(items(coded(text)))
        every = list(counts[0] | counts[1])
        yield pd.DataFrame({"item": every, "ordinary": [counts[0][i] for i in every], "toxic": [counts[1][i] for i in every]})

    return (
        sample.mapInPandas(count, "item binary, ordinary long, toxic long")
        .groupBy("item")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    )


def training_sample(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", max_documents: int = 8_000) -> DataFrame:
    """Texts of at most ``max_documents`` labelled documents, chosen by a hash of their id.

    ``labels`` has the id and ``label`` (1 toxic, 0 ordinary). Toxic documents, which
    are rare and rarer still in small languages, take up to half of the places before
    ordinary ones do. ``weight`` says how many labels a row stands for.
    """
    usable = labels.where(F.col("label").isin(0, 1)).select(id_column, F.col("label").cast("int").alias("label"))
    sizes = {row["label"]: row["count"] for row in usable.groupBy("label").count().collect()}
    toxic = min(sizes.get(1, 0), max(max_documents // 2, max_documents - sizes.get(0, 0)))
    places = {1: toxic, 0: min(sizes.get(0, 0), max_documents - toxic)}
    ordinary, toxic = (
        usable.where(F.col("label") == label)
        .orderBy(F.xxhash64(id_column), id_column)
        .limit(places[label])
        .withColumn("weight", F.lit(sizes.get(label, 0) / max(places[label], 1)))
        for label in (0, 1)
    )
    chosen = F.broadcast(ordinary.union(toxic))
    return stored(text_bytes(docs, id_column).join(chosen, id_column).select("label", "text", "weight"))


def fit_toxicity_model(sample: DataFrame, min_evidence: float = 5.0) -> ToxicityModel:
    """Train both dictionaries and the calibration on ``sample`` (``label``, ``text`` as bytes, ``weight``).

    Beginnings of words whose document counts differ between the classes with a
    log-likelihood root above ``min_evidence`` mark toxic text. The limit is the same
    for all, so the marks of a language with few documents count as well. All of them
    make up the toxic dictionary. The ordinary one has up to as many
    words, the most frequent of those that begin like a mark but have none.
    """
    sizes = {row["label"]: row for row in sample.groupBy("label").agg(F.count("*").alias("rows"), F.sum("weight").alias("all")).collect()}
    n0, n1 = (sizes[label]["rows"] if label in sizes else 0 for label in (0, 1))
    prior = np.array([np.log((n1 + 0.5) / (n0 + 0.5)), 0, 0, 0, 0, 0])
    if not n1:
        return ToxicityModel(b"", b" ")
    if not n0:
        return ToxicityModel(b" ", b" ", prior)

    total = F.col("toxic") + F.col("ordinary")
    share = F.lit(n1 / (n0 + n1))
    surprise = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / (total * share))
        + F.when(F.col("ordinary") > 0, F.col("ordinary") * F.log(F.col("ordinary") / (total * (1 - share)))).otherwise(0.0)
    )
    typical = F.col("toxic") / n1 > 2 * F.col("ordinary") / n0
    found = (
        _class_counts(sample, lambda text: set().union(*map(_beginnings, _words(text))))
        .where((F.col("toxic") > 0) & typical & (surprise > min_evidence**2))
        .select("item", F.sqrt(surprise).alias("evidence"))
        .orderBy(F.desc("evidence"), "item")
        .collect()
    )
    marks = [bytes(row["item"]) for row in found]
    shorter = {mark[:size] for mark in marks for size in range(SHORTEST, len(mark))}
    toxic = _dictionary([mark for mark in marks if mark not in shorter])
    known, heads = set(marks), {mark[:SHORTEST] for mark in marks}

    def alike(text: bytes) -> set[bytes]:
        """The words that begin like a mark but have none."""
        return {word[:LONGEST] for word in _words(text) if word[:SHORTEST] in heads and not _beginnings(word) & known}

    usual = _class_counts(sample, alike).where(F.col("toxic") / n1 <= F.col("ordinary") / n0)
    words = [bytes(row["item"]) for row in usual.orderBy(F.desc("ordinary"), "item").limit(len(marks)).collect()]
    model = ToxicityModel(toxic, _dictionary(words), prior)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "x": list(model.features(batch["text"]))})

    rows = sample.mapInPandas(features, "label int, x array<double>").toPandas()
    model.weights = _calibrate(np.stack(rows["x"]), rows["label"].to_numpy(float))
    # The sample holds more toxic documents than the labels do; only the constant depends on that.
    model.weights[0] += np.log(sizes[1]["all"] / n1) - np.log(sizes[0]["all"] / n0)
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, score_column: str = "score") -> DataFrame:
    """``docs`` with ``score_column`` (0 to 1, higher is more likely toxic; a column of that name is replaced)."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts), dtype="float64")

    return docs.withColumn(score_column, score(F.col("text").cast("binary")))
