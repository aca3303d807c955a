"""Quality classifier: regularised quadratic discriminant on document statistics.

Each text is reduced to a dozen and a half statistics (lengths, shares of
character classes, repetition, compressibility), transformed so that ordinary
documents are roughly normal. Per class the labelled rows give a mean and a
covariance that is shrunk towards its diagonal. A document's score is the
logistic of the difference of the two classes' log densities, whose Mahalanobis
terms use Cholesky factors computed once per model.

Null and empty texts have the statistics of a text without words, so they are
scored like any other. Extra columns are ignored; repeated rows get equal
scores. A class without labelled rows leaves only the class shares as score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneljet.llm.tables import text_bytes

STATISTICS = [
    "log_bytes", "log_words", "word_length", "word_length_spread", "upper_share",
    "digit_share", "stop_share", "symbol_share", "shout_share", "other_ascii_share",
    "distinct_words", "adjacent_repeats", "duplicate_lines", "words_per_line",
    "short_words", "capitalised_words", "compression",
]

# Byte classes whose share of a text is a statistic of its own.
_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:?",
    "symbol": b"#*$%&|<>",
    "shout": b"!",
    "other": b"\"'()+-/=@[\\]^_`{}~",
}
_CLASS_OF_BYTE = np.full(256, len(_CLASSES), np.int64)
for _i, _chars in enumerate(_CLASSES.values()):
    _CLASS_OF_BYTE[list(_chars)] = _i


def text_statistics(text: bytes | None, compressor: zstandard.ZstdCompressor) -> list[float]:
    """The statistics of one text, in the order of ``STATISTICS``."""
    text = text or b""
    words = text.split()
    n, size = len(words), len(text)
    lengths = np.fromiter(map(len, words), np.float64, n) if n else np.zeros(1)
    by_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = np.bincount(_CLASS_OF_BYTE, weights=by_byte, minlength=len(_CLASSES) + 1) / max(size, 1)
    lines = [line for line in text.split(b"\n") if line.strip()]
    root = np.sqrt(shares)
    return [
        np.log1p(size),
        np.log1p(n),
        np.log1p(lengths.mean()),
        np.log1p(lengths.std()),
        *root[: len(_CLASSES)],
        np.log((len(set(words)) + 1) / (n + 1)) / np.log(n + 3),
        np.sqrt(sum(map(eq, words, words[1:])) / max(n, 1)),
        np.sqrt((len(lines) - len(set(lines))) / max(len(lines), 1)),
        np.log1p(n / max(len(lines), 1)),
        (lengths <= 3).mean(),
        np.sqrt(sum(map(bytes.istitle, words)) / max(n, 1)),
        np.log((size + 16) / len(compressor.compress(text))),
    ]


def document_statistics(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id and the array ``stats``."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            stats = [text_statistics(text, compressor) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "stats": stats})

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = text_bytes(docs, F.col(id_column).alias("id"))
    return rows.mapInPandas(compute, f"id {id_type}, stats array<double>").withColumnRenamed("id", id_column)


@dataclass
class ClassDensity:
    """A normal density with the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_scale: float

    @classmethod
    def from_moments(cls, n: float, total: np.ndarray, products: np.ndarray, shrinkage: float) -> ClassDensity:
        mean = total / n
        covariance = products / n - np.outer(mean, mean)
        diagonal = np.maximum(np.diag(covariance), 1e-4)
        covariance = (1 - shrinkage) * covariance
        covariance[np.diag_indices(len(mean))] = diagonal
        factor = np.linalg.cholesky(covariance)
        return cls(mean, np.linalg.inv(factor).T, float(np.log(np.diag(factor)).sum()))

    def log_density(self, x: np.ndarray) -> np.ndarray:
        """Log density up to the constant that all classes share."""
        return -0.5 * (((x - self.mean) @ self.whitening) ** 2).sum(1) - self.log_scale


def steadied(stats: np.ndarray, centre: np.ndarray, half_words: float = 40.0) -> np.ndarray:
    """Statistics pulled towards ``centre``, the more the fewer words they were taken from.

    A share counted over ten words scatters far more than one over a thousand;
    a text of ``half_words`` words keeps half of its squared distance.
    """
    words = np.expm1(stats[:, STATISTICS.index("log_words")])
    return centre + (stats - centre) * np.sqrt(words / (words + half_words))[:, None]


@dataclass
class QualityModel:
    """Class densities (``None`` without rows of both classes) and the log odds of the labels."""

    centre: np.ndarray
    good: ClassDensity | None
    bad: ClassDensity | None
    log_odds: float

    def score(self, stats: np.ndarray) -> np.ndarray:
        margin = np.full(len(stats), self.log_odds)
        if self.good is not None and self.bad is not None:
            x = steadied(stats, self.centre)
            margin = margin + self.good.log_density(x) - self.bad.log_density(x)
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def _means(rows: DataFrame) -> np.ndarray:
    """Mean of each statistic over all rows (zeros without rows)."""
    means = np.zeros(len(STATISTICS))
    for row in rows.select(F.posexplode("stats")).groupBy("pos").agg(F.avg("col").alias("mean")).collect():
        means[row["pos"]] = row["mean"]
    return means


def fit_quality_model(labelled: DataFrame, shrinkage: float = 0.05) -> QualityModel:
    """Fit on rows with ``stats`` and ``label`` (1 good, 0 bad; others are ignored).

    Every labelled row counts. Each task adds up its rows' moments, so only two
    rows of sums per task leave it.
    """
    size = len(STATISTICS)
    centre = _means(labelled.where("label = 1"))

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {0: np.zeros((size + 1, size + 1)), 1: np.zeros((size + 1, size + 1))}
        for batch in batches:
            for label, rows in batch.groupby("label"):
                x = np.column_stack([np.ones(len(rows)), steadied(np.stack(rows["stats"]), centre)])
                sums[int(label)] += x.T @ x
        yield pd.DataFrame({"label": list(sums), "sums": [s.ravel() for s in sums.values()]})

    rows = (
        labelled.where(F.col("label").isin(0, 1))
        .select(F.col("label").cast("int").alias("label"), "stats")
        .mapInPandas(moments, "label int, sums array<double>")
        .select("label", F.posexplode("sums"))
        .groupBy("label", "pos")
        .agg(F.sum("col").alias("total"))
        .collect()
    )
    sums = np.zeros((2, (size + 1) ** 2))
    for row in rows:
        sums[row["label"], row["pos"]] = row["total"]
    bad, good = sums.reshape(2, size + 1, size + 1)
    log_odds = float(np.log((good[0, 0] + 1) / (bad[0, 0] + 1)))
    if not good[0, 0] or not bad[0, 0]:
        return QualityModel(centre, None, None, log_odds)
    densities = [ClassDensity.from_moments(m[0, 0], m[0, 1:], m[1:, 1:], shrinkage) for m in (good, bad)]
    return QualityModel(centre, *densities, log_odds)


def score_quality(stats: DataFrame, model: QualityModel, score_column: str = "score") -> DataFrame:
    """``stats`` with the column ``score_column`` (0 to 1, higher is better) in place of the statistics."""

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(column)) if len(column) else [], dtype="float64")

    return stats.withColumn(score_column, score("stats")).drop("stats")
