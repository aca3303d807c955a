"""Whitening of embeddings along the principal components of their covariance.

Spark sums the moments of all vectors. The covariance, a matrix of the vectors'
width, is then split by spectral divide and conquer: the polar factor of the
matrix shifted by a number is a projector onto the components above the shift,
which gives two smaller matrices that are split again until only single
components are left. The polar factors come from dynamically weighted Halley
iterations by QR decompositions. The components are broadcast, and every vector
is projected on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneljet.llm.tables import stored


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvalues become 1 or -1."""
    size = len(a)
    x = a / np.linalg.norm(a)
    low = np.finfo(float).eps / size
    for _ in range(12):
        square = low * low
        root = np.sqrt(1 + np.cbrt(4 * (1 - square) / square**2))
        # The weights that lift the smallest singular value most.
        u = root + np.sqrt(max(8 - 4 * (root * root - 1) + 8 * (2 - square) / (square * root), 0)) / 2
        v = (u - 1) ** 2 / 4
        w = u + v - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(w) * x, np.eye(size)]))
        new = v / w * x + (u - v / w) / np.sqrt(w) * (q[:size] @ q[size:].T)
        new = (new + new.T) / 2
        low = min(low * (u + v * square) / (1 + w * square), 1 - 1e-16)
        done = 1 - low < 1e-8 and np.linalg.norm(new - x) < 1e-13 * size
        x = new
        if done:
            break
    return x


def _upper_space(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis that begins with the components above some shift, and how many those are."""
    diagonal = np.diag(a)
    middle, spread = diagonal.mean(), np.linalg.norm(a - diagonal.mean() * np.eye(len(a)))
    for shift in (np.median(diagonal), middle, middle + spread * 1e-3, middle - spread * 1e-3, middle + spread * 1e-2):
        projector = (polar_factor(a - shift * np.eye(len(a))) + np.eye(len(a))) / 2
        count = int(round(np.trace(projector)))
        # A shift that hits a component leaves half of it in the projector.
        if 0 < count < len(a) and np.linalg.norm(projector @ projector - projector) < 1e-8:
            start = np.random.default_rng(0).normal(size=(len(a), count))
            space, _ = np.linalg.qr(projector @ start)
            space, _ = np.linalg.qr(projector @ space)
            return np.linalg.qr(space, mode="complete")[0], count
    return None


def principal_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and the unit eigenvectors as columns."""
    tolerance = 4 * np.finfo(float).eps * np.linalg.norm(a)

    def split(part: np.ndarray) -> np.ndarray:
        if len(part) == 1 or np.linalg.norm(part - np.diag(np.diag(part))) <= tolerance:
            return np.eye(len(part))
        found = _upper_space(part)
        if found is None:
            return np.eye(len(part))
        basis, count = found
        turned = basis.T @ part @ basis
        return np.hstack(
            [basis[:, :count] @ split(turned[:count, :count]), basis[:, count:] @ split(turned[count:, count:])]
        )

    vectors = split((a + a.T) / 2)
    values = np.einsum("ij,ik,kj->j", vectors, a, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def summed(df: DataFrame, column: str, term: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of the numbers that ``term`` makes of a batch of arrays; ``kind`` is long or double.

    How many numbers there are depends on the arrays' width only. Each task returns one
    row, and Spark adds them up by position.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                part = term(np.stack(batch[column]))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"part": [total.ravel()]})

    parts = df.select(column).mapInPandas(partial, f"part array<{kind}>").select(F.posexplode("part"))
    return np.array([row[1] for row in parts.groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()])


def covariance(df: DataFrame, column: str, mean: np.ndarray, count: int) -> np.ndarray:
    """Covariance of the arrays in ``column``, centred first, with divisor ``count``."""

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    return summed(df, column, products, "double").reshape(len(mean), len(mean)) / count


def whiten(table: DataFrame, components: int = 8) -> DataFrame:
    """Every vector on the first principal components of all of them, scaled to variance 1.

    ``table`` has ``id`` and ``vector`` (array of long). Returns for each row ``id``, ``n``
    (vectors in all), ``deviation`` (sum over dimensions of ``(n * x - sum)**2``, exact; null
    beyond 64 bits), ``whitened`` (one number for each component, first the one of the largest
    variance), ``explained`` (the components' shares of the variance) and ``identity_error``
    (how far the covariance of ``whitened`` is from the identity at most).

    Rows with a null or empty vector or a null component are dropped, and so are vectors of
    another length than most (the longer ones stay on a tie). Repeated rows count each. A
    component without variance has ``whitened`` 0 and doesn't count for ``identity_error``.
    Narrow vectors have as many components as dimensions. Extra columns are ignored.
    """
    whole = F.coalesce((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    rows = table.where(whole).select("id", F.col("vector").cast("array<long>").alias("vector"))
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width, n = width if width else (1, 0)
    rows = rows.where(F.size("vector") == width)
    sums = summed(rows, "vector", lambda x: x.sum(0), "long") if n else np.zeros(1, np.int64)
    spread = covariance(rows, "vector", sums / n, n) if n else np.zeros((1, 1))
    values, vectors = principal_components(spread)
    shares = values / max(np.trace(spread), np.finfo(float).tiny)
    kept = min(components, width)
    real = shares[:kept] > 1e-12
    scale = np.where(real, 1 / np.sqrt(np.where(real, values[:kept], 1)), 0)
    shared = table.sparkSession.sparkContext.broadcast((sums, sums / max(n, 1), vectors[:, :kept] * scale))

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, mean, turn = shared.value
        for batch in batches:
            x = np.stack(batch["vector"]) if len(batch) else np.zeros((0, len(totals)), np.int64)
            apart = n * x - totals
            fits = (apart.astype(float) ** 2).sum(1) < 2**63
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "deviation": pd.array((apart * apart).sum(1), "Int64").copy(),
                    "whitened": list((x - mean) @ turn),
                }
            ).assign(deviation=lambda d, fits=fits: d["deviation"].where(fits))

    id_type = table.schema["id"].dataType.simpleString()
    projected = stored(rows.mapInPandas(project, f"id {id_type}, deviation long, whitened array<double>"))
    error = None
    if n and real.any():
        means = summed(projected, "whitened", lambda x: x.sum(0), "double") / n
        found = covariance(projected, "whitened", means, n)[np.ix_(real, real)]
        error = float(np.abs(found - np.eye(len(found))).max())
    return projected.select(
        "id",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*(F.lit(float(share)) for share in shares[:kept])).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
