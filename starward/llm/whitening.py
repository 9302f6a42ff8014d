"""Whitening of vectors: independent components, each of unit variance.

Two passes over the vectors give their exact sums and their covariance, centred before it is
multiplied. The covariance is split by a spectral divide-and-conquer: the orthogonal polar factor of
the covariance minus a shift, found by the QDWH iteration, tells the eigenvalues above the shift from
those below, and so gives a projector onto each of the two invariant subspaces. The covariance
within each is split again until single components are left. Their directions go to every task,
which projects its own vectors. What reaches the driver is one table of dimensions by dimensions.

Components of vectors are whole numbers here, ``floor(scale * c) + shift``. Vectors that are null or
empty, or hold null or non-finite entries, take no part, and neither do vectors of another length than
the most common one. Repeated rows count as often as they occur. A component along which all vectors
agree has no spread to divide by: its values are zero. No vectors give no rows. Further columns aren't used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starward.llm.common import stored, whole_vectors

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix, by dynamically weighted Halley iterations on QR."""
    size = len(a)
    x = a / np.linalg.norm(a)
    # A lower bound of the smallest singular value steers the weights.
    r = np.linalg.qr(x, mode="r")
    low = 1 / np.linalg.norm(np.linalg.inv(r)) if np.abs(np.diag(r)).min() > EPS / size else EPS
    for _ in range(30):
        d = (4 * max(1 - low**2, 0) / low**4) ** (1 / 3)
        h = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d)))
        b = (h - 1) ** 2 / 4
        c = h + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        new = b / c * x + (h - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        change, x = np.linalg.norm(new - x), new
        low = min(low * (h + b * low**2) / (1 + c * low**2), 1.0)
        if change < EPS ** (1 / 3) and 1 - low < 10 * EPS:
            break
    return x


def split_spectrum(a: np.ndarray, scale: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces of ``a``, upper eigenvalues first; none if all are equal."""
    size = len(a)
    mean = np.trace(a) / size
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    if size == 1 or spread <= EPS * scale:
        return None
    shift = mean  # lies between the eigenvalues, but may hit one
    for _ in range(100):
        projector = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size:
            basis, _ = np.linalg.qr(projector @ rng.standard_normal((size, rank)))
            basis, _ = np.linalg.qr(projector @ basis, mode="complete")
            upper, lower = basis[:, :rank], basis[:, rank:]
            if np.linalg.norm(lower.T @ a @ upper) <= 100 * size * EPS * scale:
                return upper, lower
        shift = mean + spread * rng.uniform(-0.5, 0.5)
    return None


def spectral_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    rng, scale = np.random.default_rng(0), np.linalg.norm(a)
    values, vectors, open_parts = [], [], [np.eye(len(a))]
    while open_parts:
        basis = open_parts.pop()
        within = basis.T @ a @ basis
        parts = split_spectrum((within + within.T) / 2, scale, rng)
        if parts:
            open_parts += [basis @ part for part in parts]
        else:
            values.append(np.diag(within))
            vectors.append(basis)
    values, vectors = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Whitener:
    """Moments of ``n`` vectors and the directions of their leading components."""

    n: int
    sums: np.ndarray
    values: np.ndarray  # variance along each component
    vectors: np.ndarray  # components as columns
    total: float  # variance over all dimensions

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exact whole numbers."""
        return self.n * x - self.sums

    def apply(self, x: np.ndarray) -> np.ndarray:
        spread = np.where(self.values > 1e-12 * self.total, self.values, np.inf)
        return self.centred(x) / self.n @ self.vectors / np.sqrt(spread)


def _matrix(batch: pd.DataFrame) -> np.ndarray:
    return np.stack(batch["x"].to_numpy())


def fit_whitener(rows: DataFrame, components: int) -> Whitener | None:
    """Moments and leading components of ``x`` over all ``rows``, whose vectors have one length; none without rows."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch)
            yield pd.DataFrame({"i": np.arange(x.shape[1]), "n": len(x), "s": x.sum(axis=0)})

    first = rows.select("x").mapInPandas(sums, "i int, n long, s long").groupBy("i").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    moments = sorted(first.collect())  # one row per dimension
    if not moments:
        return None
    n, total = moments[0]["n"], np.array([m["s"] for m in moments], dtype=np.int64)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((len(total), len(total)))
        for batch in batches:
            y = (n * _matrix(batch) - total) / n
            gram += y.T @ y
        i, j = np.triu_indices(len(total))
        yield pd.DataFrame({"i": i, "j": j, "v": gram[i, j]})

    covariance = np.zeros((len(total), len(total)))
    for i, j, v in rows.select("x").mapInPandas(products, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v")).collect():
        covariance[i, j] = covariance[j, i] = v / n
    values, directions = spectral_components(covariance)
    return Whitener(n, total, values[:components], directions[:, :components], float(np.trace(covariance)))


def whiten(
    vectors: DataFrame,
    components: int = 8,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 1024,
    shift: int = 100_000,
) -> DataFrame:
    """Each vector's leading components, whitened.

    One row per vector: ``vec_id``, ``n`` vectors in all, ``deviation`` (the sum of squares of
    ``n * x - sums``, null if it doesn't fit a long), ``whitened`` and ``explained`` (each
    component's share of the variance), and ``identity_error``: how far the covariance of the
    result is from the identity, as the largest difference of any entry.
    """
    spark = vectors.sparkSession
    picked = vectors.select(F.col(f"`{id_col}`").alias("vec_id"), F.col(f"`{vector_col}`").alias("c"))
    rows = whole_vectors(picked, "c", scale, shift, out="x")
    model = fit_whitener(rows, components)
    if model is None:
        return spark.createDataFrame([], "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double")

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch)
            off = model.centred(x)
            if float(np.abs(off).max()) ** 2 * off.shape[1] < 2**62:
                deviation = pd.array((off * off).sum(axis=1), dtype="Int64")
            else:  # beyond 64 bits on the way, so sum Python's unbounded whole numbers
                squares = [sum(int(v) ** 2 for v in row) for row in off]
                deviation = pd.array([s if s < 2**63 else None for s in squares], dtype="Int64")
            yield pd.DataFrame({"vec_id": batch["vec_id"], "deviation": deviation, "whitened": list(model.apply(x))})

    id_type = rows.schema["vec_id"].dataType.simpleString()
    done = stored(rows.mapInPandas(project, f"vec_id {id_type}, deviation long, whitened array<double>"), "whitened")
    w, width = F.col("whitened"), len(model.values)
    pairs = [(i, j) for i in range(width) for j in range(i + 1)]
    errors = [F.abs(F.covar_pop(w[i], w[j]) - float(i == j)) for i, j in pairs]
    error = done.agg(F.array_max(F.array(*errors))).first()[0]
    share = (model.values / model.total if model.total else model.values).tolist()
    return done.select(
        "vec_id", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(share).cast("array<double>").alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
