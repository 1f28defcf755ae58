"""Whitening of embeddings: their leading principal components, scaled to variance one.

Entries are fixed-point numbers, ``floor(256 * c)``, so that equal vectors are exactly equal and
sums are exact. The model is fitted on every different vector once: a group of copies weighs
no more than a single vector. Tasks multiply centred vectors; the sums of these
products, one row per pair of dimensions, make up the covariance.

Its eigenvectors are found in single precision and corrected in double precision by
matrix products alone (Ogita-Aishima refinement), which doubles the right digits each time.
The correction of a pair divides by the distance of its eigenvalues; clusters of close ones are
solved on their own first, as small symmetric matrices.

Rows whose vector is null, has a null, infinite or NaN entry, or differs in length from most
others are left out. Repeated rows are whitened each. Directions without variance have no
component, so equal vectors alone, or an empty table, give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from marketlake.sources.scratch import stored

STEPS = 256
COMPONENTS = 4
#: Eigenvalues below this share of the largest count as zero.
NO_VARIANCE = 1e-12
RESULTS = {"n": "long", "deviation": "decimal(38,0)", "whitened": "array<double>",
           "explained": "array<double>", "identity_error": "double"}


def fixed_point(vector: Column) -> Column:
    """The entries as whole numbers; null if one is missing or not finite."""
    entry = lambda c: c.cast("double")
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(entry(c)) < float("inf")) & ~F.isnan(entry(c)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(entry(c) * STEPS)))


def refined(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One correction of the approximate eigenvectors ``x`` of ``a``, and their eigenvalues."""
    r = np.eye(len(a)) - x.T @ x
    s = x.T @ a @ x
    value = np.diag(s) / (1 - np.diag(r))
    # Closer eigenvalues than this can't be told apart at the precision reached so far.
    near = 2 * (np.linalg.norm(s - np.diag(value)) + np.linalg.norm(a) * np.linalg.norm(r))
    gap = value[None, :] - value[:, None]
    apart = np.abs(gap) > near
    return x + x @ np.where(apart, (s + value * r) / np.where(apart, gap, 1.0), r / 2), value


def clusters(value: np.ndarray, near: float) -> list[np.ndarray]:
    """Groups of neighbouring eigenvalues at most ``near`` apart."""
    order = np.argsort(value)
    return [c for c in np.split(order, np.flatnonzero(np.diff(value[order]) > near) + 1) if len(c) > 1]


def eigenvectors(a: np.ndarray, rounds: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    size = np.abs(a).max() or 1.0
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    # Single precision mixes the vectors of eigenvalues closer than its own error.
    near = 1e3 * np.finfo(np.float32).eps * np.linalg.norm(a, 2)
    for _ in range(rounds):
        x, value = refined(a, x)
        for group in clusters(value, near):
            part, _ = np.linalg.qr(x[:, group])
            middle = value[group].mean()
            x[:, group] = part @ np.linalg.eigh(part.T @ (a @ part - middle * part))[1]
    x, _ = refined(a, x)
    # Dividing by small distances costs right angles; this gives them back.
    x += x @ (np.eye(len(a)) - x.T @ x) / 2
    value = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-value, kind="stable")
    return value[order] * size, (x / np.linalg.norm(x, axis=0))[:, order]


@dataclass
class Whitening:
    """What the fit list says: its length, sums per dimension, and scaled components."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates, one column per component."""
        return (x - self.sums / self.n) @ self.projection


def products(fit: DataFrame, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``c.T @ c`` over all vectors, where ``c`` is ``centred`` of some of them."""
    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            c = centred(np.stack(batch["x"].to_numpy()))
            total = total + c.T @ c
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "value": total.ravel()})

    found = (fit.mapInPandas(multiply, "i int, j int, value double")
             .groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas())
    out = np.zeros((found["i"].max() + 1,) * 2)
    out[found["i"], found["j"]] = found["value"]
    return out


def fit_whitening(fit: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The model of the different vectors in column ``x``; None if they don't vary."""
    sums = (fit.select(F.posexplode("x").alias("dimension", "entry")).groupBy("dimension")
            .agg(F.sum("entry").alias("total"), F.count(F.lit(1)).alias("n")).orderBy("dimension").collect())
    if not sums:
        return None
    n, total = sums[0]["n"], np.array([row["total"] for row in sums], np.int64)
    covariance = products(fit, lambda x: x - total / n) / n
    value, vector = eigenvectors(covariance)
    some = value[:components] > NO_VARIANCE * max(value[0], 1 / n)
    value, vector = value[:components][some], vector[:, :components][:, some]
    if not len(value):
        return None
    return Whitening(n, total, vector / np.sqrt(value), value / np.trace(covariance))


def deviations(x: np.ndarray, model: Whitening) -> list[Decimal]:
    """Per row the exact sum of (n * x - S)^2."""
    d = model.n * x - model.sums
    if d.shape[1] * float(np.abs(d).max(initial=0)) ** 2 >= 2.0 ** 62:
        d = d.astype(object)
    return [Decimal(int(v)) for v in (d * d).sum(axis=1)]


def whitened(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """The usable rows of ``vectors`` with the results ``n`` (different vectors), ``deviation``,
    ``whitened`` (one coordinate per component), ``explained`` (each component's share of all
    variance) and ``identity_error`` (how far the fitted vectors' covariance is from one).
    Columns of ``vectors`` that bear the name of a result are replaced."""
    x = fixed_point(F.col(vector))
    fit = stored(vectors.select(x.alias("x")).where("x is not null").distinct(), "whitening-fit")
    usual = fit.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = usual["length"] if usual else 0
    fit = fit.where(F.size("x") == length)
    model = fit_whitening(fit, components) if length else None
    kept = [c for c in vectors.columns if c not in RESULTS]
    if model is None:
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in RESULTS.items()]
        return vectors.select(*kept, *nothing).where(F.lit(False))
    covariance = products(fit, model.apply) / model.n
    error = float(np.abs(covariance - np.eye(len(covariance))).max())

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def project(x: pd.Series) -> pd.DataFrame:
        found = np.stack(x.to_numpy()) if len(x) else np.empty((0, length), np.int64)
        return pd.DataFrame({"deviation": deviations(found, model), "whitened": list(model.apply(found))})

    return (vectors.where(F.size(vector) == length).select(F.struct(*kept).alias("row"), x.alias("x"))
            .where("x is not null").select("row", project("x").alias("p"))
            .select("row.*", F.lit(model.n).cast("long").alias("n"), "p.deviation", "p.whitened",
                    F.array(*map(F.lit, model.explained.tolist())).alias("explained"),
                    F.lit(error).alias("identity_error")))


def run_whitening(spark, source_dir: str) -> DataFrame:
    """The four leading whitened coordinates of every embedding, one row each."""
    found = whitened(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    # The sum of squares is null where it does not fit a long.
    return (found.select("*", F.posexplode("whitened").alias("at", "coordinate"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n",
                    F.col("deviation").try_cast("long").alias("deviation"),
                    F.col("coordinate").alias("whitened"), F.col("explained")[F.col("at")].alias("explained"),
                    "identity_error"))
