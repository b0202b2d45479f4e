"""Sufficient statistics in one distributed pass, and models solved from them.

``gram_stats`` reads the rows once: every partition reduces its rows to a count,
column sums and the cross-product matrix with NumPy, and Spark sums those
partials.  Only the (d+2) x (d+2) result reaches the driver, so the cost on
the driver does not grow with the number of rows.  Variance inflation
factors, correlations and elastic-net fits (including every fold of a
cross-validation) are then solved from these small matrices.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.runtime import ship_package


@dataclass
class GramStats:
    """Count, sums and cross products of columns ``names`` (all rows non-null)."""

    names: list[str]
    n: float
    sums: np.ndarray
    cross: np.ndarray

    def __add__(self, other: "GramStats") -> "GramStats":
        return GramStats(self.names, self.n + other.n, self.sums + other.sums, self.cross + other.cross)

    def __sub__(self, other: "GramStats") -> "GramStats":
        return GramStats(self.names, self.n - other.n, self.sums - other.sums, self.cross - other.cross)

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.n

    def covariance(self) -> np.ndarray:
        """Population covariance matrix."""
        m = self.mean
        return self.cross / self.n - np.outer(m, m)


def _partial_schema(group: str | None) -> T.StructType:
    fields = [T.StructField("partial", T.ArrayType(T.DoubleType()))]
    if group:
        fields.insert(0, T.StructField(group, T.LongType()))
    return T.StructType(fields)


def gram_stats(df: DataFrame, cols: list[str], group: str | None = None) -> dict | GramStats:
    """Gram statistics of ``cols`` over rows where all of them are non-null.

    With ``group`` (an integer column) returns ``{group value: GramStats}``.
    """
    ship_package(df.sparkSession)
    d = len(cols)
    sel = [F.col(c).cast("double").alias(c) for c in cols]
    if group:
        sel = [F.col(group).cast("long").alias(group)] + sel
    data = df.select(*sel).dropna(subset=cols)

    def partials(batches):
        acc: dict = {}
        for pdf in batches:
            keys = pdf[group].to_numpy() if group else np.zeros(len(pdf), dtype=np.int64)
            x = pdf[cols].to_numpy(dtype=np.float64)
            for key in np.unique(keys):
                xs = x[keys == key]
                n, s, c = acc.get(int(key), (0.0, np.zeros(d), np.zeros((d, d))))
                acc[int(key)] = (n + len(xs), s + xs.sum(axis=0), c + xs.T @ xs)
        rows = []
        for key, (n, s, c) in acc.items():
            flat = np.concatenate([[n], s, c.ravel()]).tolist()
            rows.append({group: key, "partial": flat} if group else {"partial": flat})
        if rows:
            yield pd.DataFrame(rows)

    parts = data.mapInPandas(partials, _partial_schema(group)).select(
        *([group] if group else []), array_to_vector("partial").alias("v")
    )
    if group:
        rows = parts.groupBy(group).agg(Summarizer.sum(F.col("v")).alias("s")).collect()
        return {r[group]: _unflatten(cols, r["s"].toArray()) for r in rows}
    row = parts.agg(Summarizer.sum(F.col("v")).alias("s")).first()
    if row is None or row["s"] is None:
        return GramStats(cols, 0.0, np.zeros(d), np.zeros((d, d)))
    return _unflatten(cols, row["s"].toArray())


def _unflatten(cols, flat) -> GramStats:
    d = len(cols)
    return GramStats(list(cols), float(flat[0]), np.asarray(flat[1 : 1 + d]), np.asarray(flat[1 + d :]).reshape(d, d))


# ------------------------------------------------------------ collinearity


def variance_inflation(stats: GramStats, tol: float = 1e-9) -> list[tuple[str, float | None]]:
    """VIF of each column regressed on all others by least squares with no constant.

    R^2 uses the centred total sum of squares when the other columns can form a
    constant column exactly, else the uncentred one.  Perfect fits give None.
    """
    g = stats.cross
    out = []
    for j, name in enumerate(stats.names):
        others = [i for i in range(len(stats.names)) if i != j]
        a = g[np.ix_(others, others)]
        b = g[others, j]
        pinv = np.linalg.pinv(a, rcond=1e-12, hermitian=True)
        yy = g[j, j]
        rss = yy - b @ pinv @ b
        ones_proj = stats.sums[others] @ pinv @ stats.sums[others]
        has_constant = abs(ones_proj - stats.n) <= 1e-8 * max(stats.n, 1.0)
        tss = yy - stats.sums[j] ** 2 / stats.n if has_constant else yy
        if tss <= 0:
            out.append((name, None))
            continue
        r2 = 1.0 - max(rss, 0.0) / tss
        out.append((name, None if r2 >= 1.0 - tol else float(1.0 / (1.0 - r2))))
    return out


# ------------------------------------------------------------ elastic net


@dataclass
class LinearModel:
    features: list[str]
    coefficients: np.ndarray
    intercept: float


def elastic_net_from_stats(
    stats: GramStats,
    target: str,
    alpha: float,
    l1_ratio: float,
    tol: float = 1e-13,
    max_sweeps: int = 200000,
) -> LinearModel:
    """Exact minimiser of RSS/2n + alpha*l1*|w|_1 + alpha*(1-l1)*|w|^2/2 with a free intercept.

    Coordinate descent on the covariance matrix: each update costs O(d), and
    the data is never touched again after ``gram_stats``.
    """
    names = stats.names
    t = names.index(target)
    fx = [i for i in range(len(names)) if i != t]
    cov = stats.covariance()
    c_xx = cov[np.ix_(fx, fx)]
    c_xy = cov[fx, t]
    d = len(fx)
    w = np.zeros(d)
    l1 = alpha * l1_ratio
    l2 = alpha * (1.0 - l1_ratio)
    grad = c_xy.copy()  # c_xy - c_xx @ w
    for _ in range(max_sweeps):
        max_step = 0.0
        for j in range(d):
            rho = grad[j] + c_xx[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (c_xx[j, j] + l2) if c_xx[j, j] + l2 > 0 else 0.0
            step = new - w[j]
            if step != 0.0:
                grad -= c_xx[:, j] * step
                w[j] = new
                max_step = max(max_step, abs(step))
        if max_step <= tol * max(1.0, np.max(np.abs(w))):
            break
    else:
        raise RuntimeError(f"coordinate descent did not converge in {max_sweeps} sweeps")
    mean = stats.mean
    intercept = float(mean[t] - w @ mean[fx])
    return LinearModel([names[i] for i in fx], w, intercept)


def predict_expr(model: LinearModel):
    """Column expression intercept + sum(coefficient * feature); null when a feature is null."""
    expr = F.lit(float(model.intercept))
    for name, coef in zip(model.features, model.coefficients):
        expr = expr + F.lit(float(coef)) * F.col(name).cast("double")
    return expr


def gram_stats_array(df: DataFrame, vec: str, dims: int) -> GramStats:
    """Gram statistics of an array<double> column of length ``dims`` (null rows skipped)."""
    ship_package(df.sparkSession)
    data = df.select(F.col(vec).cast("array<double>").alias("x")).filter(F.col("x").isNotNull())

    def partials(batches):
        n, s, c = 0.0, np.zeros(dims), np.zeros((dims, dims))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["x"].to_numpy()).astype(np.float64)
            n, s, c = n + len(x), s + x.sum(axis=0), c + x.T @ x
        yield pd.DataFrame({"partial": [np.concatenate([[n], s, c.ravel()]).tolist()]})

    parts = data.mapInPandas(partials, _partial_schema(None)).select(array_to_vector("partial").alias("v"))
    row = parts.agg(Summarizer.sum(F.col("v")).alias("s")).first()
    names = [f"x{i}" for i in range(dims)]
    return _unflatten(names, row["s"].toArray())
