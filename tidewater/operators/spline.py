"""Cubic smoothing spline of a score against time, fitted per series at scale.

The fit follows the penalized regression form of a smoothing spline
(Green and Silverman 1994): time is scaled to [0, 1], a cubic B-spline
basis ``B`` is placed on knots at quantiles of the distinct times, and the
coefficients solve ``(B'WB + lambda * Omega) c = B'Wy`` with ``Omega`` the
integrated squared second derivative.  ``lambda = r * 256 ** (3 * spar - 1)``
where ``r`` is the ratio of the traces of ``B'WB`` and ``Omega`` (first and
last three diagonal entries left out).  Below 50 distinct times every time
is a knot; above, the knot count grows slowly (50, 100, 140, 200 knots at
50, 200, 800, 3200 times, then ``200 + (n - 3200) ** 0.2``).

Nothing here gathers a series into one task:

* the knots are the distinct times at fixed ranks, found with the
  skew-safe ranks of ``sequence.rank_times_within``;
* between two knots every basis function is a cubic of the place ``s`` in
  the interval, from 0 to 1, so ``B'WB`` and ``B'Wy`` follow from the sums of
  the powers of ``s``: an aggregation adds these up per knot interval;
* only the per-series solve, on a matrix of at most a few hundred rows,
  runs in Python (``applyInPandas`` on the aggregated sums);
* the fit is one cubic per knot interval, evaluated as a Spark expression.

Series with fewer than four distinct times keep their raw score.
"""

from __future__ import annotations

import math
import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tidewater.operators.sequence import rank_times_within
from tidewater.session import materialize

SPAR = 0.25
DEGREE = 3


def knot_count(n: int) -> int:
    """Number of knots for ``n`` distinct times."""
    if n < 50:
        return n
    a1, a2, a3, a4 = math.log2(50), math.log2(100), math.log2(140), math.log2(200)
    if n < 200:
        return int(2 ** (a1 + (a2 - a1) * (n - 50) / 150))
    if n < 800:
        return int(2 ** (a2 + (a3 - a2) * (n - 200) / 600))
    if n < 3200:
        return int(2 ** (a3 + (a4 - a3) * (n - 800) / 2400))
    return int(200 + (n - 3200) ** 0.2)


def knot_count_col(n):
    """``knot_count`` as a Spark expression."""
    a1, a2, a3, a4 = math.log2(50), math.log2(100), math.log2(140), math.log2(200)
    nd = n.cast("double")
    return F.when(n < 50, n).when(
        n < 200, F.floor(F.pow(F.lit(2.0), a1 + (a2 - a1) * (nd - 50) / 150))).when(
        n < 800, F.floor(F.pow(F.lit(2.0), a2 + (a3 - a2) * (nd - 200) / 600))).when(
        n < 3200, F.floor(F.pow(F.lit(2.0), a3 + (a4 - a3) * (nd - 800) / 2400))).otherwise(
        F.floor(200 + F.pow(nd - 3200, 0.2))).cast("long")


def _padded(knots: np.ndarray) -> np.ndarray:
    return np.concatenate([[knots[0]] * DEGREE, knots, [knots[-1]] * DEGREE])


def _second_derivatives(U: np.ndarray, span: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Second derivatives of the four non-zero cubic basis functions, one row for each ``u``.

    They are linear in ``u`` on the span between two knots: the second differences of the
    basis of degree 1, each divided by the widths of the supports that it passes through.
    """
    t = {j: U[span + j] for j in range(1 - DEGREE, DEGREE + 1)}
    h = t[1] - t[0]
    n0, n1 = (t[1] - u) / h, (u - t[0]) / h
    # First derivatives of degree 2 are differences of a0 and a1, second ones of degree 3 differences of those.
    a0, a1 = n0 / (t[1] - t[-1]), n1 / (t[2] - t[0])
    b0, b1, b2 = -a0 / (t[1] - t[-2]), (a0 - a1) / (t[2] - t[-1]), a1 / (t[3] - t[0])
    return DEGREE * (DEGREE - 1) * np.stack([-b0, b0 - b1, b1 - b2, b2], axis=1)


def basis_cubics(knots: np.ndarray) -> np.ndarray:
    """The four non-zero basis functions of each knot interval as cubics of the place in it.

    ``[i, a, d]`` is the factor of ``s ** d`` in function ``i + a`` on interval ``i``, by the
    Cox-de Boor recursion; ``s`` runs from 0 at the left knot to 1 at the right one.
    """
    U = _padded(knots)
    i = np.arange(len(knots) - 1) + DEGREE
    h = np.diff(knots)

    def times(p: np.ndarray, at_left: np.ndarray, slope: np.ndarray) -> np.ndarray:
        out = p * at_left[:, None]
        out[:, 1:] += p[:, :-1] * slope[:, None]
        return out
    one = np.zeros((len(h), DEGREE + 1))
    one[:, 0] = 1.0
    n = [one]
    for j in range(1, DEGREE + 1):
        new = [np.zeros_like(one) for _ in range(j + 1)]
        for r in range(j):
            low, high = U[i + 1 - j + r], U[i + 1 + r]
            part = n[r] / (high - low)[:, None]
            new[r] += times(part, high - U[i], -h)
            new[r + 1] += times(part, U[i] - low, h)
        n = new
    return np.stack(n, axis=1)


def penalty_matrix(knots: np.ndarray) -> np.ndarray:
    """Omega[i, j] = integral of B_i'' B_j'' over the knot range."""
    U = _padded(knots)
    m = len(knots) + DEGREE - 1
    omega = np.zeros((m, m))
    k = np.arange(len(knots) - 1)
    h = np.diff(knots) / 6.0
    da, db = (_second_derivatives(U, k + DEGREE, knots[k + end]) for end in (0, 1))
    # B'' is linear on the interval: exact integral of the products.
    for i in range(DEGREE + 1):
        for j in range(DEGREE + 1):
            omega[k + i, k + j] += h * (2 * da[:, i] * da[:, j] + da[:, i] * db[:, j] + db[:, i] * da[:, j] + 2 * db[:, i] * db[:, j])
    return omega


def solve_coefficients(knots: np.ndarray, xtwx: np.ndarray, xtwy: np.ndarray,
                       spar: float = SPAR) -> np.ndarray:
    """Spline coefficients from the normal equations and the knots."""
    omega = penalty_matrix(knots)
    m = len(xtwy)
    idx = np.arange(2, m - 3) if m > 5 else np.arange(m)
    ratio = np.trace(xtwx[np.ix_(idx, idx)]) / max(np.trace(omega[np.ix_(idx, idx)]), 1e-300)
    lam = ratio * 256.0 ** (3 * spar - 1)
    return np.linalg.solve(xtwx + lam * omega, xtwy)


#: The fit on one knot interval: its cubic, and where the interval lies.
_PIECE = ("__left", "__width", "__c0", "__c1", "__c2", "__c3")
_PIECE_SCHEMA = StructType([StructField("__key", StringType()), StructField("__ival", LongType()),
                            *[StructField(name, DoubleType()) for name in _PIECE]])


#: Entries that the readings between two knots add to: products of two basis values, upper triangle.
_PAIRS = [(a, b) for a in range(DEGREE + 1) for b in range(a, DEGREE + 1)]


def _solve_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Coefficients of one series from the sums of each of its knot intervals."""
    at = pdf["ival"].to_numpy(dtype=int)
    knots = np.append(np.sort(pdf["left"].to_numpy(dtype=float)), pdf["right"].max())
    m = len(knots) + DEGREE - 1
    xtwx = np.zeros((m, m))
    xtwy = np.zeros(m)
    for a, b in _PAIRS:
        xtwx[at + a, at + b] += pdf[f"a{a}{b}"].to_numpy(dtype=float)
    for a in range(DEGREE + 1):
        xtwy[at + a] += pdf[f"y{a}"].to_numpy(dtype=float)
    coef = solve_coefficients(knots, xtwx + np.triu(xtwx, 1).T, xtwy)
    return pd.DataFrame({"__key": [pdf["__key"].iloc[0]], "coef": [coef.tolist()]})


def _fit_series(pdf: pd.DataFrame) -> pd.DataFrame:
    """The fitted cubic of each knot interval of one series, from the interval's sums of powers."""
    pdf = pdf.sort_values("ival", ignore_index=True)
    knots = np.append(pdf["left"].to_numpy(dtype=float), pdf["right"].iloc[-1])
    cubics = basis_cubics(knots)
    s = pdf[[f"s{d}" for d in range(2 * DEGREE + 1)]].to_numpy(dtype=float)
    sy = pdf[[f"sy{d}" for d in range(DEGREE + 1)]].to_numpy(dtype=float)
    powers = np.arange(DEGREE + 1)
    products = np.einsum("iad,ibe,ide->iab", cubics, cubics, s[:, powers[:, None] + powers])
    sums = {f"a{a}{b}": products[:, a, b] for a, b in _PAIRS} | {
        f"y{a}": (cubics[:, a] * sy).sum(axis=1) for a in range(DEGREE + 1)}
    coef = np.array(_solve_group(pdf[["__key", "ival", "left", "right"]].assign(**sums))["coef"][0])
    fit = np.einsum("iad,ia->id", cubics, coef[np.arange(len(cubics))[:, None] + powers])
    return pd.DataFrame({"__key": pdf["__key"], "__ival": pdf["ival"], "__left": knots[:-1], "__width": np.diff(knots),
                         **{f"__c{d}": fit[:, d] for d in powers}})


def smooth_scores(scored: DataFrame, key: str = "t_uid", time_col: str = "t_date",
                  value_col: str = "confidence", out_col: str = "smoothed",
                  spar: float = SPAR) -> DataFrame:
    """Add ``out_col``: the smoothing-spline fit of ``value_col`` against time."""
    if spar != SPAR:
        raise ValueError("only the fixed smoothing parameter is supported")
    spark = scored.sparkSession
    rows = rank_times_within(scored, [key], time_col, "__rank").withColumn("__x", F.unix_micros(F.col(time_col)).cast("double"))
    stats = rows.groupBy(key).agg(F.min("__x").alias("__x0"), F.max("__x").alias("__x1"), F.coalesce(F.max("__rank"), F.lit(0)).alias("__n"))
    stats = materialize(spark, stats.withColumn("__nk", knot_count_col(F.col("__n"))), "spline-stats")
    n, nk, rank = F.col("__n"), F.col("__nk"), F.col("__rank")
    fit = (n >= 4)
    # Interval of each time: last knot index at or below its rank.
    interval = F.least(F.floor((rank * (nk - 1) + (n - 2)) / (n - 1)) - 1, nk - 2)
    rows = rows.join(stats, key).withColumns({
        "__xs": F.when(fit, (F.col("__x") - F.col("__x0")) / (F.col("__x1") - F.col("__x0"))),
        "__ival": F.when(fit, interval).cast("long")})
    # Knot k sits at rank 1 + floor((n - 1) * k / (nk - 1)).
    k_cand = F.floor(((rank - 1) * (nk - 1) + (n - 2)) / (n - 1))
    is_knot = (1 + F.floor((n - 1) * k_cand / (nk - 1))) == rank
    # At most a few hundred knots per series; written so joins broadcast it.
    knots = materialize(spark, rows.where(F.when(fit, is_knot)).groupBy(key).agg(
        F.sort_array(F.collect_set("__xs")).alias("__knots")), "spline-knots")
    left, right = F.get("__knots", F.col("__ival")), F.get("__knots", F.col("__ival") + 1)
    placed = rows.where(F.col("__xs").isNotNull()).join(knots, key).select(
        F.col(key).alias("__key"), F.col("__ival").alias("ival"), left.alias("left"), right.alias("right"),
        ((F.col("__xs") - left) / (right - left)).alias("s"), F.col(value_col).cast("double").alias("y"))

    def power(d: int) -> Column:
        return reduce(lambda a, b: a * b, [F.col("s")] * d, F.lit(1.0))
    sums = placed.groupBy("__key", "ival").agg(
        F.min("left").alias("left"), F.max("right").alias("right"),
        *[F.sum(power(d)).alias(f"s{d}") for d in range(2 * DEGREE + 1)],
        *[F.sum(power(d) * F.col("y")).alias(f"sy{d}") for d in range(DEGREE + 1)])
    # Ship the solver by value: Python workers then need NumPy and pandas only,
    # not this package on their import path.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    pieces = materialize(spark, sums.groupBy("__key").applyInPandas(_fit_series, _PIECE_SCHEMA).withColumnRenamed("__key", key), "spline-pieces")
    s = (F.col("__xs") - F.col("__left")) / F.col("__width")
    cubic = F.col("__c0") + s * (F.col("__c1") + s * (F.col("__c2") + s * F.col("__c3")))
    # A reading without a time has no place on a curve.
    return rows.where(~fit | F.col("__xs").isNotNull()).join(pieces, [key, "__ival"], "left").select(
        *scored.columns, F.when(fit, cubic).otherwise(F.col(value_col).cast("double")).alias(out_col))
