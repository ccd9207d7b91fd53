"""Least-squares fits from sufficient statistics.

The normal equations need only sums of products, which one aggregate
computes on the executors; the small system is solved on the driver and the
test errors come from a second aggregate with the coefficients as literals.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_ols(train: DataFrame, y: str, xs: list[str]) -> list[float] | None:
    """Coefficients [b0, b1, ...] of y = b0 + sum(bi * xi); None when singular."""
    cols = ["_one", *xs]
    t = train.withColumn("_one", F.lit(1.0))
    aggs = [F.sum(F.col(a) * F.col(b)).alias(f"{a}__{b}") for i, a in enumerate(cols) for b in cols[i:]]
    aggs += [F.sum(F.col(a) * F.col(y)).alias(f"{a}__y") for a in cols]
    row = t.agg(*aggs).first()
    k = len(cols)
    xtx = np.zeros((k, k))
    for i, a in enumerate(cols):
        for j in range(i, k):
            v = row[f"{a}__{cols[j]}"] or 0.0
            xtx[i, j] = xtx[j, i] = v
    xty = np.array([row[f"{a}__y"] or 0.0 for a in cols])
    if np.linalg.matrix_rank(xtx) < k:
        return None
    return [float(b) for b in np.linalg.solve(xtx, xty)]


def fit_speed_linear(rows: DataFrame, y: str = "sog", xs=("length", "draft")) -> DataFrame:
    """OLS on the 'train' rows, RMSE and MAE on the 'test' rows, in one result row."""
    xs = list(xs)
    train = rows.filter(F.col("split") == "train")
    coef = fit_ols(train, y, xs)
    pred = None
    if coef is not None:
        pred = F.lit(coef[0])
        for b, x in zip(coef[1:], xs):
            pred = pred + F.lit(b) * F.col(x)
    err = (pred - F.col(y)) if pred is not None else F.lit(None).cast("double")
    stats = rows.agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.sqrt(F.avg(F.when(F.col("split") == "test", err * err))).alias("rmse"),
        F.avg(F.when(F.col("split") == "test", F.abs(err))).alias("mae"))
    b = coef or [None] * (len(xs) + 1)
    return stats.select(*[F.lit(v).cast("double").alias(f"b{i}") for i, v in enumerate(b)],
                        F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"), "rmse", "mae")
