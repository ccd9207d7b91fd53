"""Exact quantiles against a plain sort."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from seawake.operators.order_statistics import exact_quantiles

SHARES = [0.0, 0.25, 0.5, 0.75, 1.0]


# A coarse sketch makes the search narrow its brackets over several rounds.
@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_quantiles_equal_a_sort(spark, accuracy):
    df = spark.range(20_000).select(
        F.randn(1).alias("distinct"), F.floor(F.rand(2) * 4).cast("double").alias("tied"),
        F.when(F.col("id") % 3 > 0, F.exp(F.randn(3) * 5)).alias("gaps"), F.lit(None).cast("double").alias("none"),
        F.when(F.col("id") == 5, 7.0).alias("single")).cache()
    got = exact_quantiles(df, df.columns, SHARES, accuracy)
    rows = df.toPandas()
    df.unpersist()
    for c in ("distinct", "tied", "gaps", "single"):
        assert got[c] == pytest.approx(np.quantile(rows[c].dropna(), SHARES), rel=1e-12)
    assert got["none"] == [None] * 5
