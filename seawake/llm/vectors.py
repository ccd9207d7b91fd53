"""Rows of vectors as matrices, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is not null or empty and has only finite components."""
    wrong = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return rows.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.exists(
        F.col(vector), lambda x: F.coalesce(wrong(x.cast("double")), F.lit(True))))


def matrix(column: pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    """A list column of equally long vectors as one matrix."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return flat.reshape(len(column), -1)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, highest first, ties to the smaller id."""
    if len(scores) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]


def merge_best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows (query_id, vec_id, score) of each query, with their rank from 1."""
    from pyspark.sql import Window

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
