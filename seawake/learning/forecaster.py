"""Forecasting vessel positions with one forest per horizon and direction.

The forests learn how far a vessel gets along its course and to the side of it,
not where it ends up, so that they carry over to waters and vessels they have
not seen.  Distances are in degrees of latitude.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.functions.geo import MEAN_RADIUS_M, haversine_km
from seawake.learning.clusters import in_fixed_order
from seawake.operators.trajectory import HORIZONS_MIN

FORECAST_FEATURES = ["sog", "cog", "heading", "lat", "lon"]


def _moves(horizons) -> dict[str, str]:
    """SQL for the way of each labelled row: ``ahead_{h}`` along its course and ``aside_{h}`` to the right of it."""
    out = {}
    for h in horizons:
        north, east = f"(lat_{h} - lat)", f"(lon_{h} - lon) * cos(radians(lat))"
        out[f"ahead_{h}"] = f"{north} * cos(radians(cog)) + {east} * sin(radians(cog))"
        out[f"aside_{h}"] = f"{east} * cos(radians(cog)) - {north} * sin(radians(cog))"
    return out


def _positions(horizons) -> SQLTransformer:
    """A stage that turns predicted ways into ``pred_lat_{h}`` and ``pred_lon_{h}``."""
    places = []
    for h in horizons:
        ahead, aside = f"pred_ahead_{h}", f"pred_aside_{h}"
        places += [f"lat + {ahead} * cos(radians(cog)) - {aside} * sin(radians(cog)) AS pred_lat_{h}",
                   f"lon + ({ahead} * sin(radians(cog)) + {aside} * cos(radians(cog))) / cos(radians(lat)) AS pred_lon_{h}"]
    return SQLTransformer(statement=f"SELECT *, {', '.join(places)} FROM __THIS__")


def fit_forecaster(train: DataFrame, horizons=HORIZONS_MIN, trees: int = 20, depth: int = 8, leaf: int = 10,
                   seed: int = 42) -> PipelineModel:
    """Forests for the ways to ``lat_{h}`` and ``lon_{h}``, as one pipeline.

    ``train`` holds complete rows.  Predictions go to ``pred_lat_{h}`` and ``pred_lon_{h}``.
    """
    assemble = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features")
    moves = _moves(horizons)
    rows = in_fixed_order(assemble.transform(train).select(
        "id", "features", *[F.expr(way).alias(name) for name, way in moves.items()])).cache()

    def fit(name: str) -> RandomForestRegressionModel:
        return RandomForestRegressor(labelCol=name, predictionCol=f"pred_{name}", numTrees=trees, maxDepth=depth,
                                     minInstancesPerNode=leaf, featureSubsetStrategy="all", seed=seed).fit(rows)

    try:
        with ThreadPoolExecutor(len(moves)) as pool:
            forests = list(pool.map(fit, moves))
    finally:
        rows.unpersist()
    return PipelineModel([assemble, *forests, _positions(horizons)])


def forecast_errors(model: PipelineModel, rows: DataFrame, horizons=HORIZONS_MIN) -> DataFrame:
    """Errors per split and horizon, beside those of a vessel that stays where it is."""
    scored = model.transform(rows)
    each = F.array(*[F.struct(F.lit(h).alias("horizon_min"), F.col(f"lat_{h}").alias("true_lat"), F.col(f"lon_{h}").alias("true_lon"),
                              F.col(f"pred_lat_{h}").alias("pred_lat"), F.col(f"pred_lon_{h}").alias("pred_lon"))
                     for h in horizons])
    return (scored.select("split", "lat", "lon", F.inline(each)).groupBy("split", "horizon_min").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("pred_lat") - F.col("true_lat"), 2))).alias("rmse_lat"),
        F.sqrt(F.avg(F.pow(F.col("pred_lon") - F.col("true_lon"), 2))).alias("rmse_lon"),
        F.avg(haversine_km("pred_lat", "pred_lon", "true_lat", "true_lon", MEAN_RADIUS_M)).alias("mae_km"),
        F.avg(haversine_km("lat", "lon", "true_lat", "true_lon", MEAN_RADIUS_M)).alias("baseline_mae_km")))


def forecast(model: PipelineModel, latest: DataFrame, horizons=HORIZONS_MIN) -> DataFrame:
    """One row per vessel and horizon from each vessel's latest report; incomplete reports are left out."""
    each = F.array(*[F.struct(F.lit(h).alias("horizon_min"), F.col(f"pred_lat_{h}").alias("predicted_lat"),
                              F.col(f"pred_lon_{h}").alias("predicted_lon")) for h in horizons])
    return (model.transform(latest.dropna(subset=FORECAST_FEATURES))
            .select("mmsi", F.col("ts").alias("base_ts"), F.inline(each)))
