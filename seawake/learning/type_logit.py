"""Unpenalised multinomial logit of ship-type classes and the weight of its features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOGIT_FEATURES = ["length", "width", "draft", "sog", "lw_ratio", "block_coeff"]
LOGIT_SCHEMA = "class int, feature string, coefficient double, accuracy double"


def fit_type_logit(rows: DataFrame, features=tuple(LOGIT_FEATURES), max_iter: int = 400) -> DataFrame:
    """Coefficients per class and feature against the lowest class, with the accuracy on test rows.

    ``rows`` carry ``vessel_type`` and ``split``; rows with a missing feature are left out.  With fewer
    than two classes to train on there is no model and no row.
    """
    spark = rows.sparkSession
    rows = rows.dropna(subset=list(features))
    train = rows.filter("split = 'train'")
    classes = [r.vessel_type for r in train.select("vessel_type").distinct().orderBy("vessel_type").collect()]
    if len(classes) < 2:
        return spark.createDataFrame([], LOGIT_SCHEMA)
    label = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("vessel_type")).cast("double") - 1
    data = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows.withColumn("label", label)).cache()
    try:
        model = LogisticRegression(family="multinomial", regParam=0.0, maxIter=max_iter).fit(data.filter("split = 'train'"))
        accuracy = model.transform(data.filter("split = 'test'")).agg(
            F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    finally:
        data.unpersist()
    weights, intercepts = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    weights, intercepts = weights - weights[0], intercepts - intercepts[0]
    return spark.createDataFrame(
        [(int(c), name, float(value), accuracy) for i, c in enumerate(classes)
         for name, value in [("intercept", intercepts[i]), *zip(features, weights[i])]], LOGIT_SCHEMA)


def coefficient_importance(coefficients: DataFrame) -> DataFrame:
    """Size of each coefficient relative to the largest of its class, ranked; the baseline class has none."""
    size = F.abs("coefficient")
    by_class = Window.partitionBy("class")
    return (coefficients.withColumn("_max", F.max(size).over(by_class)).filter(F.col("_max") > 0)
            .withColumn("importance", size / F.col("_max"))
            .withColumn("rank", F.row_number().over(by_class.orderBy(F.desc("importance"), "feature")))
            .select("class", "feature", "importance", "rank"))
