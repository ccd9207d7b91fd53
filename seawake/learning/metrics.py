"""Scoring stored predictions: vessel votes, confusion matrices and summary metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.functions.codes import type_tens
from seawake.functions.distributions import binom_upper_tail_col, clopper_pearson_cols

CLASSES = (60, 70, 80)


def vote_by_vessel(scored: DataFrame, classes=CLASSES) -> DataFrame:
    """One type per vessel by majority vote and by mean class probability.

    Ties go to the lowest class.  Vote counts are a partial aggregate per
    (vessel, class); probabilities are averaged per vessel.
    """
    votes = scored.groupBy("mmsi", "predicted_type").agg(F.count(F.lit(1)).alias("_n"))
    vote = votes.groupBy("mmsi").agg(
        F.max_by(F.struct("predicted_type", "_n"), F.struct(F.col("_n"), -F.col("predicted_type"))).alias("_v"),
        F.sum("_n").alias("reports"))
    means = scored.groupBy("mmsi").agg(*[F.avg(F.col("probabilities")[i]).alias(f"_p{i}")
                                         for i in range(len(classes))])
    best = F.greatest(*[F.struct(F.col(f"_p{i}").alias("p"), F.lit(-c).alias("neg"), F.lit(c).alias("cls"))
                        for i, c in enumerate(classes)])
    means = means.select("mmsi", best.alias("_b"))
    return (vote.join(means, "mmsi").select(
        "mmsi", F.col("reports").cast("bigint"), F.col("_v.predicted_type").cast("int").alias("vote_type"),
        (F.col("_v._n") / F.col("reports")).alias("vote_share"),
        F.col("_b.cls").cast("int").alias("prob_type"), F.col("_b.p").alias("prob_mean")))


def confusion_cells(predictions: DataFrame, typed: DataFrame, classes=CLASSES) -> DataFrame:
    """All class pairs (true, predicted) with counts; truth is the report's type in tens."""
    truth = (typed.select("id", "vessel_type").dropDuplicates(["id"])
             .select("id", type_tens("vessel_type").alias("true_type"))
             .filter(F.col("true_type").isNotNull()))
    pairs = (predictions.select("id", F.col("predicted_type").cast("int").alias("predicted_type"))
             .join(truth, "id")
             .groupBy("true_type", "predicted_type").agg(F.count(F.lit(1)).alias("count")))
    grid = F.array(*[F.struct(F.lit(t).alias("true_type"), F.lit(p).alias("predicted_type"))
                     for t in classes for p in classes])
    spark = predictions.sparkSession
    cells = spark.range(1).select(F.inline(grid))
    return (cells.join(pairs, ["true_type", "predicted_type"], "left")
            .select("true_type", "predicted_type", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def classification_metrics(cells: DataFrame) -> DataFrame:
    """Accuracy with exact interval, no-information rate test, kappa, macro and weighted F1."""
    t = cells.groupBy(F.col("true_type").alias("c")).agg(F.sum("count").alias("true_n"))
    p = cells.groupBy(F.col("predicted_type").alias("c")).agg(F.sum("count").alias("pred_n"))
    d = cells.filter(F.col("true_type") == F.col("predicted_type")).select(
        F.col("true_type").alias("c"), F.col("count").alias("tp"))
    per = t.join(p, "c", "full").join(d, "c", "full").fillna(0, subset=["true_n", "pred_n", "tp"])
    prec = F.when(F.col("pred_n") > 0, F.col("tp") / F.col("pred_n"))
    rec = F.when(F.col("true_n") > 0, F.col("tp") / F.col("true_n"))
    f1 = F.coalesce(F.when((prec + rec) > 0, 2 * prec * rec / (prec + rec)), F.lit(0.0))
    per = per.withColumn("f1", f1).withColumn("present", (F.col("true_n") > 0) | (F.col("pred_n") > 0))
    agg = per.agg(
        F.sum("true_n").alias("n"), F.sum("tp").alias("correct"),
        F.max("true_n").alias("max_true"),
        F.sum(F.col("true_n") * F.col("pred_n")).alias("_tp_sum"),
        F.avg(F.when(F.col("present"), F.col("f1"))).alias("macro_f1"),
        F.sum(F.col("f1") * F.col("true_n")).alias("_wf1"))
    # Without a usable truth there is nothing to divide by, and every score is null.
    n = F.when(F.col("n") > 0, F.col("n").cast("double"))
    lower, upper = clopper_pearson_cols(F.col("correct"), n)
    po = F.col("correct") / n
    pe = F.col("_tp_sum") / (n * n)
    nir = F.col("max_true") / n
    return agg.select(
        F.col("n").cast("bigint"), po.alias("accuracy"), lower.alias("accuracy_lower"),
        upper.alias("accuracy_upper"), nir.alias("nir"),
        binom_upper_tail_col(F.col("correct"), n, nir).alias("p_value_nir"),
        F.when(pe < 1, (po - pe) / (1 - pe)).alias("kappa"),
        "macro_f1", (F.col("_wf1") / n).alias("weighted_f1"))
