"""Jobs preparing learning inputs and scoring stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seawake.learning import metrics, prepare, regress
from seawake.operators import trajectory as tr
from seawake.plans.common import CLEANED_CTE, TYPED_MESSAGES_SQL, cleaned_messages, stored_messages, typed_messages
from seawake.sources.store import materialize
from seawake.sources.tables import read_table

CLUSTER_FEATURES = ["lat", "lon", "sog", "cog", "length", "width", "draft", "heading", "vessel_type"]


def _classifier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the type classifier, written once."""
    reports = stored_messages(spark, data_dir, *tr.LAG_COLS, "length", "width", "draft", "vessel_type")
    return materialize(spark, prepare.classifier_rows(reports), "classifier_rows")


def split_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.split_rows(cleaned_messages(spark, data_dir).select("mmsi", "ts", "id"))


def split_stratified_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = (cleaned_messages(spark, data_dir).filter(F.col("vessel_type").isin(60, 70, 80))
            .select("mmsi", "ts", "id", "vessel_type"))
    return prepare.split_stratified(rows, "vessel_type").select("mmsi", "ts", "id", "vessel_type", "split")


def split_by_vessel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = tr.horizon_labels(cleaned_messages(spark, data_dir)).select("mmsi")
    return prepare.split_vessels(labelled)


def encode_type_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cleaned_messages(spark, data_dir).dropna(subset=CLUSTER_FEATURES)
    return prepare.encode_labels(rows, "vessel_type")


def class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.class_weights(prepare.classifier_rows(cleaned_messages(spark, data_dir)))


def impute_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.impute_stats(_classifier_rows(spark, data_dir))


def standardize_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _classifier_rows(spark, data_dir)
    imputed = prepare.impute(rows, prepare.impute_stats(rows))
    return prepare.scale_stats(imputed)


def poly_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _classifier_rows(spark, data_dir)
    imputed = prepare.impute(rows, prepare.impute_stats(rows))
    return imputed.select("mmsi", "ts", prepare.poly_terms(imputed).alias("terms"))


def fit_speed_linear_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tanker speed on length and draft: exact least squares on a seeded 70/30 row split."""
    rows = (cleaned_messages(spark, data_dir)
            .filter((F.col("vessel_type") == 80) & F.col("sog").between(0, 50)
                    & F.col("length").isNotNull() & F.col("draft").isNotNull())
            .select("id", "sog", "length", "draft"))
    return regress.fit_speed_linear(prepare.split_rows(rows))


def vote_vessel_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.vote_by_vessel(read_table(spark, data_dir, "type_predictions"))


def type_confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_cells(read_table(spark, data_dir, "type_predictions"),
                                   typed_messages(spark, data_dir))


def type_classification_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_metrics(type_confusion_matrix_job(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

_CLASSIFIER = CLEANED_CTE + """,
k1 AS (
  SELECT *, CAST(coalesce(date_diff('second', lag(ts) OVER w, ts), 0) AS DOUBLE) AS dt,
         coalesce(lat - lag(lat) OVER w, 0) AS dx, coalesce(lon - lag(lon) OVER w, 0) AS dy
  FROM cleaned WINDOW w AS (PARTITION BY mmsi ORDER BY ts, id)
),
k2 AS (SELECT *, sqrt(dx * dx + dy * dy) / (dt + 0.000001) AS speed_calc FROM k1),
k3 AS (SELECT *, coalesce(speed_calc - lag(speed_calc) OVER (PARTITION BY mmsi ORDER BY ts, id), 0) AS accel
       FROM k2),
clf AS (SELECT * FROM k3 WHERE vessel_type BETWEEN 60 AND 89 AND sog > 0 AND sog < 50)
"""

CLASS_WEIGHTS_SQL = _CLASSIFIER + """
SELECT vessel_type, count(*) AS n_c,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM clf GROUP BY vessel_type
"""

IMPUTE_MEDIAN_SQL = _CLASSIFIER + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, median({c}) AS median, count(*) - count({c}) AS missing FROM clf"
    for c in prepare.CLASSIFIER_FEATURES)

ENCODE_TYPE_LABELS_SQL = CLEANED_CTE + """
SELECT vessel_type, CAST(row_number() OVER (ORDER BY vessel_type) - 1 AS INTEGER) AS label, count(*) AS rows
FROM cleaned
WHERE lat IS NOT NULL AND lon IS NOT NULL AND sog IS NOT NULL AND cog IS NOT NULL AND length IS NOT NULL
  AND width IS NOT NULL AND draft IS NOT NULL AND heading IS NOT NULL AND vessel_type IS NOT NULL
GROUP BY vessel_type
"""

VOTE_VESSEL_TYPES_SQL = """
WITH v AS (SELECT mmsi, predicted_type, count(*) AS n FROM type_predictions GROUP BY ALL),
best AS (SELECT mmsi, predicted_type, n FROM v
         QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY n DESC, predicted_type) = 1),
tot AS (SELECT mmsi, count(*) AS reports, avg(probabilities[1]) AS p60, avg(probabilities[2]) AS p70,
               avg(probabilities[3]) AS p80 FROM type_predictions GROUP BY mmsi),
pr AS (SELECT mmsi, reports,
              CASE WHEN p60 >= p70 AND p60 >= p80 THEN 60 WHEN p70 >= p80 THEN 70 ELSE 80 END AS prob_type,
              greatest(p60, p70, p80) AS prob_mean FROM tot)
SELECT pr.mmsi, pr.reports, CAST(best.predicted_type AS INTEGER) AS vote_type,
       best.n / pr.reports AS vote_share, prob_type, prob_mean
FROM pr JOIN best USING (mmsi)
"""

TYPE_CONFUSION_MATRIX_SQL = f"""
WITH typed AS ({TYPED_MESSAGES_SQL}),
once AS (SELECT id, vessel_type FROM typed QUALIFY row_number() OVER (PARTITION BY id) = 1),
truth AS (SELECT id, CAST(floor(vessel_type / 10) * 10 AS INTEGER) AS true_type FROM once
          WHERE vessel_type BETWEEN 60 AND 89),
pairs AS (SELECT t.true_type, p.predicted_type FROM type_predictions p JOIN truth t USING (id)),
grid AS (SELECT a.c AS true_type, b.c AS predicted_type
         FROM (VALUES (60), (70), (80)) a(c) CROSS JOIN (VALUES (60), (70), (80)) b(c))
SELECT g.true_type, g.predicted_type, count(p.true_type) AS count
FROM grid g LEFT JOIN pairs p ON p.true_type = g.true_type AND p.predicted_type = g.predicted_type
GROUP BY ALL
"""
