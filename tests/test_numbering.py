from pyspark.sql import functions as F
from seawake.learning.metrics import classification_metrics
from seawake.operators.profiling import crosstab_cells
from seawake.operators.vessels import global_row_number


def test_every_row_gets_its_own_number(spark):
    n = 3_000_000
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        rows = spark.range(n).select(F.xxhash64("id").alias("h"), "id")
        got = global_row_number(rows, [F.col("h"), F.col("id")]).agg(
            F.count("*"), F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert tuple(got) == (n, 1, n, n)


def test_crosstab_compares_classes_exactly(spark):
    df = spark.createDataFrame([(70, "A"), (70, "a"), (80, "B.1"), (80, None)], "vessel_type int, transceiver_class string")
    got = {(r.vessel_type, r.transceiver_class): r["count"] for r in crosstab_cells(df).collect()}
    assert got == {(70, "A"): 1, (70, "a"): 1, (70, "B.1"): 0, (80, "A"): 0, (80, "a"): 0, (80, "B.1"): 1}


def test_metrics_without_truth(spark):
    cells = spark.createDataFrame([(60, 60, 0), (60, 70, 0)], "true_type int, predicted_type int, count long")
    row = classification_metrics(cells).first()
    assert row.n == 0 and row.accuracy is None and row.kappa is None
