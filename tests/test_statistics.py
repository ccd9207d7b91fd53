import math


def test_classification_metrics_example(spark):
    from seawake.learning.metrics import classification_metrics
    # True 71, 80, 80, 80, 70 (tens 70, 80, 80, 80, 70) against 71, 80, 80, 80, 60.
    cells = spark.createDataFrame([(70, 70, 1), (80, 80, 3), (70, 60, 1)],
                                  "true_type int, predicted_type int, count long")
    r = classification_metrics(cells).first()
    assert r.n == 5 and abs(r.accuracy - 0.8) < 1e-12 and abs(r.nir - 0.6) < 1e-12


def test_ols_recovers_plane(spark):
    from seawake.learning.regress import fit_speed_linear
    rows = [(i, 2.0 + 0.5 * i + 3.0 * (i % 7), float(i), float(i % 7), "train" if i % 4 else "test")
            for i in range(1, 60)]
    df = spark.createDataFrame(rows, "id long, sog double, length double, draft double, split string")
    r = fit_speed_linear(df).first()
    assert abs(r.b0 - 2.0) < 1e-8 and abs(r.b1 - 0.5) < 1e-10 and abs(r.b2 - 3.0) < 1e-9
    assert r.rmse < 1e-8 and r.n_train + r.n_test == 59
