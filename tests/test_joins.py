import datetime as dt

from seawake.operators.temporal_joins import forecast_error_asof, forecast_error_window
from tests.helpers import T0, messages_df, msg


def _forecast(spark, mmsi=123456789, horizon=5):
    return spark.createDataFrame([(mmsi, T0, horizon, 29.0, -90.0)],
                                 "mmsi long, base_ts timestamp, horizon_min int, predicted_lat double, predicted_lon double")


def test_asof_tie_goes_to_earlier(spark):
    rows = [msg(1, secs=300 - 60, lat=29.1), msg(2, secs=300 + 60, lat=29.2)]
    r = forecast_error_asof(_forecast(spark), messages_df(spark, rows)).first()
    assert r.actual_lat == 29.1 and r.actual_ts == T0 + dt.timedelta(seconds=240)


def test_asof_outside_tolerance_is_null(spark):
    rows = [msg(1, secs=300 + 301, lat=29.1)]
    r = forecast_error_asof(_forecast(spark), messages_df(spark, rows)).first()
    assert r.actual_lat is None and r.error_km is None


def test_band_mean(spark):
    rows = [msg(1, secs=300 - 120, lat=29.0), msg(2, secs=300 + 120, lat=30.0), msg(3, secs=300 + 121, lat=40.0)]
    r = forecast_error_window(_forecast(spark), messages_df(spark, rows)).first()
    assert r.n_reports == 2 and abs(r.truth_lat - 29.5) < 1e-12
