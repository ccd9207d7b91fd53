"""Fitted models: clusters, scores of groupings, type logits and position forecasts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from seawake.learning import forecaster
from tests.helpers import messages_df, msg


@pytest.fixture(scope="module")
def reports(spark):
    """Three made-up fleets that differ in place, speed and size."""
    rng = np.random.default_rng(7)
    rows = []
    for i in range(240):
        g = i % 3
        jitter = [float(v) for v in rng.normal(0, 0.05, 4)]
        rows.append(msg(i, mmsi=f"10000000{g}", secs=60 * i, lat=24.0 + 3 * g + jitter[0], lon=-95.0 + 5 * g + jitter[1],
                        sog=2.0 + 8 * g + jitter[2], cog=30.0 + 90 * g, heading=30.0 + 90 * g + jitter[3],
                        vessel_type=60 + 10 * g, length=50.0 + 80 * g, width=10.0 + 9 * g, draft=3.0 + 3 * g))
    return messages_df(spark, rows)


def test_each_horizon_is_forecast_by_its_own_forest(spark, reports):
    moved = reports.select("*", *[(F.col(a) + F.lit(h / 10)).alias(f"{a}_{h}") for h in (5, 10) for a in ("lat", "lon")],
                           F.lit("train").alias("split"))
    model = forecaster.fit_forecaster(moved, horizons=(5, 10), trees=5, depth=6)
    errors = {r.horizon_min: r for r in forecaster.forecast_errors(model, moved, (5, 10)).collect()}
    # The horizons lie 0.5 degrees apart, so the other horizon's forest would miss by more than half of that.
    assert errors[5].n == 240 and errors[5].rmse_lat < 0.25 and errors[10].rmse_lat < 0.25
    assert errors[10].mae_km < errors[10].baseline_mae_km
    latest = reports.filter("id < 2").unionByName(messages_df(spark, [msg(999, heading=None)]))
    out = forecaster.forecast(model, latest, (5, 10)).collect()
    assert len(out) == 4
    at = {(r.mmsi, r.horizon_min): r.predicted_lat for r in out}
    assert at["100000000", 10] - at["100000000", 5] == pytest.approx(0.5, abs=0.25)
