"""Voyages, port occupancy, daily activity and encounters on made-up tracks."""

from __future__ import annotations

import datetime as dt

import pytest

from seawake.operators.encounters import vessel_encounters
from seawake.operators.voyages import daily_activity, port_occupancy, vessel_voyages
from tests.helpers import T0, messages_df, msg

DEGREE_NM = 6378137.0 * 3.141592653589793 / 180 / 1852
HOUR = 3600
STAYS = "mmsi string, port_id int, arrival timestamp, departure timestamp"


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def test_voyages_measure_every_leg_between_two_stays_and_none_within(spark):
    # Two reports in port 1, a day-long trip of 3 degrees, one report in port 2, back to port 2 after a detour, then away.
    lats = [(0, 25.0), (1, 25.5), (2, 26.5), (30, 28.5), (31, 29.0), (32, 28.5), (33, 27.0)]
    reports = messages_df(spark, [msg(i, secs=h * HOUR, lat=lat) for i, (h, lat) in enumerate(lats)])
    stays = spark.createDataFrame([("123456789", 1, at(0), at(1)), ("123456789", 2, at(30), at(30)),
                                   ("123456789", 2, at(32), at(32)), ("000000001", 1, at(0), at(9))], STAYS)
    got = sorted((r.from_port, r.to_port, r.hours, r.dist_nm / DEGREE_NM, r.speed_kn / DEGREE_NM)
                 for r in vessel_voyages(reports, stays).collect())
    assert got == [pytest.approx((1, 2, 29.0, 3.0, 3 / 29)), pytest.approx((2, 2, 2.0, 1.0, 0.5))]


def test_occupancy_counts_stays_that_touch_as_present_together(spark):
    stays = spark.createDataFrame([("1", 7, at(0.5), at(2.25)), ("2", 7, at(2.25), at(2.5)), ("3", 7, at(2.75), at(2.75)),
                                   ("4", 7, at(5), at(6)), ("4", 8, at(6.5), at(6.5))], STAYS)
    got = sorted((r.port_id, (r.hour - T0).total_seconds() / HOUR, r.vessels, r.peak, r.arrivals, r.departures)
                 for r in port_occupancy(stays).collect())
    assert got == [(7, 0, 1, 1, 1, 0), (7, 1, 1, 1, 0, 0), (7, 2, 3, 2, 2, 3), (7, 5, 1, 1, 1, 0), (7, 6, 1, 1, 0, 1),
                   (8, 6, 1, 1, 1, 1)]


def test_activity_divides_silence_between_days_and_ignores_drift(spark):
    reports = messages_df(spark, [
        msg(1, secs=22 * HOUR, sog=5.0, lat=25.0), msg(2, secs=23 * HOUR, sog=0.5, lat=26.0),
        msg(3, secs=23.5 * HOUR, sog=0.5, lat=26.1), msg(4, secs=71.5 * HOUR, lat=28.1), msg(5, mmsi="000000001")])
    got = sorted((r.mmsi, r.day.day, r.reports, r.moving_h, r.still_h, r.silent_h, round(r.dist_nm / DEGREE_NM, 6))
                 for r in daily_activity(reports).collect())
    assert got == [("000000001", 1, 1, 0, 0, 0, 0), ("123456789", 1, 3, 1, 0.5, 0.5, round(1 + 2 / 96, 6)),
                   ("123456789", 2, 0, 0, 0, 24, 1), ("123456789", 3, 1, 0, 0, 23.5, round(2 * 23.5 / 48, 6))]


def test_encounters_keep_the_closest_and_earliest_approach(spark):
    near, far = 4.99 / DEGREE_NM, 5.01 / DEGREE_NM
    reports = messages_df(spark, [
        msg(1, mmsi="000000001", secs=24 * HOUR - 60, lat=25.0), msg(2, mmsi="000000002", secs=24 * HOUR + 60, lat=25 + near),
        msg(3, mmsi="000000001", secs=24 * HOUR + 60, lat=25.0), msg(4, mmsi="000000003", secs=24 * HOUR + 60, lat=25 - far),
        msg(5, mmsi="000000002", secs=24 * HOUR + 181, lat=25.0), msg(6, mmsi="000000004", secs=24 * HOUR, lat=25.0, sog=1.0),
        msg(7, mmsi="000000002", secs=24 * HOUR + 180, lat=25 - near)])
    got = sorted((r.mmsi_a, r.mmsi_b, r.day.day, r.meetings, round(r.closest_nm, 6), (r.ts_b - r.ts_a).total_seconds())
                 for r in vessel_encounters(reports).collect())
    assert got == [("000000001", "000000002", 1, 1, 4.99, 120), ("000000001", "000000002", 2, 2, 4.99, 0),
                   ("000000002", "000000003", 2, 1, 0.02, -120)]
