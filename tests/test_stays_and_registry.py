"""Port stays and the registry audit on made-up reports."""

from __future__ import annotations

from seawake.operators.port_detection import port_stays
from seawake.operators.registry import registry_audit
from tests.helpers import messages_df, msg

DAY = 86400


def test_stays_end_with_a_trip_or_another_port_but_not_with_silence(spark):
    rows = [(1, 0, 5, 0.0, 1), (2, 60, 5, 2.0, 1), (3, 120, 0, 0.5, None), (4, 3 * DAY, 5, 0.0, 1),   # one stay
            (5, 3 * DAY + 60, 0, 6.0, None), (6, 4 * DAY, 5, 0.0, 1),                                # back after a trip
            (7, 4 * DAY + 60, 5, 0.0, 2)]                                                           # next port, no trip seen
    reports = messages_df(spark, [msg(i, secs=s, status=st, sog=v) for i, s, st, v, _ in rows])
    ports = spark.createDataFrame([(i, p) for i, _, _, _, p in rows if p], "id long, port_id int")
    got = sorted((r.arrival, r.port_id, r.moored_min, r.reports) for r in port_stays(reports, ports).collect())
    assert [g[1:] for g in got] == [(1, 3 * 1440.0, 3), (1, 0.0, 1), (2, 0.0, 1)]


def test_audit_lists_only_details_that_reports_contradict(spark):
    reports = messages_df(spark, [
        msg(1, mmsi="000000007", vessel_name="sea star@@", imo="IMO1", call_sign="X", length=0.0, width=20.0),
        msg(2, mmsi="000000007", vessel_name="OTHER", imo="0", call_sign=None, length=None, width=21.0, secs=60),
        msg(3, mmsi="000000008")])
    registry = spark.createDataFrame(
        [(7, " Sea Star", "0", "Y", 90.0, 21.0, "A"), (9, "Silent", "IMO9", "Z", 50.0, 9.0, "B")],
        "mmsi long, vessel_name string, imo string, call_sign string, length double, width double, transceiver_class string")
    got = {r.mmsi: (r.registered, r.reports, r.mismatches) for r in registry_audit(registry, reports).collect()}
    assert got == {"000000007": (True, 2, ["imo", "call_sign"]), "000000008": (False, 1, []), "000000009": (True, 0, [])}
