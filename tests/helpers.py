"""Building typed message rows for hand-made test tracks."""

from __future__ import annotations

import datetime as dt

from seawake.schema import MESSAGES

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def msg(id_, mmsi="123456789", secs=0, lat=29.0, lon=-90.0, sog=5.0, cog=90.0, heading=90.0,
        vessel_type=70, status=0, length=100.0, width=20.0, draft=5.0, cargo=70,
        transceiver_class="A", vessel_name="TEST", imo="IMO1", call_sign="CS1"):
    return (id_, mmsi, T0 + dt.timedelta(seconds=secs), lat, lon, sog, cog, heading, vessel_name,
            imo, call_sign, vessel_type, status, length, width, draft, cargo, transceiver_class)


def messages_df(spark, rows):
    return spark.createDataFrame(rows, MESSAGES)
