"""What vessels do between and in their ports: voyages, daily activity and port occupancy.

Stays come from ``port_stays``.  Every sum over a track works on legs, the ways
between two successive reports, which are found per (vessel, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seawake.functions.geo import haversine_m
from seawake.operators.tracks import add_neighbors, add_running_sum, add_sequence_numbers
from seawake.operators.trajectory import NM_M
from seawake.sources.store import materialize

_HOUR_US = 3_600_000_000
_DAY_US = 24 * _HOUR_US


def _legs(reports: DataFrame, *columns: str) -> DataFrame:
    """Each report with ``ts_next1`` and ``leg_nm``, the time of and the distance to the vessel's next one."""
    near = add_neighbors(reports.select("mmsi", "ts", "id", "lat", "lon", *columns), ["ts", "lat", "lon"], ahead=1)
    return near.select("mmsi", "ts", "id", *columns, "ts_next1",
                       (haversine_m("lat", "lon", "lat_next1", "lon_next1") / NM_M).alias("leg_nm"))


def vessel_voyages(reports: DataFrame, stays: DataFrame) -> DataFrame:
    """One row for each pair of successive stays of a vessel, with the distance sailed in between.

    ``reports`` are the cleaned reports that ``stays`` were found in.  The distance
    follows every report from departure to arrival, whatever its status.
    """
    spark = reports.sparkSession
    stays = materialize(spark, stays.select("mmsi", "port_id", "arrival", "departure"), "stays")
    # Arrivals and departures alternate, so after an even number of them, 2n, the vessel is on voyage n.
    moments = (stays.select("mmsi", F.explode(F.array("arrival", "departure")).alias("ts"))
               .groupBy("mmsi", "ts").agg(F.count(F.lit(1)).alias("moments")))
    legs = materialize(spark, _legs(reports).join(moments, ["mmsi", "ts"], "left"), "voyage_legs")
    passed = add_running_sum(legs, F.coalesce("moments", F.lit(0)), "passed")
    sailed = (passed.filter((F.col("passed") % 2 == 0) & (F.col("passed") > 0))
              .groupBy("mmsi", (F.col("passed") / 2).cast("int").alias("voyage")).agg(F.sum("leg_nm").alias("dist_nm")))
    by_arrival = {"order": ("arrival",), "ts": "arrival"}
    pairs = add_neighbors(add_sequence_numbers(stays, "voyage", **by_arrival), ["port_id", "arrival"], ahead=1, **by_arrival)
    hours = (F.unix_micros("arrival_next1") - F.unix_micros("departure")) / F.lit(float(_HOUR_US))
    return (pairs.filter("arrival_next1 is not null").join(sailed, ["mmsi", "voyage"])
            .select("mmsi", F.col("port_id").alias("from_port"), F.col("port_id_next1").alias("to_port"), "departure",
                    F.col("arrival_next1").alias("arrival"), hours.alias("hours"), "dist_nm",
                    (F.col("dist_nm") / hours).alias("speed_kn")))


def daily_activity(reports: DataFrame, moving_sog: float = 1.0, silent_s: int = 3600) -> DataFrame:
    """Hours moving, still and silent and the distance sailed, per vessel and UTC day.

    A leg longer than ``silent_s`` is silent; otherwise the speed of its first report
    tells whether the vessel moved.  Legs across midnight are divided by time.  Days
    without reports between a vessel's first and last one have a row too.
    """
    legs = _legs(reports, "sog").withColumns({
        "start": F.unix_micros("ts"), "end": F.unix_micros(F.coalesce("ts_next1", "ts"))})
    number = lambda moment: F.floor(F.col(moment) / _DAY_US).cast("int")
    days = legs.withColumn("day_no", F.explode(F.sequence(number("start"), number("end"))))
    midnight = F.col("day_no").cast("long") * _DAY_US
    inside = F.least("end", midnight + _DAY_US) - F.greatest("start", midnight)
    length = F.col("end") - F.col("start")
    state = F.when(length > silent_s * 1_000_000, "silent").when(F.col("sog") > moving_sog, "moving").otherwise("still")
    parts = days.select("mmsi", F.date_from_unix_date("day_no").alias("day"), inside.alias("inside"), state.alias("state"),
                        (F.col("day_no") == number("start")).cast("long").alias("report"),
                        F.when(length > 0, F.col("leg_nm") * inside / length).alias("nm"))
    hours = lambda name: (F.sum(F.when(F.col("state") == name, F.col("inside")).otherwise(0)) / F.lit(float(_HOUR_US))).alias(f"{name}_h")
    return parts.groupBy("mmsi", "day").agg(
        F.sum("report").alias("reports"), hours("moving"), hours("still"), hours("silent"),
        F.coalesce(F.sum(F.when(F.col("state") != "still", F.col("nm"))), F.lit(0.0)).alias("dist_nm"))


def port_occupancy(stays: DataFrame) -> DataFrame:
    """Vessels, the most at one moment, arrivals and departures per port and UTC hour.

    A stay occupies its port from arrival to departure, both included.  Hours in which a
    port is empty have no row.
    """
    hour_of = lambda moment: F.floor(F.unix_micros(moment) / _HOUR_US)
    hours = (stays.select("mmsi", "port_id", "arrival", "departure",
                          F.explode(F.sequence(hour_of("arrival"), hour_of("departure"))).alias("hour_no"))
             .withColumn("hour", F.timestamp_seconds(F.col("hour_no") * 3600)))
    came, left = hour_of("arrival") == F.col("hour_no"), hour_of("departure") == F.col("hour_no")
    change = lambda moment, by: F.struct(moment.alias("moment"), F.lit(by).alias("change"))
    moves = F.array_compact(F.array(change(F.greatest("arrival", "hour"), 1), F.when(left, change(F.col("departure"), -1))))
    moved = hours.select("mmsi", "port_id", "hour", came.alias("came"), left.alias("left"), F.inline(moves))
    # Who comes at a moment meets who leaves at it.
    so_far = (Window.partitionBy("port_id", "hour").orderBy("moment", F.desc("change"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    once = lambda flag: F.count_if(F.col(flag) & (F.col("change") == 1))
    return (moved.withColumn("present", F.sum("change").over(so_far)).groupBy("port_id", "hour")
            .agg(F.count_distinct("mmsi").alias("vessels"), F.max("present").alias("peak"),
                 once("came").alias("arrivals"), once("left").alias("departures")))
