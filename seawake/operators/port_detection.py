"""Finding ports as clusters of moored reports.

Two moored reports are neighbours when their (lat, lon) lie within ``eps``
degrees (Euclidean); a port is a connected component of that relation
(density clustering with a minimum of one point, so there is no noise).

A neighbour join over reports would be quadratic inside every port, where
ships report the same berth over and over.  Instead:

1. Reports collapse to distinct coordinates, and coordinates to grid cells
   of side ``eps / (4 * sqrt 2)``.  A cell's diagonal is below ``eps``, so
   every cell is already connected and becomes one graph node.
2. Candidate edges join each cell to the cells within ``eps`` of it by an
   equi-join on shifted cell keys (a fixed set of offsets, no range join).
   Most pairs are decided by their bounding boxes alone: farthest corners
   within ``eps`` means connected, nearest edges beyond it means not.
   Undecided pairs are cut into ever smaller squares that are judged the same
   way, and only squares with few points compare them one by one.  The work of
   a pair then hardly grows with the reports in its cells.
3. Components come from min-label propagation over the cell graph, with a
   checkpoint each round so lineage stays short, until no label changes.
4. Ports are numbered 1, 2, ... by their lowest report id.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seawake.operators.tracks import add_neighbors, add_running_sum
from seawake.session import checkpoint_dir
from seawake.sources.store import materialize

EPS_DEG = 0.045
MOORED_STATUS = 5
_SUBDIV = 4
_FUZZ = 1e-12
_CELL_BITS = 32
_CUT_BITS = 2
_FINEST_BITS = 20
_FEW_PAIRS = 64


def _cell_side(eps: float) -> float:
    return eps / (_SUBDIV * math.sqrt(2.0))


def _cell_id(cy, cx):
    return (cy.cast("long") * F.lit(1 << _CELL_BITS)) + (cx.cast("long") + F.lit(1 << (_CELL_BITS - 1)))


def _offsets(eps: float) -> list[tuple[int, int]]:
    """Cell offsets (dy, dx) whose cells can hold points within eps; one of each +/- pair."""
    side = _cell_side(eps)
    reach = int(math.ceil(eps / side))
    out = []
    for dy in range(-reach, reach + 1):
        for dx in range(-reach, reach + 1):
            if (dy, dx) <= (0, 0):
                continue
            # Nearest possible distance between the two cells.
            gy = max(abs(dy) - 1, 0) * side
            gx = max(abs(dx) - 1, 0) * side
            if math.hypot(gy, gx) <= eps:
                out.append((dy, dx))
    return out


def _boxes(points: DataFrame, *keys) -> DataFrame:
    """The bounding box and number of the points of each key."""
    return points.groupBy(*keys).agg(
        F.min("lat").alias("y0"), F.max("lat").alias("y1"),
        F.min("lon").alias("x0"), F.max("lon").alias("x1"), F.count(F.lit(1)).alias("n"))


def _renamed(df: DataFrame, side: str, *cols: str) -> DataFrame:
    return df.withColumnsRenamed({c: f"{side}{c}" for c in cols or df.columns})


def _within_reach(pairs: DataFrame, eps: float) -> DataFrame:
    """Pairs of boxes (columns ``ay0`` ... ``bx1``) that may hold neighbours; ``sure`` if all their points are."""
    gap_y = F.greatest(F.col("by0") - F.col("ay1"), F.col("ay0") - F.col("by1"), F.lit(0.0))
    gap_x = F.greatest(F.col("bx0") - F.col("ax1"), F.col("ax0") - F.col("bx1"), F.lit(0.0))
    far_y = F.greatest(F.col("by1") - F.col("ay0"), F.col("ay1") - F.col("by0"))
    far_x = F.greatest(F.col("bx1") - F.col("ax0"), F.col("ax1") - F.col("bx0"))
    return (pairs.filter(F.sqrt(gap_y * gap_y + gap_x * gap_x) <= eps + _FUZZ)
            .withColumn("sure", F.sqrt(far_y * far_y + far_x * far_x) <= eps - _FUZZ))


def _touching(pairs: DataFrame, points: DataFrame, eps: float) -> DataFrame:
    """The cell pairs (a, b) among ``pairs`` with a point each that are neighbours.

    ``points`` are a written table with their ``cell`` and their place ``fy``, ``fx``
    on a grid 2^20 times finer.  Each turn cuts the squares of undecided pairs
    into 16 and settles those that their boxes or their few points decide.
    """
    spark = points.sparkSession

    def square(bits: int):
        return F.struct(F.shiftright("fy", bits).alias("y"), F.shiftright("fx", bits).alias("x"))

    found = []
    bits = _FINEST_BITS
    whole = points.select("cell", square(bits).alias("sq")).distinct()
    undecided = pairs.join(_renamed(whole, "a").withColumnRenamed("acell", "a"), "a").join(
        _renamed(whole, "b").withColumnRenamed("bcell", "b"), "b")
    while True:
        finer = bits - _CUT_BITS
        parts = _boxes(points, square(bits).alias("sq"), square(finer).alias("part"))
        cut = undecided.join(_renamed(parts, "a"), "asq").join(_renamed(parts, "b"), "bsq")
        cut = materialize(spark, _within_reach(cut, eps).select(
            "a", "b", F.col("apart").alias("asq"), F.col("bpart").alias("bsq"), "sure",
            (F.col("an") * F.col("bn") <= _FEW_PAIRS).alias("few")), "port_squares")
        sure = cut.filter("sure").select("a", "b").distinct()
        left = cut.join(sure, ["a", "b"], "left_anti")
        last = finer == 0
        at = points.select(square(finer).alias("sq"), "lat", "lon")
        apart = F.sqrt(F.pow(F.col("alat") - F.col("blat"), 2) + F.pow(F.col("alon") - F.col("blon"), 2))
        near = (left.filter(F.lit(True) if last else F.col("few")).join(_renamed(at, "a"), "asq").join(_renamed(at, "b"), "bsq")
                .filter(apart <= eps).select("a", "b").distinct())
        settled = materialize(spark, sure.unionByName(near), "port_links")
        found.append(settled)
        undecided = left.filter(~F.col("few")).join(settled, ["a", "b"], "left_anti").select("a", "b", "asq", "bsq")
        if last or undecided.isEmpty():
            return reduce(DataFrame.unionByName, found)
        bits = finer


def cell_graph(points: DataFrame, eps: float = EPS_DEG) -> tuple[DataFrame, DataFrame]:
    """Nodes (cell) and undirected edges (a, b) of the eps-neighbour graph of cells.

    ``points`` holds distinct ``lat``, ``lon`` values.
    """
    spark = points.sparkSession
    side = _cell_side(eps)
    # Cells are cut by halving, so a finer place shifted right is exactly the coarser one.
    pts = materialize(spark, points.select(
        "lat", "lon", F.floor(F.col("lat") / side * (1 << _FINEST_BITS)).cast("long").alias("fy"),
        F.floor(F.col("lon") / side * (1 << _FINEST_BITS)).cast("long").alias("fx"))
        .withColumn("cy", F.shiftright("fy", _FINEST_BITS)).withColumn("cx", F.shiftright("fx", _FINEST_BITS))
        .withColumn("cell", _cell_id(F.col("cy"), F.col("cx"))), "port_points")
    nodes = materialize(spark, _boxes(pts, "cell", "cy", "cx"), "port_cells")
    offs = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in _offsets(eps)])
    box = ["y0", "y1", "x0", "x1"]
    shifted = (nodes.select("*", F.inline(offs))
               .select(F.col("cell").alias("a"), *[F.col(c).alias(f"a{c}") for c in box],
                       _cell_id(F.col("cy") + F.col("dy"), F.col("cx") + F.col("dx")).alias("b")))
    other = nodes.select(F.col("cell").alias("b"), *[F.col(c).alias(f"b{c}") for c in box])
    near = materialize(spark, _within_reach(shifted.join(other, "b"), eps).select("a", "b", "sure"), "port_cell_pairs")
    edges = near.filter("sure").select("a", "b").unionByName(
        _touching(near.filter("not sure").select("a", "b"), pts, eps))
    return nodes.select("cell"), edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label) with label the least node id of the node's component.

    Min-label propagation over both edge directions, checkpointed each round
    so the plan does not grow; stops when no label changes.
    """
    checkpoint_dir(nodes.sparkSession)
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.checkpoint()
    labels = nodes.select(F.col("cell").alias("node"), F.col("cell").alias("label")).checkpoint()
    while True:
        pushed = (both.join(labels.withColumnRenamed("node", "a"), "a")
                  .select(F.col("b").alias("node"), "label"))
        new = (labels.unionByName(pushed).groupBy("node").agg(F.min("label").alias("label")))
        # Pointer jumping: adopt the label of one's label, which shortens chains.
        jumped = (new.join(new.select(F.col("node").alias("label"), F.col("label").alias("l2")),
                           "label", "left")
                  .select("node", F.least(F.col("label"), F.coalesce(F.col("l2"), F.col("label"))).alias("label")))
        jumped = jumped.checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    return labels


def detect_ports(cleaned: DataFrame, eps: float = EPS_DEG,
                 moored_status: int = MOORED_STATUS, keep=()) -> DataFrame:
    """Moored reports with ``port_id``: components numbered by lowest report id.

    ``keep`` names extra report columns to carry through.
    """
    # Read three times below, so the reports are cleaned and written once.
    moored = materialize(cleaned.sparkSession, cleaned.filter(F.col("status") == moored_status).select(
        "id", "mmsi", "ts", "lat", "lon", *keep), "moored_reports")
    side = _cell_side(eps)
    keyed = moored.withColumn("cell", _cell_id(F.floor(F.col("lat") / side), F.floor(F.col("lon") / side)))
    nodes, edges = cell_graph(moored.select("lat", "lon").distinct(), eps)
    labels = connected_components(nodes, edges)
    tagged = keyed.join(labels.withColumnRenamed("node", "cell"), "cell")
    first = tagged.groupBy("label").agg(F.min("id").alias("_first"))
    # One row per port: a small table, so a global order over it is cheap.
    numbered = first.withColumn("port_id", F.row_number().over(Window.orderBy("_first")).cast("int"))
    return (tagged.join(numbered.select("label", "port_id"), "label")
            .select("id", "mmsi", "ts", "lat", "lon", "port_id", *keep))


def port_summary(ports: DataFrame) -> DataFrame:
    """Per detected port: centroid, distinct vessels, most frequent cargo, display name.

    ``ports`` is the output of ``detect_ports`` carrying ``cargo``; the most
    frequent cargo code breaks ties towards the lowest code.
    """
    return (ports.groupBy("port_id").agg(
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
        F.count_distinct("mmsi").cast("bigint").alias("vessels"),
        F.mode("cargo", True).cast("int").alias("top_cargo"))
        .withColumn("port_name", F.concat(F.lit("Port "), F.col("port_id").cast("string"))))


def port_flows(ports: DataFrame) -> DataFrame:
    """Moves between ports from each vessel's consecutive moored reports."""
    n = add_neighbors(ports.select("mmsi", "ts", "id", "port_id"), ["port_id"], ahead=1)
    return (n.filter(F.col("port_id_next1").isNotNull() & (F.col("port_id") != F.col("port_id_next1")))
            .groupBy(F.col("port_id").alias("from_port"), F.col("port_id_next1").alias("to_port"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("moves")))


def port_stays(cleaned: DataFrame, ports: DataFrame, moored_status: int = MOORED_STATUS,
               moving_sog: float = 1.0) -> DataFrame:
    """Each vessel's stays in detected ports, from its consecutive moored reports.

    ``ports`` is the output of ``detect_ports`` over ``cleaned``.  A stay ends when the
    next moored report lies in another port, or when the vessel moved faster than
    ``moving_sog`` in between; silence does not end it.
    """
    moved = (F.col("status") != moored_status) & (F.col("sog") > moving_sog)
    trips = add_running_sum(cleaned.select("mmsi", "ts", "id", "sog", "status"), F.coalesce(moved.cast("int"), F.lit(0)), "trips")
    moored = (trips.filter(F.col("status") == moored_status).select("mmsi", "ts", "id", "trips")
              .join(ports.select("id", "port_id"), "id"))
    # Both tables are used several times below, so each is written once.
    spark = cleaned.sparkSession
    near = materialize(spark, add_neighbors(materialize(spark, moored, "moored"), ["port_id", "trips"], back=1), "moored_pairs")
    same = (F.col("port_id") == F.col("port_id_prev1")) & (F.col("trips") == F.col("trips_prev1"))
    stays = add_running_sum(near, F.when(same, 0).otherwise(1), "stay")
    minutes = (F.unix_micros("departure") - F.unix_micros("arrival")) / F.lit(60e6)
    return (stays.groupBy("mmsi", "stay", "port_id")
            .agg(F.min("ts").alias("arrival"), F.max("ts").alias("departure"), F.count(F.lit(1)).alias("reports"))
            .select("mmsi", "port_id", "arrival", "departure", minutes.alias("moored_min"), "reports"))


def dominant_flows(flows: DataFrame, summary: DataFrame, weight_div: float = 5.0,
                   weight_cap: float = 10.0) -> DataFrame:
    """Each port's strongest outgoing flow (ties to the lowest destination), with centroids."""
    best = flows.groupBy("from_port").agg(
        F.max_by(F.struct("to_port", "moves"), F.struct(F.col("moves"), -F.col("to_port"))).alias("_b"))
    best = best.select("from_port", F.col("_b.to_port").alias("to_port"), F.col("_b.moves").alias("moves"))
    c = summary.select("port_id", "lat", "lon")
    return (best.join(c.withColumnsRenamed({"port_id": "from_port", "lat": "from_lat", "lon": "from_lon"}),
                      "from_port", "left")
            .join(c.withColumnsRenamed({"port_id": "to_port", "lat": "to_lat", "lon": "to_lon"}),
                  "to_port", "left")
            .select("from_port", "to_port", "moves", "from_lat", "from_lon", "to_lat", "to_lon",
                    F.least(F.lit(weight_cap), F.col("moves") / weight_div).alias("weight")))
