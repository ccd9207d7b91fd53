import random
import time

from pyspark.sql import functions as F

from seawake.operators.port_detection import cell_graph, connected_components, detect_ports, port_flows
from seawake.operators.port_tagging import nearest_port, top_ports
from tests.helpers import messages_df, msg


def test_nearest_port_distance(spark):
    ports = spark.createDataFrame([(1, "Alpha", 25.0, -88.0), (2, "Beta", 22.0, -91.0)],
                                  "port_no int, port_name string, lat double, lon double")
    df = messages_df(spark, [msg(1, lat=25.1, lon=-88.0), msg(2, secs=1, lat=28.0, lon=-80.0)])
    out = {r.id: r for r in nearest_port(df, ports).collect()}
    assert out[1].port_name == "Alpha" and abs(out[1].dist_km - 11.132) < 0.001
    assert out[2].port_name is None and out[2].dist_km > 15


def test_top_ports_order(spark):
    tagged = spark.createDataFrame([("B",), ("A",), ("A",), ("B",), ("C",), (None,)], "port_name string")
    got = [(r.rank, r.port_name, r.messages) for r in top_ports(tagged, 2).collect()]
    assert got == [(1, "A", 2), (2, "B", 2)]


def test_detect_ports_components(spark):
    # Moored points at offsets 0, 0.04, 0.08 and 0.2 degrees: ports of three and one.
    rows = [msg(i + 1, mmsi=f"20000000{i}", lat=29.0 + d, lon=-90.0, status=5)
            for i, d in enumerate([0.0, 0.04, 0.08, 0.2])]
    out = {r.id: r.port_id for r in detect_ports(messages_df(spark, rows)).collect()}
    assert out[1] == out[2] == out[3] == 1 and out[4] == 2


def test_port_flows_counts_changes(spark):
    ports = spark.createDataFrame(
        [(1, "300000000", msg(1)[2], 1), (2, "300000000", msg(2, secs=60)[2], 1),
         (3, "300000000", msg(3, secs=120)[2], 2), (4, "300000000", msg(4, secs=180)[2], 1)],
        "id long, mmsi string, ts timestamp, port_id int")
    got = sorted((r.from_port, r.to_port, r.moves) for r in port_flows(ports).collect())
    assert got == [(1, 2, 1), (2, 1, 1)]


def test_ports_equal_plain_components(spark):
    # Made-up berths whose distances lie around the reach of a port, some of them exactly on it.
    draw = random.Random(5)
    spots = [(29.0 + 0.04 * draw.randrange(12), -90.0 + 0.045 * draw.randrange(12)) for _ in range(25)]
    points = sorted({(round(lat + draw.uniform(0, 0.006), 5), round(lon + draw.uniform(0, 0.006), 5))
                     for lat, lon in spots for _ in range(20)} | set(spots))
    group = list(range(len(points)))
    for i, (lat, lon) in enumerate(points):
        for j in range(i):
            if ((lat - points[j][0]) ** 2 + (lon - points[j][1]) ** 2) ** 0.5 <= 0.045 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    rows = [msg(i + 1, secs=i, lat=lat, lon=lon, status=5) for i, (lat, lon) in enumerate(points)]
    found = {r.id - 1: r.port_id for r in detect_ports(messages_df(spark, rows)).collect()}
    first = sorted(set(group), key=group.index)
    assert len(first) > 1
    assert [found[i] for i in range(len(points))] == [first.index(g) + 1 for g in group]


def test_dense_berths_are_not_compared_point_by_point(spark):
    # Two crowded berths just out of reach: comparing all their points would take 22 billion comparisons.
    # They slant, so that their bounding boxes are in reach though no two points are.
    n, slant = 150_000, F.col("lat") - 29.004
    west = spark.range(n).select((29.004 + F.rand(1) * 0.0039).alias("lat"), (F.rand(2) * 0.0005 - 90.0).alias("lon"))
    west = west.withColumn("lon", F.col("lon") + slant)
    east = west.select("lat", (F.col("lon") + 0.0493).alias("lon"))
    began = time.monotonic()
    labels = connected_components(*cell_graph(west.unionByName(east))).select("label").distinct().count()
    assert labels == 2
    assert time.monotonic() - began < 60
