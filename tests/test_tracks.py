import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from seawake.operators import trajectory as tr
from seawake.operators.tracks import add_neighbors, add_sequence_numbers
from tests.helpers import messages_df, msg


def _random_tracks(spark):
    rnd = random.Random(7)
    rows, i = [], 0
    for v in range(4):
        t = 0
        for _ in range(rnd.randint(1, 60)):
            # Mostly short steps with some multi-chunk gaps.
            t += rnd.choice([30, 60, 90, 4000, 20000])
            i += 1
            rows.append(msg(i, mmsi=f"10000000{v}", secs=t, lat=29 + rnd.random(), lon=-90 + rnd.random()))
    return messages_df(spark, rows)


def test_chunked_neighbors_equal_per_vessel_window(spark):
    df = _random_tracks(spark)
    got = add_neighbors(df.select("mmsi", "ts", "id", "lat"), ["lat"], back=3, ahead=4, chunk_s=600)
    w = Window.partitionBy("mmsi").orderBy("ts", "id")
    want = df.select("mmsi", "ts", "id", "lat", *[F.lag("lat", i).over(w).alias(f"lat_prev{i}") for i in (1, 2, 3)],
                     *[F.lead("lat", i).over(w).alias(f"lat_next{i}") for i in (1, 2, 3, 4)])
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert got.count() == want.count()


def test_sequence_numbers_across_chunks(spark):
    df = _random_tracks(spark)
    got = add_sequence_numbers(df.select("mmsi", "ts", "id"), chunk_s=600)
    w = Window.partitionBy("mmsi").orderBy("ts", "id")
    want = df.select("mmsi", "ts", "id", F.row_number().over(w).cast("int").alias("seq"))
    assert got.exceptAll(want).count() == 0


def test_gap_fill_counts(spark):
    # Gaps of 60, 70 and 75 minutes.
    rows = [msg(1, secs=0), msg(2, secs=3600), msg(3, secs=3600 + 4200), msg(4, secs=3600 + 4200 + 4500)]
    out = tr.fill_gaps(messages_df(spark, rows))
    inserted = out.filter("interpolated").count()
    assert inserted == 0 + 3 + 4
    assert out.count() == 4 + 7


def test_horizon_labels_windows(spark):
    rows = [msg(i + 1, secs=s, lat=29.0 + i) for i, s in enumerate([0, 180, 300, 480, 1020])]
    out = tr.horizon_labels(messages_df(spark, rows)).collect()
    assert len(out) == 1 and out[0].id == 1
    assert (out[0].lat_5, out[0].lat_10, out[0].lat_15) == (30.0, 32.0, 33.0)


def test_horizon_interpolation_midpoint(spark):
    rows = [msg(1, secs=0, lat=29.0, lon=-90.0), msg(2, secs=600, lat=30.0, lon=-91.0)]
    first = tr.interpolate_horizons(messages_df(spark, rows)).filter("id = 1").first()
    assert first.lat_5 == 29.5 and first.lat_10 == 30.0 and first.lat_15 is None


def test_segments_keep_1800_drop_1801(spark):
    rows = [msg(1, secs=0), msg(2, secs=1800), msg(3, secs=3601)]
    seg = tr.moving_segments(messages_df(spark, rows)).collect()
    assert len(seg) == 1 and seg[0].dt_min == 30.0


def test_sequence_windows_reach_over_days_without_complete_reports(spark):
    # Ten complete reports, then days on which the heading is always missing.
    from seawake.operators.trajectory import sequence_windows
    rows = [msg(i, secs=60 * i) for i in range(10)]
    for day in (2, 3, 5):
        rows += [msg(100 * day + i, secs=86400 * day + 300 * i, heading=None) for i in range(5)]
    got = sequence_windows(messages_df(spark, rows)).collect()
    assert {r.ts.day for r in got} == {3, 4, 6} and all(len(r.features) == 10 for r in got)


def test_sequence_windows_and_labels_are_never_shuffled(spark, tmp_path, capsys):
    from seawake.operators.trajectory import sequence_windows
    rows = [msg(i, secs=60 * i) for i in range(40)]
    messages_df(spark, rows).write.parquet(str(tmp_path / "reports"))
    found = sequence_windows(spark.read.parquet(str(tmp_path / "reports")))
    assert found.count() == 17
    capsys.readouterr()
    found.explain("formatted")
    shuffled = re.findall(r"Exchange\s*\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not any("lat_5" in columns or "_win" in columns for columns in shuffled)
