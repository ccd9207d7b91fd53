from pyspark.sql import functions as F

from seawake.operators.cleaning import clean_messages, cleaning_report, normalize_messages
from seawake.sources.tables import read_table
from tests.helpers import messages_df, msg


def test_dedup_runs_before_filters(spark):
    # Two reports share a key; the first (lower id) is too fast, so both go.
    df = messages_df(spark, [msg(1, sog=50.0), msg(2, sog=10.0)])
    assert clean_messages(df).count() == 0


def test_speed_bbox_angles_and_status(spark):
    rows = [msg(1, secs=0, sog=40.0), msg(2, secs=1, sog=40.1), msg(3, secs=2, sog=None),
            msg(4, secs=3, lat=20.0), msg(5, secs=4, lat=32.0), msg(6, secs=5, lat=19.99),
            msg(7, secs=6, cog=359.9, heading=511.0, status=None), msg(8, secs=7, cog=360.0)]
    out = {r.id: r for r in clean_messages(messages_df(spark, rows)).collect()}
    assert sorted(out) == [1, 4, 5, 7, 8]
    assert out[7].cog == 359.9 and out[7].heading is None and out[7].status == 15
    assert out[8].cog is None


def test_normalize_tokens_and_idempotence(spark, small_dir):
    raw = read_table(spark, small_dir, "ais_messages")
    typed = normalize_messages(raw)
    again = normalize_messages(typed, mmsi_is_text=True)
    assert typed.count() == raw.count()
    assert typed.exceptAll(again).count() == 0
    bad = typed.filter(F.col("vessel_name").isin("", "\\N", "NA") | (F.length("mmsi") < 9))
    assert bad.count() == 0


def test_cleaning_is_idempotent_and_report_adds_up(spark, small_dir):
    typed = normalize_messages(read_table(spark, small_dir, "ais_messages"))
    cleaned = clean_messages(typed)
    assert clean_messages(cleaned).exceptAll(cleaned).count() == 0
    assert cleaned.groupBy("mmsi", "ts").count().filter("count > 1").count() == 0
    report = {r.stage: r for r in cleaning_report(typed).collect()}
    raw_rows = report["raw"].rows
    for r in report.values():
        assert r.rows + r.rows_removed == raw_rows
    assert report["cleaned"].rows == cleaned.count()
    assert report["raw"].rows >= report["cleaned"].rows >= report["cleaned_with_dimensions"].rows
