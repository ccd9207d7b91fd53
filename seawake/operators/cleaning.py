"""Normalising and cleaning the raw report feed.

``normalize_messages`` turns the raw feed into the typed message table;
``clean_messages`` applies the fixed cleaning sequence:

1. keep the first report (lowest id) per (mmsi, ts), null counting as a value;
2. drop reports missing mmsi, ts, lat or lon;
3. keep speeds of at most 40 knots (a null speed goes);
4. keep reports inside the geofence 20..32 N, 110..70 W (inclusive);
5. null out course or heading of 360 or more (the report stays);
6. default a missing navigation status to 15 ("undefined").

The order matters: a first report dropped in steps 2-4 is not replaced by a
later one with the same key.  Step 1 is a ``row_number() == 1`` window on
(mmsi, ts); Catalyst turns it into a partial group limit before the shuffle,
so each (mmsi, ts) key ships at most one row per input partition, and since
keys are per report time no single vessel concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seawake.functions.codes import clean_text, digits_to_int, pad_mmsi
from seawake.functions.geo import in_bbox
from seawake.schema import MESSAGE_COLUMNS

# Cleaning thresholds.
MAX_SOG_KN = 40.0
LAT_RANGE = (20.0, 32.0)
LON_RANGE = (-110.0, -70.0)
MAX_ANGLE = 360.0
UNDEFINED_STATUS = 15


def normalize_messages(raw: DataFrame, mmsi_is_text: bool = False) -> DataFrame:
    """Typed message table from the raw feed (one output row per input row).

    Text columns are trimmed and the null tokens ('', '\\N', 'NA') become
    null; vessel_type, status and cargo become int when they are 1-9 digits;
    mmsi becomes zero-padded text; ``base_date_time`` becomes ``ts``.
    Numeric sentinels (91, 181, 102.3, 360, 511) are kept as they are.
    Applying it again to its own output (``mmsi_is_text=True``) changes nothing.
    """
    ts = F.col("ts") if "ts" in raw.columns else F.col("base_date_time")
    mmsi = clean_text("mmsi") if mmsi_is_text else pad_mmsi("mmsi")
    return raw.select(
        F.col("id").cast("bigint").alias("id"),
        mmsi.alias("mmsi"),
        ts.cast("timestamp").alias("ts"),
        *[F.col(c).cast("double").alias(c) for c in ("lat", "lon", "sog", "cog", "heading")],
        clean_text("vessel_name").alias("vessel_name"),
        clean_text("imo").alias("imo"),
        clean_text("call_sign").alias("call_sign"),
        digits_to_int(F.col("vessel_type").cast("string")).alias("vessel_type"),
        digits_to_int(F.col("status").cast("string")).alias("status"),
        *[F.col(c).cast("double").alias(c) for c in ("length", "width", "draft")],
        digits_to_int(F.col("cargo").cast("string")).alias("cargo"),
        clean_text("transceiver_class").alias("transceiver_class"),
    )


def keep_first(df: DataFrame, keys=("mmsi", "ts"), order: str = "id") -> DataFrame:
    """Keep the first row (lowest ``order``) per key; null keys form a group."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1).drop("_rn"))


def drop_incomplete(df: DataFrame, cols=("mmsi", "ts", "lat", "lon")) -> DataFrame:
    return df.dropna(subset=list(cols))


def speed_band(col: str = "sog", lo: float | None = None, hi: float | None = None,
               closed: str = "both") -> Column:
    """Predicate for a speed band; a null speed never passes.

    ``closed`` is 'both', 'left', 'right' or 'neither'.
    """
    c = F.col(col)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & ((c >= lo) if closed in ("both", "left") else (c > lo))
    if hi is not None:
        cond = cond & ((c <= hi) if closed in ("both", "right") else (c < hi))
    return cond


def filter_speed(df: DataFrame, lo=None, hi=MAX_SOG_KN, closed: str = "both",
                 col: str = "sog") -> DataFrame:
    return df.filter(speed_band(col, lo, hi, closed))


def filter_bbox(df: DataFrame, lat_range=LAT_RANGE, lon_range=LON_RANGE) -> DataFrame:
    return df.filter(in_bbox("lat", "lon", lat_range, lon_range))


def null_invalid_angles(df: DataFrame, cols=("cog", "heading"), limit: float = MAX_ANGLE) -> DataFrame:
    """Angles of ``limit`` or more become null; negative values pass."""
    return df.withColumns({c: F.when(F.col(c) < limit, F.col(c)) for c in cols})


def default_status(df: DataFrame, code: int = UNDEFINED_STATUS) -> DataFrame:
    return df.withColumn("status", F.coalesce(F.col("status"), F.lit(code)))


def _row_rules() -> Column:
    """Steps 2-4 of the cleaning sequence as one row predicate."""
    return (F.col("mmsi").isNotNull() & F.col("ts").isNotNull()
            & F.col("lat").isNotNull() & F.col("lon").isNotNull()
            & speed_band("sog", None, MAX_SOG_KN)
            & in_bbox("lat", "lon", LAT_RANGE, LON_RANGE))


def passes_row_rules(df: DataFrame) -> DataFrame:
    """Per-row rules of the cleaning sequence (no deduplication).

    Used where rows arrive one batch at a time and deduplication across
    batches is not wanted (the streaming port tagger).
    """
    return df.filter(_row_rules())


def clean_messages(typed: DataFrame) -> DataFrame:
    """The cleaned message table from typed messages (steps 1-6 in order)."""
    first = keep_first(typed, ("mmsi", "ts"), "id")
    kept = first.filter(_row_rules())
    kept = null_invalid_angles(kept)
    kept = default_status(kept)
    return kept.select(*MESSAGE_COLUMNS)


def with_dimensions(cleaned: DataFrame) -> DataFrame:
    """Cleaned reports whose length and width are known (zeros stay)."""
    return cleaned.filter(F.col("length").isNotNull() & F.col("width").isNotNull())


def cleaning_report(typed: DataFrame) -> DataFrame:
    """Rows, rows removed and distinct vessels for raw, cleaned and dimensioned.

    One pass: each typed row is flagged with the stages it survives, then a
    single aggregate counts every stage.  A null mmsi counts as one more vessel.
    """
    w = Window.partitionBy("mmsi", "ts").orderBy(F.col("id").asc())
    flagged = (typed.select("id", "mmsi", "ts", "lat", "lon", "sog", "length", "width")
               .withColumn("_first", F.row_number().over(w) == 1)
               .withColumn("_clean", F.col("_first") & _row_rules())
               .withColumn("_dims", F.col("_clean") & F.col("length").isNotNull()
                           & F.col("width").isNotNull()))

    def vessels(flag: Column | None) -> Column:
        key = F.col("mmsi") if flag is None else F.when(flag, F.col("mmsi"))
        has_null = F.col("mmsi").isNull() if flag is None else (flag & F.col("mmsi").isNull())
        return F.count_distinct(key) + F.max(F.when(has_null, 1).otherwise(0))

    agg = flagged.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("_clean")).alias("clean_rows"),
        F.count_if(F.col("_dims")).alias("dims_rows"),
        vessels(None).alias("raw_vessels"),
        vessels(F.col("_clean")).alias("clean_vessels"),
        vessels(F.col("_dims")).alias("dims_vessels"),
    )
    stages = F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw_rows").alias("rows"),
                 F.col("raw_vessels").alias("vessels")),
        F.struct(F.lit("cleaned").alias("stage"), F.col("clean_rows").alias("rows"),
                 F.col("clean_vessels").alias("vessels")),
        F.struct(F.lit("cleaned_with_dimensions").alias("stage"), F.col("dims_rows").alias("rows"),
                 F.col("dims_vessels").alias("vessels")),
    )
    return (agg.select(F.col("raw_rows"), F.inline(stages))
               .select("stage", F.col("rows").cast("bigint").alias("rows"),
                       (F.col("raw_rows") - F.col("rows")).cast("bigint").alias("rows_removed"),
                       F.coalesce(F.col("vessels"), F.lit(0)).cast("bigint").alias("vessels")))
