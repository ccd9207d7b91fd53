"""Fleet-wide profiles, frequency tables and histograms.

Everything here is a grouped aggregate with partial (map-side) aggregation,
so a vessel or code that holds a large share of the rows costs no more than
any other: each task pre-aggregates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seawake.functions.codes import mega_type
from seawake.operators.order_statistics import exact_quantiles
from seawake.schema import NUMERIC_PROFILE_COLUMNS


def profile_columns(df: DataFrame, cols=tuple(NUMERIC_PROFILE_COLUMNS), exact: bool = True,
                    accuracy: int = 10000) -> DataFrame:
    """Count, missing, mean, sample deviation, min, quartiles and max per column.

    One aggregate computes every column's statistics in a single pass.
    Exact quartiles interpolate linearly between order statistics (position
    1 + p(n - 1)) and take a few more passes over ``df``, which should then be
    a stored table.  With ``exact=False`` quartiles come from
    ``percentile_approx`` whose rank error is at most n / ``accuracy``.
    """
    shares = (0.25, 0.5, 0.75)
    probs = F.array(*[F.lit(p) for p in shares])
    quartiles = exact_quantiles(df, cols, shares) if exact else {}
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        q = (F.array(*[F.lit(v).cast("double") for v in quartiles[c]]) if exact
             else F.percentile_approx(x, probs, accuracy))
        aggs += [F.count(x).alias(f"{c}__n"),
                 F.count_if(x.isNull()).alias(f"{c}__missing"),
                 F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__sd"),
                 F.min(x).alias(f"{c}__min"),
                 (F.first(q) if exact else q).alias(f"{c}__q"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        F.col(f"{c}__n").alias("n"),
        F.col(f"{c}__missing").alias("missing"),
        F.col(f"{c}__mean").alias("mean"),
        F.col(f"{c}__sd").alias("sd"),
        F.col(f"{c}__min").alias("min"),
        F.col(f"{c}__q")[0].alias("q1"),
        F.col(f"{c}__q")[1].alias("median"),
        F.col(f"{c}__q")[2].alias("q3"),
        F.col(f"{c}__max").alias("max")) for c in cols])
    return wide.select(F.inline(rows)).select(
        "column_name", F.col("n").cast("bigint"), F.col("missing").cast("bigint"),
        *[F.col(c).cast("double") for c in ("mean", "sd", "min", "q1", "median", "q3", "max")])


def value_counts(df: DataFrame, col: str, head: int | None = None,
                 tail: int | None = None) -> DataFrame:
    """Frequency table of ``col`` (null is its own row), ranked by count.

    Ties go to the lower value, null last.  ``head``/``tail`` keep only the
    first or last rows of the ranked table.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    # The ranking window runs over the distinct values, not the rows.
    w = Window.orderBy(F.desc("count"), F.col(col).asc_nulls_last())
    ranked = counts.select(F.row_number().over(w).cast("int").alias("rank"), col,
                           F.col("count").cast("bigint"))
    if head is not None:
        ranked = ranked.filter(F.col("rank") <= head)
    if tail is not None:
        total = F.max("rank").over(Window.partitionBy())
        ranked = (ranked.withColumn("_m", total)
                  .filter(F.col("rank") > F.col("_m") - tail).drop("_m"))
    return ranked


def histogram_breaks(df: DataFrame, col: str, breaks: list[float]) -> DataFrame:
    """Counts in right-closed bins (b[i], b[i+1]], the lowest also including b[0].

    Every bin appears, with 0 when empty; values outside the breaks are not
    counted.
    """
    spark = df.sparkSession
    x = F.col(col)
    idx = None
    for i in range(len(breaks) - 1):
        lo, hi = breaks[i], breaks[i + 1]
        cond = (x >= lo) & (x <= hi) if i == 0 else (x > lo) & (x <= hi)
        idx = F.when(cond, F.lit(i)) if idx is None else idx.when(cond, F.lit(i))
    counts = (df.select(idx.alias("bin")).filter(F.col("bin").isNotNull())
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    bins = spark.createDataFrame(
        [(i, float(breaks[i]), float(breaks[i + 1])) for i in range(len(breaks) - 1)],
        "bin int, bin_lo double, bin_hi double")
    return (bins.join(counts, "bin", "left")
            .select("bin_lo", "bin_hi", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def draft_stats(df: DataFrame, by: str = "vessel_type") -> DataFrame:
    """Mean of positive drafts overall ('all') and per code ('type'), ranked."""
    pos = df.filter(F.col("draft") > 0).select(by, "draft")
    overall = pos.agg(F.avg("draft").alias("mean_draft"), F.count(F.lit(1)).alias("n")).select(
        F.lit("all").alias("scope"), F.lit(None).cast("int").alias(by), "mean_draft", "n",
        F.lit(None).cast("int").alias("rank"))
    per = pos.filter(F.col(by).isNotNull()).groupBy(by).agg(
        F.avg("draft").alias("mean_draft"), F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("mean_draft"), F.asc(by))
    per = per.select(F.lit("type").alias("scope"), F.col(by).cast("int"), "mean_draft", "n",
                     F.row_number().over(w).cast("int").alias("rank"))
    return overall.unionByName(per).select("scope", by, "mean_draft", F.col("n").cast("bigint"), "rank")


def extent(df: DataFrame, by: str = "mmsi") -> DataFrame:
    """Mean position and bounding box per group, plus one total row (group null)."""
    return (df.rollup(by).agg(
        F.avg("lat").alias("mean_lat"), F.avg("lon").alias("mean_lon"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
        F.count(F.lit(1)).cast("bigint").alias("n")))


def traffic_density(df: DataFrame, cell_per_deg: int = 10) -> DataFrame:
    """Reports and distinct vessels per grid cell of 1/cell_per_deg degree."""
    return (df.select(F.floor(F.col("lat") * cell_per_deg).cast("int").alias("cell_lat"),
                      F.floor(F.col("lon") * cell_per_deg).cast("int").alias("cell_lon"), "mmsi")
            .groupBy("cell_lat", "cell_lon")
            .agg(F.count(F.lit(1)).cast("bigint").alias("messages"),
                 F.count_distinct("mmsi").cast("bigint").alias("vessels")))


def box_stats(df: DataFrame, col: str = "sog", by: str = "vessel_type",
              coef: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts per group.

    Two passes: exact quartiles per group, then the quartiles (one row per
    group, joined back by key) fence each value for the whiskers.
    """
    data = df.filter(F.col(by).isNotNull() & F.col(col).isNotNull()).select(by, col)
    q = data.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(F.col(col), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    q = q.select(by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - coef * (F.col("q3") - F.col("q1"))) \
         .withColumn("_hi", F.col("q3") + coef * (F.col("q3") - F.col("q1")))
    x = F.col(col)
    fenced = data.join(q.select(by, "_lo", "_hi"), by).groupBy(by).agg(
        F.min(F.when(x >= F.col("_lo"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("_hi"), x)).alias("upper_whisker"),
        F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).alias("outliers"))
    return (q.join(fenced, by).select(
        F.col(by).cast("int"), F.col("n").cast("bigint"), "q1", "median", "q3",
        "lower_whisker", "upper_whisker", F.col("outliers").cast("bigint")))


def identifier_cardinality(df: DataFrame,
                           cols=("vessel_name", "mmsi", "imo", "call_sign")) -> DataFrame:
    """Distinct values per candidate key, a missing value counting as one more."""
    aggs = []
    for c in cols:
        aggs += [F.count_distinct(F.col(c)).alias(f"{c}__d"),
                 F.max(F.col(c).isNull().cast("int")).alias(f"{c}__m")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("identifier"),
        (F.col(f"{c}__d") + F.coalesce(F.col(f"{c}__m"), F.lit(0))).cast("bigint").alias("distinct_values"),
        (F.coalesce(F.col(f"{c}__m"), F.lit(0)) == 1).alias("has_missing")) for c in cols])
    return wide.select(F.inline(rows))


def crosstab_cells(df: DataFrame, row: str = "vessel_type", col: str = "transceiver_class") -> DataFrame:
    """Every (row, col) cell over rows with both values, empty cells 0.

    Values are compared exactly as they are.  The levels of ``col`` are
    gathered from the counted cells, of which there are few.
    """
    counted = (df.filter(F.col(row).isNotNull() & F.col(col).isNotNull())
               .groupBy(F.col(row).alias("_row"), F.col(col).alias("_col")).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_levels", F.collect_set("_col").over(Window.partitionBy())))
    rows = counted.groupBy("_row").agg(F.first("_levels").alias("_levels"),
                                       F.map_from_entries(F.collect_list(F.struct("_col", "_n"))).alias("_counts"))
    return (rows.select(F.col("_row").alias(row), "_counts", F.explode("_levels").alias(col))
            .select(row, col, F.coalesce(F.try_element_at("_counts", F.col(col)), F.lit(0)).cast("bigint").alias("count")))



def modal_value(df: DataFrame, keys: list[str], col: str, order: str = "id") -> DataFrame:
    """Most frequent non-null ``col`` per key; ties to the value seen first.

    "Seen first" is the value whose earliest report (lowest ``order``) comes
    first.  Two partial aggregates: counts per (key, value), then ``max_by``
    per key.  Keys with no non-null value get no row.
    """
    counts = (df.filter(F.col(col).isNotNull())
              .groupBy(*keys, col)
              .agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_first")))
    return counts.groupBy(*keys).agg(
        F.max_by(F.col(col), F.struct(F.col("_n"), -F.col("_first"))).alias(col))


def fleet_mix(df: DataFrame) -> DataFrame:
    """Mega-type counts per message and per vessel (by its modal type code)."""
    msg = (df.select(mega_type("vessel_type").alias("mega_type"))
           .filter(F.col("mega_type").isNotNull())
           .groupBy("mega_type").agg(F.count(F.lit(1)).alias("count"))
           .select(F.lit("message").alias("level"), "mega_type", "count"))
    modal = modal_value(df.select("mmsi", "vessel_type", "id"), ["mmsi"], "vessel_type")
    ves = (modal.select(mega_type("vessel_type").alias("mega_type"))
           .filter(F.col("mega_type").isNotNull())
           .groupBy("mega_type").agg(F.count(F.lit(1)).alias("count"))
           .select(F.lit("vessel").alias("level"), "mega_type", "count"))
    return msg.unionByName(ves).select("level", "mega_type", F.col("count").cast("bigint"))


def transceiver_mix(df: DataFrame) -> DataFrame:
    """Transceiver class counts per message and per vessel (by its modal class)."""
    msg = (df.filter(F.col("transceiver_class").isNotNull())
           .groupBy("transceiver_class").agg(F.count(F.lit(1)).alias("count"))
           .select(F.lit("message").alias("level"), "transceiver_class", "count"))
    modal = modal_value(df.select("mmsi", "transceiver_class", "id"), ["mmsi"], "transceiver_class")
    ves = (modal.groupBy("transceiver_class").agg(F.count(F.lit(1)).alias("count"))
           .select(F.lit("vessel").alias("level"), "transceiver_class", "count"))
    return msg.unionByName(ves).select("level", "transceiver_class", F.col("count").cast("bigint"))


def value_text(c: Column, kind: str) -> Column:
    """Display text of a static value: plain digits for whole numbers."""
    if kind == "double":
        return F.when(c == F.floor(c), F.floor(c).cast("bigint").cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


def vessel_card(df: DataFrame, fields=(("imo", "string"), ("call_sign", "string"),
                                       ("vessel_type", "int"), ("length", "double"),
                                       ("width", "double"), ("draft", "double"),
                                       ("cargo", "int"), ("transceiver_class", "string"))) -> DataFrame:
    """Every distinct value each static field takes per vessel, with report counts."""
    pairs = F.array(*[F.struct(F.lit(name).alias("field"), value_text(F.col(name), kind).alias("value"))
                      for name, kind in fields])
    return (df.select("mmsi", F.inline(pairs))
            .groupBy("mmsi", "field", "value")
            .agg(F.count(F.lit(1)).cast("bigint").alias("reports")))
