"""Reproducible splits, label encodings and preprocessing statistics.

Randomness comes from a seeded hash of each row's or vessel's key, so an
assignment depends only on the key and the seed, never on partitioning.
Exact per-class ranks use a range-partitioned global order, not a window
over one class (a class can hold a third of all rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seawake.operators.order_statistics import exact_quantiles
from seawake.operators.trajectory import kinematics
from seawake.operators.vessels import global_row_number

CLASSIFIER_FEATURES = ["sog", "cog", "length", "width", "draft", "speed_calc", "accel"]
_TWO63 = float(2 ** 63)


def unit_hash(seed: int, *cols) -> Column:
    """A uniform number in [0, 1) from a seeded 64-bit hash of ``cols``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (h.cast("double") + F.lit(_TWO63)) / F.lit(2.0 * _TWO63)


def split_rows(df: DataFrame, test: float = 0.3, seed: int = 42, key: str = "id") -> DataFrame:
    """'train' / 'test' per row by a seeded hash of its key."""
    return df.withColumn("split", F.when(unit_hash(seed, key) < test, F.lit("test")).otherwise(F.lit("train")))


def split_stratified(df: DataFrame, label: str, p: float = 0.7, seed: int = 42,
                     key: str = "id") -> DataFrame:
    """Exactly ceil(p * n_c) training rows per class, chosen by seeded hash rank."""
    h = df.withColumn("_h", unit_hash(seed, key))
    ranked = global_row_number(h, [F.col(label), F.col("_h"), F.col(key)], "_rank")
    sizes = (df.groupBy(label).agg(F.count(F.lit(1)).alias("_n")))
    from pyspark.sql import Window
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = ranked.join(offsets, label)
    train = (F.col("_rank") - F.col("_off")) <= F.ceil(F.lit(p) * F.col("_n"))
    return (out.withColumn("split", F.when(train, F.lit("train")).otherwise(F.lit("test")))
            .drop("_h", "_rank", "_off", "_n"))


def split_vessels(df: DataFrame, shares=(("test", 30 / 149), ("validation", 22 / 149)),
                  rest: str = "train", seed: int = 42, key: str = "mmsi") -> DataFrame:
    """Vessel-disjoint split: round(share * V) vessels per named set, the rest to ``rest``.

    Vessels are ordered by a seeded hash and cut in that order.  Returns one
    row per vessel with its split and row count.
    """
    per = df.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    n = per.count()
    ranked = global_row_number(per.withColumn("_h", unit_hash(seed, key)), [F.col("_h"), F.col(key)], "_rank")
    expr = None
    start = 0
    for name, share in shares:
        size = int(share * n + 0.5)
        cond = (F.col("_rank") > start) & (F.col("_rank") <= start + size)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
        start += size
    expr = F.lit(rest) if expr is None else expr.otherwise(F.lit(rest))
    return ranked.select(key, expr.alias("split"), "rows")


def classifier_rows(cleaned: DataFrame, types=(60, 89), sog=(0.0, 50.0)) -> DataFrame:
    """Reports of types 60-89 with 0 < sog < 50, with kinematics from the full track."""
    keep = ["mmsi", "ts", "id", "lat", "lon", "sog", "cog", "heading", "length", "width", "draft",
            "vessel_type"]
    k = kinematics(cleaned, keep=keep)
    return k.filter(F.col("vessel_type").between(*types) & (F.col("sog") > sog[0]) & (F.col("sog") < sog[1]))


def encode_labels(df: DataFrame, col: str = "vessel_type") -> DataFrame:
    """Dense labels 0..n-1 in ascending code order, with row counts."""
    from pyspark.sql import Window
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return counts.select(col, (F.row_number().over(Window.orderBy(col)) - 1).cast("int").alias("label"), "rows")


def class_weights(df: DataFrame, label: str = "vessel_type") -> DataFrame:
    """Balanced weights n / (K * n_c) per class."""
    from pyspark.sql import Window
    counts = df.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("n_c"))
    whole = Window.partitionBy()
    return counts.select(label, "n_c", (F.sum("n_c").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("n_c"))
                                        ).alias("weight"))


def impute_stats(df: DataFrame, features=tuple(CLASSIFIER_FEATURES)) -> DataFrame:
    """Exact median (of non-null values) and null count per feature; ``df`` should be a stored table."""
    medians = exact_quantiles(df, features, [0.5])
    missing = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in features]).first()
    return df.sparkSession.createDataFrame([(c, medians[c][0], missing[c]) for c in features],
                                           "feature string, median double, missing bigint")


def impute(df: DataFrame, stats: DataFrame, features=tuple(CLASSIFIER_FEATURES)) -> DataFrame:
    """Replace nulls by the fitted medians and add 0/1 ``{f}_missing`` flags."""
    medians = {r.feature: r.median for r in stats.collect()}
    out = df
    for c in features:
        out = out.withColumn(f"{c}_missing", F.col(c).isNull().cast("int")).withColumn(
            c, F.coalesce(F.col(c), F.lit(medians.get(c))))
    return out


def scale_stats(df: DataFrame, features=tuple(CLASSIFIER_FEATURES)) -> DataFrame:
    """Mean and population standard deviation per feature."""
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"{c}__m").alias("mean"),
                              F.col(f"{c}__s").alias("sd")) for c in features])
    return wide.select(F.inline(rows))


def poly_terms(df: DataFrame, features=tuple(CLASSIFIER_FEATURES)) -> Column:
    """x1..xk then every product xi*xj with i <= j, as one array column."""
    xs = [F.col(c).cast("double") for c in features]
    prods = [xs[i] * xs[j] for i in range(len(xs)) for j in range(i, len(xs))]
    return F.array(*xs, *prods)
