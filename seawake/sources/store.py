"""Writing tables: materialised job outputs, CSV and JSON exports.

Jobs whose result is a table that other jobs read write it as Parquet in a
shared folder and hand back the written table; reading it back also cuts
the lineage, so downstream stages start from the files rather than
recomputing the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from seawake.session import work_dir


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, name: str,
                path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the written table."""
    target = path or work_dir(spark, name)
    write_parquet(df, target)
    return spark.read.schema(df.schema).parquet(target)


def write_csv(df: DataFrame, path: str, ts_format: str = "yyyy-MM-dd HH:mm:ss") -> None:
    """CSV files with a header; missing values are empty fields."""
    (df.write.mode("overwrite")
       .option("header", "true")
       .option("timestampFormat", ts_format)
       .option("nullValue", "")
       .option("emptyValue", "\"\"")
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             ts_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Read CSV written by ``write_csv`` back with a declared schema."""
    return (spark.read.schema(schema)
            .option("header", "true")
            .option("timestampFormat", ts_format)
            .option("nullValue", "")
            .option("multiLine", "true")
            .option("mode", "FAILFAST")
            .csv(path))


def write_text_lines(df: DataFrame, col: str, path: str) -> None:
    """One text line per row (JSON lines, GeoJSON features)."""
    df.select(col).write.mode("overwrite").text(path)
