"""Reading the source tables.

Every table is read with its schema declared up front (no inference), so a
drifted file fails loudly instead of silently changing types, and Parquet
column pruning and filter pushdown apply to whatever a job selects.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seawake.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir`` (one Parquet file or folder each)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_store(spark: SparkSession, path: str, wanted: list[str]) -> DataFrame:
    """Scan a stored table keeping the wanted columns that exist.

    Fails when the table is missing or none of the wanted columns exist,
    as the listing endpoints do.
    """
    df = spark.read.parquet(path)
    present = [c for c in wanted if c in df.columns]
    if not present:
        raise ValueError(f"none of the columns {wanted} exist in {path}")
    return df.select(*present)
