"""Reading raw report files whose headers differ in order and naming.

Receivers and archives export the same reports with their columns in another
order, under other names or with extra ones.  Files are grouped by their header,
each group is read in one scan, and columns are found by name.
"""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seawake.functions.codes import clean_text
from seawake.operators.cleaning import normalize_messages
from seawake.schema import RAW_MESSAGES

#: Other names of columns, without case and punctuation; every column also answers to its own name.
ALIASES = {"latitude": "lat", "longitude": "lon", "timestamp": "base_date_time"}
REQUIRED = {"mmsi": "MMSI", "base_date_time": "time", "lat": "latitude", "lon": "longitude"}


def column_places(header: list[str | None]) -> dict[str, int]:
    """The place of each known column in a header; of two columns with one name the first counts."""
    plain = lambda name: re.sub(r"[^a-z0-9]", "", (name or "").lower())
    known = ALIASES | {plain(f.name): f.name for f in RAW_MESSAGES}
    places: dict[str, int] = {}
    for place, name in enumerate(header):
        column = known.get(plain(name))
        if column:
            places.setdefault(column, place)
    return places


def _reader(spark: SparkSession):
    """Text fields may hold commas, line breaks and doubled quotes."""
    return spark.read.option("multiLine", "true").option("escape", '"')


def file_headers(spark: SparkSession, path: str, pattern: str = "*.csv", at_once: int = 16) -> dict[tuple, list[str]]:
    """Files below ``path`` by their header; each file costs a small job that reads its first line."""
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
              .load(path).filter("length > 0").select("path").toPandas()["path"])
    groups = defaultdict(list)
    with ThreadPoolExecutor(at_once) as pool:
        firsts = pool.map(lambda file: _reader(spark).option("header", "false").csv(file).first(), listed)
        for file, first in zip(listed, firsts):
            groups[tuple(first or ())].append(file)
    return dict(groups)


def read_report_files(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """The typed message table of all report files below ``path``, one row per data row.

    Names match without regard to case and punctuation, and a missing column is
    null.  Fails before reading any data when a file has no vessel, time or
    position column, and names the file and what it lacks.  Numbers and times
    that cannot be read become null.  Empty files hold no reports.
    """
    groups = file_headers(spark, path, pattern)
    places = {header: column_places(list(header)) for header in groups}
    lacking = [f"{files[0]} has no column for {', '.join(label for name, label in REQUIRED.items() if name not in places[header])}"
               for header, files in groups.items() if not REQUIRED.keys() <= places[header].keys()]
    if lacking:
        raise ValueError("; ".join(lacking))
    out = normalize_messages(spark.createDataFrame([], RAW_MESSAGES))
    for header, files in groups.items():
        # Columns are named by their place, so repeated and odd names do no harm.
        fields = ", ".join(f"c{i} string" for i in range(len(header)))
        rows = _reader(spark).schema(fields).option("header", "true").option("enforceSchema", "true").csv(files)
        out = out.unionByName(normalize_messages(rows.select(
            *[_typed(places[header].get(f.name), f.dataType.simpleString()).alias(f.name) for f in RAW_MESSAGES])))
    return out


def _typed(place: int | None, kind: str):
    if place is None:
        return F.lit(None).cast(kind)
    return F.col(f"c{place}") if kind == "string" else clean_text(f"c{place}").try_cast(kind)
