"""Secrets in texts, judged by who else has them.

Patterns find candidates in every whole text.  A candidate's hash is then
counted over the whole corpus by distinct repositories and owners: a value
that many owners share is a copied example, one that a single owner has looks
live.  Pattern matches are always reported; free-standing random-looking keys
only when they look live.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.llm.words import pieces
from seawake.sources.store import materialize

#: Kinds in the order in which spans with equal starts are listed; "key" is the free-standing one.
KINDS = ("assign", "access", "hex", "key")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_KEY = re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}")
_MIN_BITS = 3.5


def looks_random(value: str) -> bool:
    """Letters of both cases and digits, with at least 3.5 bits of entropy a character."""
    if not (re.search("[a-z]", value) and re.search("[A-Z]", value) and re.search("[0-9]", value)):
        return False
    share = [n / len(value) for n in Counter(value).values()]
    return -sum(p * math.log2(p) for p in share) >= _MIN_BITS


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of each candidate, sorted; offsets count code points.

    Matches of one kind do not overlap.  A match whose value is too short is
    dropped without trying again inside it.
    """
    found = [(m.start(), 0, m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    taken = sorted((s, e) for s, _, e, _ in found)
    starts, reached = [s for s, _ in taken], [0, *accumulate((e for _, e in taken), max)]
    found += [(m.start(), 3, m.end(), m[0]) for m in _KEY.finditer(text)
              if looks_random(m[0]) and reached[bisect_left(starts, m.end())] <= m.start()]
    return sorted(found)


def find_candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, repository, owner, found): the candidates of every text, in an array."""
    item = pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64()), ("secret", pa.int64())])
    out = pa.schema([("doc_id", pa.int64()), ("repository", pa.string()), ("owner", pa.string()),
                     ("found", pa.list_(item))])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, repository, owner, text in zip(*(c.to_pylist() for c in batch.columns)):
                    yield doc_id, repository, owner, [
                        {"start": s, "kind": k, "end": e, "secret": xxhash.xxh3_64_intdigest(v) - (1 << 63)}
                        for s, k, e, v in candidates(text or "")]
        yield from pieces(rows(), out)

    return docs.mapInArrow(scan, "doc_id long, repository string, owner string, "
                                 "found array<struct<start:long,kind:long,end:long,secret:long>>")


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
                 max_owners: int = 1) -> DataFrame:
    """(doc_id, spans) for every row: an array of (start, kind, end, repositories, owners, live).

    ``repository`` and ``owner`` name the columns that say where a text
    belongs; rows with a null there count as one nameless repository or owner.
    ``live`` is true for a value found with at most ``max_owners`` owners.
    Spans are sorted by start, then kind.  Null and empty texts have none.
    """
    spark = docs.sparkSession
    scanned = materialize(spark, find_candidates(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), "text")), "secret-candidates")
    single = scanned.select("doc_id", "repository", "owner", F.inline("found"))
    spread = (single.select("secret", "owner", "repository").distinct()
              .groupBy("secret", "owner").agg(F.count("*").alias("n"))
              .groupBy("secret").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners"))
              .withColumn("live", F.col("owners") <= max_owners))
    spans = (single.join(spread, "secret").filter(F.col("live") | (F.col("kind") < KINDS.index("key")))
             .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct(
                 "start", "kind", "end", "repositories", "owners", "live"))).alias("spans")))
    return (scanned.select("doc_id").join(spans, "doc_id", "left")
            .select("doc_id", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")))


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with every span replaced: ``<secret>`` if live, ``<example-secret>`` if widely copied.

    Overlapping spans are replaced together, by the mark of the first.
    """
    kept = spans.filter(F.size("spans") > 0).select(F.col("doc_id").alias("_id"), F.col("spans").alias("_spans"))
    first = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))

    def step(state, span):
        overlaps = span["start"] < state["at"]
        label = F.when(span["live"], F.lit("<secret>")).otherwise(F.lit("<example-secret>"))
        between = F.substring(F.col("text"), (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(overlaps, state["done"]).otherwise(F.concat(state["done"], between, label)).alias("done"))

    def finish(state):
        return F.concat(state["done"], F.substring(F.col("text"), (state["at"] + 1).cast("int"), F.lit(2**31 - 1)))

    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.aggregate("_spans", first, step, finish))
    joined = docs.join(kept, docs["doc_id"] == kept["_id"], "left").withColumn("text", text)
    return joined.select(*docs.columns)
