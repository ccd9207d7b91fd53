"""A manifest that proves which rows a dataset holds: a tree of digests with one root.

Rows are the leaves.  Each group of rows (here: a language) has a tree of its
own, and the roots of these trees are the leaves of the upper tree.  A node is
the digest of its children's digests.

Nodes are kept by content: one record per digest with the digests below it, so
that equal subtrees share their records.  To prove rows, requests descend from
the root by the digits of the rows' places.  Requests for neighbouring rows
share their way and part where their digits differ; each step notes the
siblings left aside.  Read backwards, these steps lead from a row to the root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seawake.operators.vessels import global_row_number
from seawake.sources.store import materialize

FAN_OUT = 8
_DIGEST = 64
_PATH = "array<struct<left:string,right:string>>"


@dataclass
class Manifest:
    """``leaves`` (doc_id, leaf, subroot, address), ``nodes`` (digest, children) and the ``root`` digest.

    An address has one digit for each step from the root down to the leaf.
    ``root`` is None for an empty dataset.
    """
    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def row_digest(*columns: str) -> Column:
    """SHA-256 of a row: each field as its bytes' count, a colon and its text, or ``-`` for null."""
    fields = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f), F.lit(":"), f), F.lit("-")) for f in fields]), 256)


def _digits(place: Column, size: Column, fan_out: int) -> Column:
    """The place of a leaf among ``size`` ones, a digit for each level of their tree."""
    write = lambda number: F.conv(number.cast("string"), 10, fan_out)
    depth = F.when(size > 1, F.length(write(size - 1))).otherwise(0)
    return F.call_function("lpad", write(place), depth, F.lit("0"))


def _grow(spark: SparkSession, nodes: DataFrame, fan_out: int) -> tuple[DataFrame, list[DataFrame]]:
    """The top node of each tree in ``nodes`` (tree, place, size, digest), and the records below them."""
    tops, records = [], []
    while True:
        tops.append(nodes.filter("size = 1").select("tree", "digest"))
        nodes = nodes.filter("size > 1")
        if nodes.isEmpty():
            break
        in_order = F.sort_array(F.collect_list(F.struct("place", "digest")))
        nodes = materialize(spark, nodes.groupBy("tree", F.floor(F.col("place") / fan_out).alias("place")).agg(
            F.ceil(F.first("size") / fan_out).alias("size"),
            F.array_join(F.transform(in_order, lambda n: n["digest"]), "").alias("children"))
            .withColumn("digest", F.sha2("children", 256)), "manifest-level")
        records.append(nodes.select("digest", "children"))
    top = tops[0]
    for more in tops[1:]:
        top = top.unionByName(more)
    return top, records


def build(rows: DataFrame, group: str = "lang", fan_out: int = FAN_OUT) -> Manifest:
    """The manifest of ``rows`` (doc_id, ``group``, leaf), where ``leaf`` is the digest of the row.

    Within a group, leaves stand by ``doc_id``; groups stand by their value's
    bytes, null first.  Rows that repeat a ``doc_id`` are leaves of their own,
    by digest.  ``fan_out`` is from 2 to 36.
    """
    spark = rows.sparkSession
    leaves = materialize(spark, rows.select("doc_id", F.col(group).cast("string").alias("grp"), "leaf"), "manifest-leaves")
    placed = global_row_number(leaves, [F.asc_nulls_first("grp"), F.asc_nulls_first("doc_id"), F.asc("leaf")], "number")
    sizes = placed.groupBy("grp").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    trees = materialize(spark, global_row_number(sizes, [F.asc("first")], "tree"), "manifest-trees")
    same = placed["grp"].eqNullSafe(trees["grp"])
    inside = placed.join(trees, same).select("doc_id", "leaf", "tree", "size", (F.col("number") - F.col("first")).alias("place"))
    subroots, lower = _grow(spark, inside.withColumnRenamed("leaf", "digest").drop("doc_id"), fan_out)
    subroots = materialize(spark, subroots, "manifest-subroots")
    groups = subroots.count()
    upper_nodes = subroots.select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("place"),
                                  F.lit(groups).alias("size"), "digest")
    top, upper = _grow(spark, upper_nodes, fan_out)
    root = top.first()
    nodes = spark.createDataFrame([], "digest string, children string")
    for records in lower + upper:
        nodes = nodes.unionByName(records)
    address = F.concat(_digits(F.col("tree") - 1, F.lit(groups), fan_out), _digits(F.col("place"), F.col("size"), fan_out))
    return Manifest(
        inside.withColumn("address", address).join(subroots.withColumnRenamed("digest", "subroot"), "tree")
        .select("doc_id", "leaf", "subroot", "address"),
        materialize(spark, nodes.dropDuplicates(["digest"]), "manifest-nodes"), root and root.digest)


def _parent(address: str) -> Column:
    return F.when(F.length(address) > 0, F.expr(f"left({address}, length({address}) - 1)"))


def _beside(children: str, digit: Column) -> Column:
    """One step of a path: the children before and after the one with this digit."""
    return F.struct(F.substring(children, F.lit(1), digit * _DIGEST).alias("left"),
                    F.substring(children, (digit + 1) * _DIGEST + 1, F.length(children)).alias("right"))


def _number(digit: Column, fan_out: int) -> Column:
    return F.conv(digit, fan_out, 10).cast("int")


def prove(manifest: Manifest, requests: DataFrame, fan_out: int = FAN_OUT) -> DataFrame:
    """``requests`` with ``path``: the siblings (left, right) on each step from the row to the root.

    ``requests`` are rows of ``manifest.leaves``, all or some, and may carry
    more columns.  A lone row has an empty path.
    """
    spark = requests.sparkSession
    requests = materialize(spark, requests.withColumn("_parent", _parent("address"))
                           .withColumn("_digit", _number(F.right("address", F.lit(1)), fan_out)), "manifest-requests")
    passed = (requests.filter("_parent is not null")
              .select(F.explode(F.transform(F.sequence(F.lit(0), F.length("_parent")),
                                            lambda n: F.substring("_parent", F.lit(1), n))).alias("prefix")).distinct())
    turns = materialize(spark, passed.filter("prefix <> ''").groupBy(_parent("prefix").alias("prefix")).agg(
        F.collect_set(F.right("prefix", F.lit(1))).alias("digits")), "manifest-turns")
    at = spark.createDataFrame([("", manifest.root, [])], f"prefix string, digest string, path {_PATH}")
    opened = []
    while True:
        step = materialize(spark, at.join(manifest.nodes, "digest").join(turns, "prefix", "left"), "manifest-step")
        opened.append(step.select("prefix", "children", "path"))
        if step.filter("digits is not null").isEmpty():
            break
        digit = _number(F.col("digit"), fan_out)
        at = step.withColumn("digit", F.explode("digits")).select(
            F.concat("prefix", "digit").alias("prefix"),
            F.substring("children", digit * _DIGEST + 1, F.lit(_DIGEST)).alias("digest"),
            F.concat("path", F.array(_beside("children", digit))).alias("path"))
    ways = opened[0]
    for more in opened[1:]:
        ways = ways.unionByName(more)
    ways = ways.select(F.col("prefix").alias("_parent"), F.col("children").alias("_children"), F.col("path").alias("_path"))
    last = _beside("_children", F.col("_digit"))
    path = F.when(F.col("_path").isNotNull(), F.reverse(F.concat("_path", F.array(last)))).otherwise(F.array().cast(_PATH))
    return requests.join(ways, "_parent", "left").withColumn("path", path).drop("_parent", "_digit", "_children", "_path")


def folded(leaf: str, path: str = "path") -> Column:
    """The root that a row's digest leads to over a path; it is the manifest's if the row is unchanged."""
    return F.aggregate(path, F.col(leaf), lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))
