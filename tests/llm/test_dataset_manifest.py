"""The manifest against a plain tree of digests. The rows are made up for these tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from seawake.llm import dataset_manifest as dm


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_levels(nodes, fan_out):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + fan_out])) for i in range(0, len(levels[-1]), fan_out)])
    return levels


def plain_path(levels, place, fan_out):
    for level in levels[:-1]:
        first = place // fan_out * fan_out
        yield "".join(level[first:place]), "".join(level[place + 1:first + fan_out])
        place //= fan_out


@pytest.fixture(scope="module")
def rows():
    """Groups of 1 to 70 rows, one of them without a name, and rows that occur twice."""
    sizes = {None: 9, "a": 1, "b": 70, "é": 8, "B": 3}
    made = [(i * 7 % 1000, lang, sha(f"{lang} {i}")) for lang, n in sizes.items() for i in range(n)]
    return made + [made[3], made[40]]


@pytest.mark.parametrize("fan_out", [2, 8])
def test_paths_equal_those_of_a_plain_tree(spark, rows, fan_out):
    langs = sorted({r[1] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_levels([leaf for _, leaf in sorted((i, leaf) for i, own, leaf in rows if own == lang)], fan_out)
             for lang in langs}
    top = plain_levels([trees[lang][-1][0] for lang in langs], fan_out)
    expected = sorted((leaf, trees[lang][-1][0], [*plain_path(trees[lang], i, fan_out), *plain_path(top, k, fan_out)])
                      for k, lang in enumerate(langs) for i, leaf in enumerate(trees[lang][0]))
    manifest = dm.build(spark.createDataFrame(rows, "doc_id long, lang string, leaf string").repartition(3), fan_out=fan_out)
    assert manifest.root == top[-1][0]
    proofs = dm.prove(manifest, manifest.leaves.withColumn("children", F.lit("clash")), fan_out)
    found = proofs.withColumn("top", dm.folded("leaf")).collect()
    assert sorted((r.leaf, r.subroot, [tuple(s) for s in r.path]) for r in found) == expected
    assert {r.top for r in found} == {manifest.root}
    some = dm.prove(manifest, manifest.leaves.filter("doc_id % 10 = 7"), fan_out).collect()
    assert some and all((r.leaf, r.subroot, [tuple(s) for s in r.path]) in expected for r in some)


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.createDataFrame([(i, None if i == 4 else f"Text {i}") for i in range(20)], "doc_id long, text string")
    digest = dm.row_digest("doc_id", "text")
    manifest = dm.build(docs.select("doc_id", F.lit("x").alias("lang"), digest.alias("leaf")))
    shown = docs.withColumn("text", F.when(F.col("doc_id") == 7, "text 7").otherwise(F.col("text"))).select("doc_id", digest.alias("shown"))
    proofs = dm.prove(manifest, manifest.leaves.join(shown, "doc_id")).select("doc_id", dm.folded("shown").alias("top"))
    assert {r.doc_id for r in proofs.collect() if r.top != manifest.root} == {7}
    assert docs.filter("doc_id in (4, 7)").select(digest).sort("doc_id").first()[0] == sha("1:4-")


def test_one_row_and_no_row(spark):
    rows = spark.createDataFrame([(5, "a", sha("row"))], "doc_id long, lang string, leaf string")
    alone, empty = dm.build(rows), dm.build(rows.filter("false"))
    assert alone.root == sha("row") and dm.prove(alone, alone.leaves).first().path == []
    assert empty.root is None and dm.prove(empty, empty.leaves).count() == 0
