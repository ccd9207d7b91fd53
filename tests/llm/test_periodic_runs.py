"""Periodic runs against a plain search over all periods. The texts are made up for these tests."""

import random

import numpy as np
import pytest

from seawake.llm import periodic_runs
from seawake.llm.words import WordHashes


def plain_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted((start, period, length) for (start, length), period in found.items())


def made_texts(seed, count=25):
    rng = random.Random(seed)
    for _ in range(count):
        letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"[:rng.choice([1, 2, 3, 50])]
        words = [rng.choice(letters) for _ in range(rng.choice([0, 1, 3, 12, 30, 100, 300]))]
        if words and rng.random() < 0.6:
            start = rng.randrange(len(words))
            period = 1 + (len(words) - start) // rng.randint(2, 9)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        yield words


@pytest.mark.parametrize("blocks", [2, 3, 256])
def test_runs_equal_those_of_a_plain_search(spark, monkeypatch, blocks):
    """Also where nearly every run is cut by the ends of tiles."""
    monkeypatch.setattr(periodic_runs, "TILE_BLOCKS", blocks)
    texts = [w for seed in range(8) for w in made_texts(seed)]
    texts += texts[:20]
    rows = [(i, " ".join(w), "clash", i) for i, w in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, period long").coalesce(1)
    for row in periodic_runs.collapse_runs(docs).collect():
        words = texts[row.doc_id]
        expected = plain_runs(words)
        assert [tuple(r) for r in row.runs] == expected
        dropped = {i for start, period, length in expected for i in range(start + period, start + length)}
        assert (row.n_words, row.text) == (len(words), " ".join(w for i, w in enumerate(words) if i not in dropped))


def test_words_are_cut_at_ascii_white_space_alone(spark):
    line = "Same Line\there "
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n\v "), (4, line * 7), (5, (line + line.lower()) * 3)],
                                 "doc_id long, text string")
    found = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.text) for r in periodic_runs.collapse_runs(docs).collect()}
    assert found == {1: (0, [], ""), 2: (0, [], ""), 3: (0, [], ""), 4: (14, [(0, 2, 14)], "Same Line here"),
                     5: (12, [(0, 4, 12)], "Same Line here same line here")}
    assert periodic_runs.collapse_runs(docs.filter("false")).count() == 0


def test_a_million_equal_words_are_one_period():
    words = WordHashes().of([b"again"] * 1_000_000)
    found = periodic_runs.tile_fragments(np.append(words, np.uint64(0)), np.array([len(words)]))
    assert set(found[:, 0]) == {1}
    assert (found[:, 1].min(), found[:, 2].max()) == (0, 999_999)
