"""Near-duplicate groups against a comparison of all pairs. The texts are made up for these tests."""

import random

import pytest

from seawake.llm import key_filter, minhash_groups


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def texts():
    """Families whose copies have up to 6 words changed in 200, short and odd texts, and texts that share a half."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    made = []
    for _ in range(25):
        base = [word() for _ in range(200)]
        for changes in (0, 0, 1, 2, 3, 5, 6):
            copy = list(base)
            for at in rng.sample(range(200), changes):
                copy[at] = word()
            made.append(" ".join(copy))
        made.append(" ".join(base[:100] + [word() for _ in range(100)]))
    made += [None, "", " \t\n", "Few words here", "few  WORDS here", "few words", " ".join(["same"] * 5000)]
    rng.shuffle(made)
    return dict(enumerate(made, 100))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, family string").repartition(3)


@pytest.fixture(scope="module")
def expected(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a + 1, max(sets) + 1):
            if group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_groups_equal_those_of_all_pairs(docs, expected):
    assert len({g for _, g, _ in expected.values()}) < len(expected) - 50
    found = minhash_groups.duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected
    assert minhash_groups.duplicate_groups(docs.filter("false")).count() == 0


def test_large_families_are_compared_in_cells(docs, expected, monkeypatch):
    monkeypatch.setattr(minhash_groups, "BLOCK_TEXTS", 2)
    found = minhash_groups.duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected


def test_key_filter_keeps_every_match(spark):
    rows, keys = spark.range(5000), spark.range(0, 5000, 50)
    kept = {r.id for r in key_filter.only_likely(rows, keys, "id").collect()}
    assert set(range(0, 5000, 50)) <= kept and len(kept) < 200
    assert key_filter.only_likely(rows, keys.filter("false"), "id").count() == 0
    crowded = {r.id for r in key_filter.only_likely(rows, keys, "id", bits=64).collect()}
    assert set(range(0, 5000, 50)) <= crowded


def test_rows_of_given_keys_are_left_out(spark):
    rows, keys = spark.range(5000), spark.range(0, 5000, 50)
    for bits in (64, key_filter.BITS):
        assert sorted(r.id for r in key_filter.without_keys(rows, keys, "id", bits).collect()) == [i for i in range(5000) if i % 50]
    assert key_filter.without_keys(rows, keys.filter("false"), "id").count() == 5000
