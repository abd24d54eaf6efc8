"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np
import xxhash

from starmart.llm import simhash
from starmart.llm.tiles import pair_tiles


def plain_fingerprint(text, shingle_words):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + shingle_words]) for i in range(len(words) - shingle_words + 1)] or (
        [b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps, max_bits):
    """fps by id -> smallest id reachable."""
    group = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for i in fps:
            for j in fps:
                if (fps[i] ^ fps[j]).bit_count() <= max_bits and group[j] < group[i]:
                    group[i] = group[j]
                    changed = True
    return group


def check(spark, docs, texts, max_bits=4):
    got = {r.doc_id: (r.fp % (1 << 64), r.component_id) for r in simhash.simhash_groups(docs, 4, max_bits).collect()}
    fps = {i: plain_fingerprint(t, 4) for i, t in texts.items()}
    groups = plain_groups(fps, max_bits)
    assert got == {i: (fps[i], groups[i]) for i in fps}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(60)]
    base = [rng.choices(words, k=120) for _ in range(12)]
    texts = {}
    for i in range(70):
        text = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts[i] = " ".join(text)
    check(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string"), texts)


def test_odd_documents(spark, odd_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    check(spark, odd_docs, texts)


def test_drop_near_duplicates_keeps_one_row_of_each_group(spark, odd_docs):
    groups = {r.component_id for r in simhash.simhash_groups(odd_docs).collect()}
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)


def test_rows_without_id_are_compared(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(None, a), (None, a), (None, b), (7, b), (8, c), (8, d), (9, d)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(None, a), (7, b), (8, c), (8, d)]))


def test_groups_of_documents_without_id(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(40)) for x in "ab")
    rows = [(None, a), (None, a), (None, b), (7, b), (9, b)]
    groups = simhash.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in groups) == [(0, 0), (0, 0), (0, 7), (7, 7), (9, 7)]


def test_no_documents(spark, no_docs):
    assert simhash.simhash_groups(no_docs).count() == 0
    assert simhash.drop_near_duplicates(no_docs).count() == 0


def test_bit_sliced_pairs_within_buckets():
    rng = np.random.default_rng(1)
    centre = rng.integers(0, 1 << 63, 5, dtype=np.uint64)
    fps = centre[rng.integers(0, 5, 400)]
    for _ in range(5):
        fps ^= np.where(rng.random(400) < .7, np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64), np.uint64(0))
    ends = np.repeat([130, 131, 400], [130, 1, 269])
    for radius in (0, 3, 4, 7):
        got = {(int(i), int(j)) for a, b in simhash.linked_pairs(fps, ends, radius) for i, j in zip(a, b, strict=True)}
        assert got == {(i, j) for i in range(400) for j in range(i + 1, ends[i])
                       if int(fps[i] ^ fps[j]).bit_count() <= radius}


def test_tiles_bring_every_pair_together_and_stay_small(spark):
    rows = spark.createDataFrame([("big", i) for i in range(300)] + [("small", i) for i in range(20)], "g string, item long")
    tiles = {}
    for r in pair_tiles(rows, ["g"], "item", 40).collect():
        tiles.setdefault((r.g, r.tile), set()).add(r.item)
    assert max(map(len, tiles.values())) <= 160
    for group, n in (("big", 300), ("small", 20)):
        met = {(i, j) for (g, _), items in tiles.items() if g == group for i in items for j in items}
        assert len(met) == n * n
