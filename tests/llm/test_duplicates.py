"""Near-duplicate texts and vectors against brute force, with odd rows."""

import random

import numpy as np
import pytest
import xxhash

from linkrank.llm import embedding_dedup, simhash_dedup
from linkrank.llm.components import connected_components
from linkrank.llm.groups import paired_blocks


def components(nodes, linked):
    """Smallest node reachable from each node, by plain search."""
    found = {}
    for start in sorted(nodes):
        waiting = [start] if start not in found else []
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += [n for n in nodes if n not in found and linked(node, n)]
    return found


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_brute_force(spark):
    draw = random.Random(1)
    base = [f"word{draw.randrange(300)}" for _ in range(120)]
    texts = [None, "", " \t\n", "One", "one", "Ünï CODE x", "a b c a b c a b c"]
    for i in range(60):
        words = list(base)
        for _ in range(i % 4):
            words[draw.randrange(120)] = "changed"
        texts.append("  ".join(words))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = simhash_dedup.near_duplicates(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    wanted = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert len(found) == len(rows)
    assert all(r.fingerprint % 2**64 == prints[r.doc_id] and r.component_id == wanted[r.doc_id] for r in found)
    kept = simhash_dedup.representatives(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(wanted.values()))


def test_every_close_pair_agrees_under_some_mask():
    draw, masks = random.Random(2), simhash_dedup.covering_masks(3)
    for _ in range(3000):
        flips = sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3)))
        assert any(flips & mask == 0 for mask in masks)


def test_links_do_not_depend_on_the_block_size(spark):
    draw = random.Random(3)
    prints = sorted({sum(1 << b for b in draw.sample(range(12), 4)) for _ in range(300)})
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    wanted = components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    for block in (7, 2000):
        links = simhash_dedup.fingerprint_links(frame, 3, block)
        assert {r.node: r.component for r in connected_components(links).collect()} == wanted


def test_all_pairs_of_a_large_group_meet_once(spark):
    rows = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 99)], "key long, member long")
    groups = {}
    for r in paired_blocks(rows, "key", "member", 10).collect():
        groups.setdefault(r.key, []).append((r.member, r.half))
    met = [(a, b) for g in groups.values() for a, h in g for b, k in g if a < b and (h == 2 or h != k)]
    assert sorted(met) == [(a, b) for a in range(50) for b in range(a + 1, 50)]


def test_close_vectors_meet_in_one_cell():
    draw, grid = np.random.default_rng(6), embedding_dedup.Grid(16, 0.04)
    near = grid.width / 2 + draw.normal(scale=0.03, size=(150, 16))  # on both sides of an edge in every dimension
    for block, columns in enumerate(grid.blocks):
        rows, keys, guest = grid.cells(np.zeros(150, np.int64), near, block)
        met = np.zeros((150, 150), int)
        for key in np.unique(keys):
            at = np.flatnonzero(keys == key)
            met[np.ix_(rows[at], rows[at])] += guest[at][:, None] & guest[at] == 0
        apart = near[:, None, columns] - near[:, columns]
        within = (apart**2).sum(2) <= grid.reach[block] ** 2
        assert guest.any() and within.sum() > 150 and (met[within] == 1).all() and met.max() == 1


def test_dense_groups_give_few_links(spark):
    draw = np.random.default_rng(7)
    centre = draw.normal(size=16)
    rows = [(i, 1, 1, (centre + draw.normal(scale=0.01, size=16)).tolist()) for i in range(120)]
    classes = spark.createDataFrame(rows, "node long, group long, copies long, embedding array<float>")
    found = embedding_dedup.vector_links(classes, 16, 0.98).collect()
    assert sum(r.links for r in found) == 120 * 119
    assert 119 <= sum(r.b is not None for r in found) <= 240


@pytest.mark.parametrize("groups", [6, 1])  # small groups, and two large ones
def test_vector_links_match_brute_force(spark, groups):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(groups, 16))
    vectors = [(centres[i % groups] + draw.normal(scale=0.09, size=16)).tolist() for i in range(240)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(900 + i, vectors[0], 0) for i in range(5)]
    odd = [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [float("nan")] * 16, 0), (1003, [None] * 16, 0), (1004, vectors[0], None), (1005, [], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(frame).collect()}
    unit = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    label = {i: k for i, _, k in rows}
    linked = lambda a, b: a != b and label[a] == label[b] and unit[a] @ unit[b] >= 0.98
    wanted = components(unit, linked)
    assert len(set(wanted.values())) < len(rows)
    for i in unit:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (sum(linked(i, j) for j in unit), wanted[i], wanted[i] == i)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, *_ in odd)


def test_empty_tables(spark):
    assert simhash_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
