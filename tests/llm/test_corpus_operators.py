"""Grouping, placing, mixing and searching against brute force on small made-up rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import mixing, sharding, simhash, vector_search
from tidemark.llm.components import components


def test_components_of_a_long_chain(spark):
    order = list(range(60))
    random.Random(2).shuffle(order)
    edges = [(order[i], order[i + 1]) for i in range(59) if i != 30]
    rows = components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.root, set()).add(r.node)
    assert sorted(map(len, groups.values())) == [29, 31]


def test_simhash_groups_equal_brute_force(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "One two", "one TWO", "a b c"]
    for _ in range(25):
        base = draw.choices(words, k=300)
        for _ in range(draw.randint(1, 6)):
            changed = list(base)
            for _ in range(draw.randint(0, 2)):
                changed[draw.randrange(300)] = draw.choice(words)
            texts.append(" ".join(changed))
    ids = list(range(len(texts)))
    draw.shuffle(ids)
    docs = spark.createDataFrame([*zip(ids, texts), (ids[0], texts[0])], "doc_id long, text string")
    got = {r.doc_id: r for r in simhash.near_groups(docs).collect()}
    prints = {i: simhash.simhash((t or "").encode(), 4) & (2**64 - 1) for i, t in zip(ids, texts)}
    least = dict(zip(ids, ids))
    for _ in ids:
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and least[b] < least[a]:
                    least[a] = least[b]
        if all(least[a] == least[least[a]] for a in ids):
            break
    assert {i: r.component_id for i, r in got.items()} == least
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert simhash.near_groups(docs.limit(0)).count() == 0


def test_slots_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(7)]
    owners = sharding.slot_owners(names, 1009)
    sizes = np.bincount(owners)
    assert sizes.max() - sizes.min() <= 1
    fewer = sharding.slot_owners(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(owners, fewer) if a != 6)
    assert moved < 0.25 * 1009
    rows = spark.range(500).select(F.when(F.col("id") > 2, F.col("id")).alias("doc_id"), F.lit("x").alias("shard"), F.lit("y").alias("_slot"))
    placed = sharding.place(rows, ["doc_id"], names, 1009).collect()
    assert len(placed) == 500 and all(owners[r.slot] == r.shard_id and names[r.shard_id] == r.shard for r in placed)


def test_mix_reaches_targets_and_repeats(spark):
    draw = random.Random(6)
    rows = [(i, draw.choice(["a", "a", "a", "b", "é", None]), draw.choice([0, 5, 50, 400])) for i in range(6000)]
    frame = spark.createDataFrame([*rows, rows[0]], "key long, source string, size long")
    mixed = mixing.mix(frame)
    got = mixed.collect()
    assert len(got) == 6001 and max(r.copies for r in got) <= 2
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(frame.repartition(7)).collect()))
    targets = {r.source: (r.target, r.source_size) for r in got}
    assert np.isclose(sum(t for t, _ in targets.values()), 1.5 * sum(s for _, s in targets.values()))
    for source, (target, size) in targets.items():
        taken = sum(r.copies * r.size for r in got if r.source == source)
        assert target <= 2 * size and abs(taken - target) <= 0.02 * target
    assert mixing.mix(frame.limit(0)).count() == 0


def test_mix_spreads_equal_rows(spark, monkeypatch):
    most, settle = 2 * mixing.GROUP_ROWS, mixing.round_fractions

    def bounded(parts, draws):
        assert len(parts) < most
        return settle(parts, draws)

    monkeypatch.setattr(mixing, "round_fractions", bounded)
    large = 2**60 + 1
    rows = [(None, "a", 5)] * 6000 + [(large + i, "a", 5) for i in range(3000)]
    got = mixing.mix(spark.createDataFrame(rows, "key long, source string, size long")).collect()
    assert sorted(r.key or 0 for r in got) == [0] * 6000 + [large + i for i in range(3000)]
    assert abs(sum(r.copies for r in got) - 1.5 * 9000) <= 1


def test_share_out_respects_caps():
    assert mixing.share_out([100, 100], [3, 1], 300, 2) == [200, 100]
    assert np.allclose(mixing.share_out([10, 1000, 1000], [3, 1, 2], 1500, 2), [20, 1480 / 3, 1480 * 2 / 3])


def test_vector_search_recall_and_odd_vectors(spark):
    draws = np.random.default_rng(8)
    vectors = draws.normal(size=(4000, 16)).astype("float32")
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5001, None), (5002, [0.0] * 16), (5003, [float("nan")] * 16), (5004, [None] * 16), (5005, [1.0]), rows[7]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = vector_search.nearest(frame, F.col("vec_id") % 50 == 0).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    scores = unit[::50] @ unit.T
    scores[np.arange(80), np.arange(0, 4000, 50)] = -2
    best = {i * 50: set(np.argsort(-s)[:5]) for i, s in enumerate(scores)}
    assert len(got) == 400
    assert sum(r.vec_id in best[r.query_id] for r in got) >= 0.9 * 400
    assert all(np.isclose(scores[r.query_id // 50, r.vec_id], r.score) for r in got)
    assert vector_search.nearest(frame.limit(0), F.lit(True)).count() == 0
    few = vector_search.nearest(frame.where("vec_id < 3"), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.rank for r in few] == [1, 2]


def test_isolated_vectors_find_neighbours(spark):
    draws = np.random.default_rng(3)
    centers = draws.normal(size=(10, 32))
    crowd = centers[draws.integers(0, 10, 3600)] + 0.1 * draws.normal(size=(3600, 32))
    alone = draws.normal(size=(60, 32))
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([crowd, alone]))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest(frame, F.col("vec_id") >= 3600, list_rows=20).groupBy("query_id").agg(F.sort_array(F.collect_list("rank")).alias("ranks")).collect()
    assert len(got) == 60 and all(r.ranks == [1, 2, 3, 4, 5] for r in got)


def test_clusters_are_found_through_the_graph():
    draws = np.random.default_rng(1)
    vectors = draws.normal(size=(150, 32))[draws.integers(0, 150, 12_000)] + 0.1 * draws.normal(size=(12_000, 32))
    vectors = vector_search.unit(vectors)
    index = vector_search.fit(vectors[:6000], 120, 0.97, 5)
    asked = vectors[::40]
    scores = asked @ vectors.T
    scores[np.arange(len(asked)), np.arange(0, 12_000, 40)] = -2
    nearest = np.argsort(-scores, axis=1)[:, :5]
    found = (index.filed(vectors)[nearest] & index.searched(asked)[:, None]).any(axis=2)
    assert found.mean() >= 0.9
