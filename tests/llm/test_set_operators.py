"""Corpus operators that compare or count documents with each other, against brute force."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import mixing, near_duplicates, nearest_vectors as search
from starloom.llm.nearest_vectors import nearest_vectors
from starloom.llm.similar_vectors import group_similar_vectors


def smallest_of_component(ids, links):
    least = {i: i for i in ids}
    while True:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def test_shares_stop_at_their_limits():
    assert mixing.share_out([100, 100, 100], [3, 1, 2], 450, 2) == pytest.approx([200, 250 / 3, 500 / 3])
    assert mixing.share_out([0, 10], [1, 1], 100, 2) == [0, 20]


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", None])) for i in range(3000)] + [(None, None, "c")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clashes"))
    planned = mixing.plan_copies(table, ["doc_id", "source"]).select("document.*", "size", "target", "copies").collect()
    assert len(planned) == len(rows)
    assert max(r.copies for r in planned) <= 2
    for source in ("a", "b", None):
        own = [r for r in planned if r.source == source]
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, abs=130)
    mixed = mixing.mix(table)
    assert mixed.columns == table.columns
    assert mixed.count() == sum(r.copies for r in planned)
    assert mixing.mix(table.limit(0)).count() == 0


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "ROWS_PER_BLOCK", 16)  # several blocks for one band
    rng = random.Random(6)
    texts = {}
    for family in range(6):  # made-up families of edited copies, from near equal to clearly different
        base = [f"f{family}w{rng.randint(0, 400)}" for _ in range(60)]
        for _ in range(25):
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randint(0, 59)] = f"x{rng.randint(0, 9999)}"
            texts[len(texts)] = " ".join(words)
    for text in ("", None, "One two", "one  TWO", "one", texts[3], "ÉTÉ a b", "été a b"):
        texts[len(texts)] = text
    sets = {}
    for i, text in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(words[k : k + 3]) for k in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} - {()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = smallest_of_component(sets, links)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicates.group_near_duplicates(table, words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), expected[i], expected[i] == i) for i, s in sets.items()}


def vectors(spark):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(1500, 16))
    points[700:900] = points[700] + rng.normal(size=(200, 16)) * 0.35
    points[900:950] = points[900]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [None] + [1.0] * 15), (2003, [float("nan")] * 16), (2004, [1.0])]
    return points, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_vector_groups_match_brute_force(spark):
    points, table = vectors(spark)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    expected = smallest_of_component(range(len(points)), np.argwhere(np.triu(close)).tolist())
    found = {r.vec_id: r for r in group_similar_vectors(table).collect()}
    assert len(found) == len(points) + 5
    assert [found[i].n_links for i in range(len(points))] == close.sum(1).tolist()
    assert {i: found[i].component_id for i in expected} == expected
    assert all(found[i].n_links == 0 and found[i].kept for i in range(2000, 2005))


def test_nearest_vectors_find_most_true_neighbours(spark):
    points, table = vectors(spark)
    found = nearest_vectors(table, F.col("id") % 50 == 0, count=5).collect()
    hits = 0
    for query in range(0, len(points), 50):
        distance = np.sqrt(((points - points[query]) ** 2).sum(1))
        distance[query] = np.inf
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert [r.score for r in own] == [distance[r.vec_id] for r in own]
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(len(points)), distance))[:5].tolist()))
    assert hits >= 0.9 * 5 * 30
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_vectors_of_a_rarer_length_are_compared_too(spark):
    points, table = vectors(spark)
    short = [(3000, [1.0, 2.0, 3.0]), (3001, [2.0, 4.0, 6.0]), (3002, [3.0, -1.0, 0.0])]
    table = table.union(spark.createDataFrame(short, table.schema))
    found = {r.vec_id: (r.n_links, r.component_id) for r in group_similar_vectors(table).collect() if r.vec_id >= 3000}
    assert found == {3000: (1, 3000), 3001: (1, 3000), 3002: (0, 3002)}
    nearest = nearest_vectors(table, F.col("id") == 3000, count=5).orderBy("rank").collect()
    assert [r.vec_id for r in nearest] == [3001, 3002]


def test_every_query_finds_as_many_as_there_are(spark, monkeypatch):
    monkeypatch.setattr(search, "VECTORS_PER_PART", 100)  # fifteen partitions and more
    points, table = vectors(spark)
    # Queries far from everything else; some lie where no partition has members.
    far = [(4000 + i, (np.eye(16)[i] * (-1) ** i * 1000).tolist()) for i in range(16)]
    table = table.union(spark.createDataFrame(far, table.schema))
    found = nearest_vectors(table, (F.col("id") % 50 == 0) | (F.col("id") >= 4000)).groupBy("query_id").count().collect()
    assert len(found) == 31 + 15 and {r["count"] for r in found} == {10}


def test_pipeline_hands_on_documents(spark, data_dir):
    import corpus_pipeline

    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet")).withColumn("score", F.lit("clashes"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.materialize(stage(spark, docs, root), name)
        assert docs.columns == columns
        assert docs.join(before, "doc_id", "left_anti").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
    assert packed.where("piece = 0").count() == docs.count()
