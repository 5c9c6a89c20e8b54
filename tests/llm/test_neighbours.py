"""Neighbours through one-bit codes equal a search of all pairs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from sitelens.llm import neighbours
from sitelens.llm.neighbours import embedding_neighbours, encode, estimate, nearest_vectors, random_rotation

SCHEMA = "vec_id long, embedding array<float>, label int, key string"


def plain(rows, k):
    """All pairs, in Python; one entry for each id."""
    usable = {i: np.array(v, float) for i, v, *_ in rows
              if i is not None and v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = []
    for q in (i for i in usable if i % 20 == 0):
        near = sorted((-float((usable[q] * v).sum()), i) for i, v in usable.items() if i != q)[:k]
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(near, 1)]
    return sorted(out)


def search(spark, rows, k=20):
    df = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in nearest_vectors(df, F.col("vec_id") % 20 == 0, k).collect())


def test_small_table_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_ROWS", 40)  # several blocks of each side
    rng = random.Random(2)
    grid = lambda: [float(rng.randint(-2, 2)) for _ in range(4)]  # many ties
    rows = [(i, grid(), 0, None) for i in range(200)] + [(i, [1.0, -1.0, 2.0, 0.0], 0, None) for i in range(200, 330)]
    rows += [rows[7], rows[7], (None, grid(), 0, "x"), (400, None, 0, "x"), (420, [0.0] * 4, 0, "x"), (440, [], 0, "x"),
             (460, [1.0, None, 0.0, 0.0], 0, "x"), (480, [1.0, float("nan"), 0.0, 0.0], 0, "x"),
             (500, [float("inf"), 0.0, 0.0, 0.0], 0, "x"), (520, [1.0, 2.0], 0, "x")]
    assert search(spark, rows, 20) == plain(rows, 20)


def test_blocks_meet_in_every_partition(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_ROWS", 40)
    rng = random.Random(4)
    rows = [(i, [float(rng.randint(-9, 9)) for _ in range(4)], 0, None) for i in range(300)]
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        assert search(spark, rows) == plain(rows, 20)
    finally:
        spark.conf.set(merging, before)


def test_very_long_and_very_short_vectors(spark):
    rng = random.Random(5)
    rows = [(i, [rng.randint(1, 9) * 2.0 ** (80 if i % 50 == 1 else -90) for _ in range(4)], 0, None) for i in range(300)]
    assert search(spark, rows) == plain(rows, 20)


def test_few_rows_and_empty_table(spark):
    rows = [(0, [1.0, 0.0, 0.0, 0.0], 0, None), (1, [2.0, 1.0, 0.0, 0.0], 0, None)]
    assert search(spark, rows) == [(0, 1, 1, 2.0)]
    assert search(spark, rows[:1]) == []
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_recall_on_embeddings(spark, data_root):
    folder = f"{data_root}/sf0.1"
    table = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    ids, vectors = table.vec_id.to_numpy(), np.stack(table.embedding).astype(float)
    got = {}
    for r in embedding_neighbours(spark, folder).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = []
    for i in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        hits.append(len(got[ids[i]] & set(ids[np.argsort(-scores)[:20]].tolist())) / 20)
    assert len(got) == len(hits) and np.mean(hits) >= 0.99


def test_errors_stay_within_their_bounds():
    rng = np.random.default_rng(3)
    vectors, queries = rng.standard_normal((3000, 48)) + 1, rng.standard_normal((40, 48)) * 3
    centre, rotation = vectors.mean(axis=0), random_rotation(48, 256)
    guess, error = estimate(*encode(vectors, centre, rotation), vectors @ centre, queries, centre, rotation)
    off = (guess - queries @ vectors.T) / error
    assert abs(off.mean()) < 0.05 and 0.8 < off.std() < 1.2 and (np.abs(off) > 3).mean() < 0.01
