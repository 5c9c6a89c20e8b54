"""Sketches against exact shingle sets and the neighbour rule against a plain loop."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from sitelens.llm import fingerprints as fp

VOCAB = [f"w{i}" for i in range(4000)]


def text(rng, n):
    return " ".join(rng.choice(VOCAB) for _ in range(n))


def shingles(t):
    w = t.lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_estimates_are_close_to_exact_sets():
    rng = random.Random(5)
    for n, kept in ((3000, .9), (3000, .5), (900, .2), (60, .5), (3, 1)):
        a = text(rng, n)
        b = " ".join(a.split()[:int(n * kept)]) + " " + text(rng, n - int(n * kept))
        x, y = fp.sketches(pa.array([a, b]))
        sa, sb = shingles(a), shingles(b)
        assert fp.resemblance(x, y) == pytest.approx(len(sa & sb) / len(sa | sb), abs=.17)
        assert fp.containment(x, y) == pytest.approx(len(sa & sb) / len(sa), abs=.25)
        assert fp.distinct_count(x) == pytest.approx(len(sa), rel=.35)


def test_odd_texts():
    empty, null, one, same, repeated = fp.sketches(pa.array(["", None, "a", " A\n", "b " * 5000]))
    assert len(empty) == len(null) == 0 and fp.resemblance(empty, null) == 1
    assert (one == same).all() and len(repeated) == 1 and fp.resemblance(one, empty) == 0


def test_merged_sketch_is_sketch_of_union(spark):
    rng = random.Random(6)
    rows = [(i, text(rng, 50), "a" if i % 3 else None) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string")
    merged = fp.merge_sketches(fp.fingerprint(docs).join(docs.drop("text"), "doc_id"), "part")
    got = {r.part: r.sketch for r in merged.collect()}
    for part in ("a", None):
        own = fp.sketches(pa.array([t for _, t, p in rows if p == part]))
        assert bytes(got[part]) == np.unique(np.concatenate(own))[:fp.SKETCH_SIZE].astype(">u8").tobytes()


@pytest.mark.parametrize("n", [0, 1, 2, 300])
def test_every_document_meets_the_next(spark, tmp_path, n):
    rng = random.Random(n)
    rows = [(i * 3, text(rng, rng.randint(0, 30)) + "é😀" * (i % 2)) for i in range(n)]
    if n > 2:
        rows[7] = (21, None)
    rng.shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    expect, order = {}, sorted(rows, reverse=True)
    for i, (d, t) in enumerate(order):
        t, after = t or "", order[(i + 1) % n][1] or ""
        edited = t[:len(t) - len(t) // 2] + after[:len(t) // 2]
        expect[d] = len(t), hashlib.sha256(edited.encode()).hexdigest()
    got = fp.fingerprint_edits(spark, str(tmp_path)).collect()
    assert len(got) == n and {r.doc_id: (r.n_chars, r.edited_sha256) for r in got} == expect


def test_repeated_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, None), (5, "d")]
    got = fp.with_next_text(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert sum(not r.guard for r in got) == 6
