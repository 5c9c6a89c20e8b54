"""Importance resampling: held-out labels, the exact k-th value and odd rows."""

import math
import os
import random

import pytest

from sitelens.llm import importance as im
from sitelens.llm.frames import fold, read_table


def test_tells_held_out_good_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    learned = labels.where((fold(labels.doc_id, 5) != 0) & (labels.quality == 1))
    kept = {r.doc_id for r in im.resample(docs, learned).select("doc_id").collect()}
    rest = labels.where(fold(labels.doc_id, 5) == 0).select("doc_id", "quality").distinct().collect()
    good, bad = ([r.doc_id in kept for r in rest if r.quality == q] for q in (1, 0))
    assert sum(good) / len(good) > .98 and sum(bad) / len(bad) < .1


def test_few_labels_do_not_reject_a_language(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    french = docs.where("lang = 'fr'").select("doc_id").join(labels, "doc_id")
    good, bad = labels.where("quality = 1"), labels.where("quality = 0")
    thin = good.join(french.where(fold(french.doc_id, 10) >= 3), "doc_id", "left_anti")
    for others in (None, bad):
        kept = im.resample(docs, thin, other_ids=others).select("doc_id")
        share = [french.where(f"quality = {q}").join(kept, "doc_id", "left_semi").count()
                 / french.where(f"quality = {q}").count() for q in (1, 0)]
        assert share[0] > .98 and share[1] < .1


def test_unjudged_source_is_kept(spark):
    # Made up for the test: a source with words of its own, of which nothing is labelled.
    rng = random.Random(2)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=2)) for _ in range(60))
    rows = [(i, text("abcdef") if i % 3 else text("uvwxyz")) for i in range(300)]
    rows += [(i, "buy now " * 30) for i in range(300, 340)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    good, bad = docs.where("doc_id < 300 and doc_id % 3 > 0"), docs.where("doc_id between 300 and 320")
    weight = {r.doc_id: r.log_weight for r in im.weigh(docs, im.fit_ratio(docs, good, bad)).collect()}
    assert all((w >= im.LEAST_WEIGHT) == (i < 300) for i, w in weight.items())


@pytest.mark.parametrize("few", [5, 10_000])
def test_kth_largest(spark, few):
    rng = random.Random(few)
    values = [rng.gauss(0, 1) for _ in range(500)] + [0.5] * 100
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 77, 250, 600):
        assert im.kth_largest(df, "v", k, few) == sorted(values, reverse=True)[k - 1]
    assert im.kth_largest(df, "v", 601) == -math.inf and im.kth_largest(df, "v", 0) == math.inf


def test_share_and_odd_rows(spark):
    rows = [(i, f"good words here {i}", "x") for i in range(50)] + [(60, None, "x"), (61, "", None), (None, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string")
    target = spark.createDataFrame([(1,), (None,)], "doc_id long")
    got = im.resample(docs, target, share=0.5)
    assert got.count() == round(.5 * len(rows)) and got.columns == docs.columns
    assert im.resample(docs, target.limit(0)).count() == len(rows)
    assert im.resample(docs.limit(0), target).count() == 0
