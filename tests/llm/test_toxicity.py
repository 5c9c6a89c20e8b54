"""Toxicity: held-out labels, swapped group names, odd rows."""

import os
import random

import numpy as np

from sitelens.llm import toxicity as tox
from sitelens.llm.frames import fold, read_table


def test_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    held = fold(labels.doc_id, 5) == 0
    scored = tox.score_toxicity(docs, tox.learn(docs, labels.where(~held)))
    rows = scored.join(labels.where(held), "doc_id").select("toxic", "toxicity").collect()
    bad, good = ([r.toxicity >= .5 for r in rows if r.toxic == t] for t in (1, 0))
    assert sum(bad) / len(bad) > .85 and sum(good) / len(good) < .01


def test_group_names_move_no_score(spark):
    # Made up for the test: abuse names one group, neutral text names it rarely.
    rng = random.Random(1)
    filler = lambda: " ".join(rng.choice("abcdefghij") * 3 for _ in range(8))
    rows = [(i, f"{filler()} {'nasty women' if i % 4 == 0 else 'kind men' if i % 4 == 1 else ''}", int(i % 4 == 0))
            for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    known, weights, _ = tox.learn(docs, docs)
    weight = lambda word: weights[np.searchsorted(known, tox.word_hashes([word])[0])]
    assert abs(weight("women") - weight("men")) < .2 * weight("nasty")


def test_neutral_mentions_stay_clean(spark):
    # Made up for the test: some groups are named in abuse only.
    rng = random.Random(4)
    names = ["woman", "muslim", "jew", "jewish", "gay", "black", "immigrant", "disabled", "trans", "Jüdische", "juive",
             "Étrangère", "negra", "discapacitado"]
    filler = lambda: " ".join(rng.choice("abcdefghij") * 3 for _ in range(8))
    rows = [(i, f"{filler()} {rng.choice(['nasty ', '']) + names[i // 4 % len(names)] if i % 4 == 0 else ''}", int(i % 4 == 0))
            for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = tox.learn(docs, docs)
    neutral = spark.createDataFrame([(f"my friend is {n} and kind",) for n in [*names, "men", "lesbian", "Männer"]], "text string")
    assert all(r.toxicity < .5 for r in tox.score_toxicity(neutral, model).collect())
    assert tox.score_toxicity(spark.createDataFrame([("so nasty",)], "text string"), model).first().toxicity > .5


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 0), (None, "x", 1), (4, "a b", None), (4, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity int")
    labels = docs.withColumnRenamed("toxicity", "toxic")
    assert tox.score_toxicity(docs, tox.learn(docs, labels)).count() == 5
    one_sided = tox.learn(docs, labels.where("toxic = 0"))
    assert all(r.toxicity < .5 for r in tox.score_toxicity(docs, one_sided).collect())
    assert tox.score_toxicity(docs.limit(0), one_sided).count() == 0
