"""Language model: exact counts, probabilities that sum to one, held-out gain."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sitelens.llm import maxent
from sitelens.llm.frames import read_table
from sitelens.llm.words import SPACED_WORDS, iter_words

DOCS = [(1, "The cat sat", True), (2, "the dog\nsat  down", True), (3, "a cat ran", False), (4, None, True),
        (5, "", False), (5, "", False), (None, "the the the", True), (7, "zq", False)]


def tokens(text):
    return [*(text or "").lower().split(), None]


@pytest.mark.parametrize("frequent", [1 << 20, 1])
def test_base_score_is_exact(spark, monkeypatch, frequent):
    monkeypatch.setattr(maxent, "FREQUENT_WORDS", frequent)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, score boolean")
    counts = Counter(t for _, text, own in DOCS if own for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    got = sorted(maxent.score_texts(docs, docs.score).collect(), key=repr)
    expect = sorted(((d, own, len(tokens(t)), sum(counts[x] > 0 for x in tokens(t)), n,
                      sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in tokens(t))) for d, t, own in DOCS), key=repr)
    assert sorted((r[:5] for r in got), key=repr) == sorted((e[:5] for e in expect), key=repr)
    assert sorted(r.base_score for r in got) == pytest.approx(sorted(e[5] for e in expect))
    assert all(r.score < 0 for r in got)


def test_words_sum_to_one_in_every_context(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, own boolean").where("own")
    rows = maxent.map_arrow(docs.select("text"), maxent._counting, "word long, kind int, n long")
    counts = rows.groupBy("word", "kind").agg({"n": "sum"}).toDF("word", "kind", "n")
    model = maxent.train(docs, counts)
    _, _, words = next(iter_words(pa.array(["a b c a b", "the cat"]), SPACED_WORDS))
    odds, whole = maxent._class_odds(model.weights, model.prior, maxent.Tokens(words).features())
    share = np.ones(maxent.CLASSES)  # of the one unseen word of each class, and of all words seen
    for r in counts.collect():
        share[r.kind] += r.n + 1
    share /= model.class_tokens + model.class_types + 1
    assert (odds / whole[:, None]) @ share == pytest.approx(np.ones(9), abs=1e-4)


def test_context_tells_more_than_counts(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.1"), "documents")
    rows = [r for r in maxent.score_texts(docs, docs.doc_id % 5 != 0).collect() if not r.learned]
    gain = sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows)
    assert gain > .05


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert maxent.score_texts(docs, docs.doc_id < 0).first().n_known == 0
    assert maxent.score_texts(docs.limit(0), docs.doc_id > 0).count() == 0
