"""Benchmark passages against a plain search for every window."""

import random
import re

import pytest

from sitelens.llm.contamination import find_contamination, remove_contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(text, items, window):
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        w = words(item)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            for j in range(len(doc) - n + 1):
                if doc[j:j + n] == w[i:i + n]:
                    hit |= set(range(j, j + n))
                    found.add(str(name))
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("seed,window,blocks", [(1, 4, 10_000), (2, 3, 10), (3, 5, 10_000), (4, 4, 5)])
def test_equals_plain_search(spark, seed, window, blocks):
    rng = random.Random(seed)
    vocab = ["a", "B", "c1", "dé", "e", "F"]
    line = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocab) for _ in range(n))
    items = [(i, line(rng.randint(seed % 2 * 2 + 1, 12))) for i in range(8)] + [(90, None), (91, "?!"), (0, "a B c1 dé")]
    docs = [(i, line(rng.randint(0, 60))) for i in range(60)] + [(70, None), (71, ""), (71, ""), (72, items[0][1])]
    got = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                             spark.createDataFrame(items, "item_id long, text string"), window, blocks)
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()) == \
        sorted((d, *brute(t, items, window)) for d, t in docs)


def test_cuts_passages_and_drops_covered_documents(spark):
    item = "one two three four five six seven eight nine ten eleven"
    clean = "Something else, entirely."
    docs = spark.createDataFrame(
        [(1, f"{clean} {item.upper()}! {clean * 5}", 7, "x"), (2, item, 7, "x"), (3, clean, 7, None), (4, None, None, "x")],
        "doc_id long, text string, n_chars int, n_hit string")
    got = {r.doc_id: r for r in remove_contamination(
        docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert sorted(got) == [1, 3, 4]
    assert got[1].text == f"{clean} ! {clean * 5}" and got[1].n_chars == len(got[1].text)
    assert got[3] == (3, clean, 7, None) and got[4].text is None and got[1].n_hit == "x"


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, items).first().n_hit == 0
    assert find_contamination(docs.limit(0), items).count() == 0
