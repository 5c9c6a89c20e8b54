"""Near-duplicate groups against all pairs, on texts with many near misses."""

import random

import pytest

from sitelens.llm.similarity import keep_one_of_each, similarity_groups
from sitelens.operators.components import connected_components


def shingles(text):
    w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def plain_groups(docs):
    sets = [shingles(t) for _, t in docs]
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return sorted((d, len(s), min(docs[k][0] for k in range(len(docs)) if group[k] == g))
                  for (d, _), s, g in zip(docs, sets, group))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_all_pairs(spark, seed):
    rng = random.Random(seed)
    vocab = [f"w{i}" for i in range(300)]
    docs = []
    for _ in range(12):
        base = [rng.choice(vocab) for _ in range(rng.choice([3, 5, 6, 40, 120]))]
        docs.append(base)
        for _ in range(rng.randint(0, 12)):  # chains of edits around the limit
            base = list(rng.choice([base, docs[-1], docs[0]]))
            for _ in range(rng.randint(0, 2 + len(base) // 50)):
                base[rng.randrange(len(base))] = rng.choice(vocab)
            docs.append(base)
    rows = [(i, " ".join(w)) for i, w in enumerate(docs)]
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, " ONE"), (905, rows[0][1])]
    rng.shuffle(rows)
    got = similarity_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == plain_groups(rows)


def test_clusters_that_share_rare_passages(spark):
    """Texts of a few templates, each with its own near copies, that are mostly just not linked."""
    rng = random.Random(9)
    shared = [f"s{i}" for i in range(60)]
    docs = []
    for k in range(25):
        text = shared[:rng.randint(44, 60)] + [f"t{k}-{i}" for i in range(rng.randint(4, 16))]
        for _ in range(rng.randint(5, 20)):
            own = list(text)
            for _ in range(rng.randint(0, 2)):
                own[rng.randrange(len(own))] = rng.choice(["x", "y", "z"])
            docs.append(own)
    rng.shuffle(docs)
    rows = [(i, " ".join(w)) for i, w in enumerate(docs)]
    got = similarity_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == plain_groups(rows)


def test_components_of_long_paths(spark):
    nodes = list(range(200))
    random.Random(1).shuffle(nodes)
    edges = list(zip(nodes[:150], nodes[1:150])) + list(zip(nodes[150:], nodes[151:])) + [(7, 7)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: min(part) for part in (nodes[:150], nodes[150:]) for n in part}


def test_keeps_one_document_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, "a"), (2, text + " x", "b"), (9, text, "c"), (5, None, "d"), (6, "", "e"), (7, "other", "f")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, _kept string"))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5, 6, 7]
    assert keep_one_of_each(kept.limit(0)).count() == 0


def test_keeps_one_row_of_repeated_and_missing_ids(spark):
    text, other = (" ".join(f"{c}{i}" for i in range(50)) for c in "ab")
    rows = [(4, text), (4, text), (4, text + " x"), (None, text), (None, other), (None, other), (4, "alone"), (8, None), (8, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 5
    assert sorted((r.doc_id or 0, (r.text or "")[:2]) for r in kept) == [(0, "b0"), (4, "a0"), (4, "al"), (8, ""), (8, "")]
