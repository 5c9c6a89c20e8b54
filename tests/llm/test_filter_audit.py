"""Outcomes of every filter order equal a plain walk over the documents."""

import random
import re
from collections import Counter
from itertools import permutations

from sitelens.llm.filter_audit import document_filter_outcomes, filter_outcomes, unpack, wide_counter

DOCS = "doc_id long, text string, lang string, _id string, n long"
LABELS = "doc_id long, quality int, toxic int, part string"


def failed(row, docs):
    text = row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {f for f, fails in {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": any((d[1] or "") == text and d[0] is not None and (row[0] is None or d[0] < row[0]) for d in docs),
    }.items() if fails}


def plain(docs, labels):
    out = {}
    for row in docs:
        part, fails = row[2] or "", failed(row, docs)
        good = any(i is not None and i == row[0] and q == 1 for i, q, _, _ in labels)
        toxic = any(i is not None and i == row[0] and t == 1 for i, _, t, _ in labels)
        for order in permutations("ABCDE"):
            there = True
            for step, f in enumerate(order, 1):
                counts = out.setdefault((part, "".join(order), step), Counter())
                here = there and f in fails
                counts.update(kept=there and not here, removed=here, redundant=f in fails and not there,
                              unique=fails == {f}, good=here and good, toxic=here and toxic)
                there = there and not here
    shares = Counter()
    for (part, order, step), counts in out.items():
        shares[part, order[step - 1]] += counts["removed"]
    return {key: (*(c[k] for k in ("kept", "removed", "redundant", "unique", "good", "toxic")),
                  shares[key[0], key[1][key[2] - 1]]) for key, c in out.items()}


def audit(spark, folder, docs, labels):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return document_filter_outcomes(spark, str(folder))


def test_equals_a_plain_walk(spark, tmp_path):
    rng = random.Random(5)
    many = [" ".join(f"w{rng.randrange(300)}" for _ in range(n)) for n in (100, 120, 400)]
    long = " ".join(f"word{i}" for i in range(60_000))
    texts = [None, "", " \t", "A", "a b\x00c", "x # y", *many, many[0] + " | ", many[1].upper(), long, "same " * 150]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), "x", 1) for i in range(150)]
    docs += [docs[3], docs[3], (None, docs[0][1], "en", None, None), (None, "only here", "en", None, None),
             (None, "only here", "en", None, None)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None]), None) for i in range(0, 120, 2)]
    labels += [(4, 1, 0, None), (None, 1, 1, None), (999, 1, 1, None)]
    got = audit(spark, tmp_path, docs, labels).collect()
    want = plain(docs, labels)
    assert len(got) == len(want)
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want


def test_empty_tables(spark, tmp_path):
    assert audit(spark, tmp_path, [], []).count() == 0


def test_large_counts_stay_in_their_fields(spark):
    total = sum((1 << 40) * wide_counter(mask, True, True) for mask in range(32))
    assert unpack(total)[0, 0].tolist() == [16 << 40, 16 << 40, 0, 1 << 40, 16 << 40, 16 << 40]
    cells = spark.createDataFrame([("en", 1, True, False, 1 << 50)] * 2, "part string, mask int, good boolean, toxic boolean, n long")
    row = filter_outcomes(cells).where("filter_order = 'ABCDE' and step = 1").first()
    assert (row.removed, row.good_lost, row.toxic_lost, row.shapley) == (2 << 50, 2 << 50, 0, 120 * (2 << 50))
