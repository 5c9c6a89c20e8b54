"""Shards: near equal bytes, gapless slots, copies together, odd rows."""

import random
import zlib
from collections import defaultdict

from sitelens.llm.sharding import shard_documents


def check(rows, got, shards, slack):
    bytes_of, slots = defaultdict(int), defaultdict(list)
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted(
        (d or -1, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t, *_ in rows)
    for r in got:
        bytes_of[r.shard] += r.size
        slots[r.shard].append(r.slot)
    mean = sum(bytes_of.values()) / shards
    assert sorted(bytes_of) == list(range(shards)) and max(abs(b - mean) for b in bytes_of.values()) < slack
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_bytes_with_a_hot_source_and_copies(spark):
    rng = random.Random(1)
    rows = [(i, "é" * rng.randint(0, 200) + str(i), "hot" if i % 3 else f"s{i % 9}", None) for i in range(3000)]
    rows += [(i, "copy" * 10, f"s{i % 7}", "x") for i in range(3000, 4500)] + [(None, None, None, None), (5000, "", "a", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard string")
    got = shard_documents(docs.withColumnRenamed("shard", "k0"), ["source", "k0"], 7).collect()
    check(rows, got, 7, 1200)
    copies = {r.shard for r in got if r.text_crc32 == zlib.crc32(b"copy" * 10)}
    assert len(copies) <= 3  # a seventh of all bytes and a half


def test_target_bytes_and_empty_table(spark):
    docs = spark.createDataFrame([(i, "x" * 84, i) for i in range(100)], "doc_id long, text string, n long")
    assert {r.shard for r in shard_documents(docs, ["n"], target_bytes=2000).collect()} == set(range(5))
    assert shard_documents(docs.limit(0), ["n"], 4).count() == 0
