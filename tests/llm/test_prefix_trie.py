"""Openings of conversations equal those counted one by one."""

import hashlib
import random
import re

from sitelens.llm.prefix_trie import RadixTree, common_bytes, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain(talks):
    """Nodes by brute force from {conv_id: [(role, text)]}."""
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    words = lambda node: len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    out = set()
    for node, own in members.items():
        below = [m for m in members if m[:len(node)] == node]
        kids = lambda v: [m for m in members if len(m) == len(v) + 1 and m[:len(v)] == v]
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(node))
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(kids(node)),
                 sum(not kids(m) for m in below), sum((len(members[m]) - 1) * words(m) for m in below),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def trie(spark, talks, **limits):
    """Through tables; conversations without turns are only listed."""
    rows = [(c, i, role, text, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    also = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), also, **limits).collect()]
    assert len(got) == len(set(got))
    return set(got)


def made_up(seed, n, turns, texts):
    rng = random.Random(seed)
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(texts))
    shared = [say() for _ in range(turns)]
    talks = {}
    for c in range(n):
        opening = shared[:rng.choice([0, 0, 1, 3, turns])]
        talks[c * 7 % 1009] = opening + [say() for _ in range(rng.randrange(4))]
    return talks


def test_equals_brute_force_in_trees_of_any_size(spark):
    talks = made_up(1, 150, 6, ["hi", "", "two words", "a\x00b \t c", "é 😀"])
    want = plain(talks)
    for limit in (1, 9, 100_000):
        assert trie(spark, talks, tree_turns=limit) == want


def test_one_conversation_repeated_and_one_very_long(spark):
    talks = {c: [("user", "same words here"), ("assistant", "ok")] for c in range(9000, 0, -1)}
    talks[-5] = [("user", "same words here")] + [("assistant", f"t{i % 3}") for i in range(3000)]
    got = {(r[0], r[1]): r for r in trie(spark, talks, tree_turns=50)}
    assert len(got) == 3003
    ends = hashlib.sha256(",".join(map(str, range(1, 9001))).encode()).hexdigest()
    assert got[-5, 1][2:7] == (-5, 9001, 2, 2, 9000 * 3 + 8999)
    assert got[1, 2] == (1, 2, -5, 9000, 0, 1, 8999, ends)


def test_odd_rows_and_empty_table(spark):
    rows = [(None, 1, "user", "x", None), (3, None, None, None, None), (3, 2, "user", "b", None), (3, 2, "user", "b", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = prefix_trie(df).orderBy("depth").collect()
    assert [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs) for r in got] == [(3, 0, None, 1), (3, 1, 3, 1), (3, 2, 3, 1), (3, 3, 3, 1)]
    assert prefix_trie(df.limit(0)).count() == 0


def test_tree_grows_through_all_layouts():
    """Branches of over 48 bytes, in the middle of a turn's id, make no nodes of their own."""
    tree = RadixTree(-1)
    for byte in range(256):
        tree.insert(b"\x07" * 5 + bytes([byte]) + b"\x01" * 10, [2], 1, byte, "")
    rows = list(tree.nodes(-1))
    assert len(rows) == 257 and rows[0][5:9] == (256, 256, 256, 0)
    assert all(r[3] == 1 and r[4] == 0 for r in rows[1:])
    assert common_bytes(b"abc", b"abd") == 2 and common_bytes(b"", b"x") == 0 and common_bytes(b"ab", b"abc") == 2
