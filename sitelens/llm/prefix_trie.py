"""Shared openings of conversations, as a trie of turns.

Prompts that many conversations begin with need to be computed once. Every turn has
an id of 16 bytes, a digest of its role and text; a conversation is the sequence of
its ids, a byte string. Those strings are sorted over the cluster and built into
adaptive radix trees: branching nodes whose children lie in a layout that fits their
number, joined by compressed paths. A node of the result is a whole number of turns,
so only byte depths divisible by 16 count; branches within an id emit nothing.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.frames import durable, map_arrow

ID_BYTES = 16
_TREE_TURNS = 1 << 16
_PIECE_IDS = 4096
_SALTS = 16
_FIRST, _LAST = 1, 2
_PARTS = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends_sha256 string")
_NAMES = [c.split()[0] for c in _PARTS.split(", ")]


class _Few:
    """Up to 16 children in the order of their bytes, found by search."""
    __slots__ = ("bytes", "nodes")

    def __init__(self):
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte):
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte, node):
        at = bisect_left(self.bytes, byte)
        if at < len(self.bytes) and self.bytes[at] == byte:
            self.nodes[at] = node
        elif len(self.nodes) == 16:
            return _moved(self, _Some()).put(byte, node)
        else:
            self.bytes.insert(at, byte)
            self.nodes.insert(at, node)
        return self

    def items(self):
        return zip(self.bytes, self.nodes)


class _Some:
    """Up to 48 children behind an index of 256 bytes."""
    __slots__ = ("index", "nodes")

    def __init__(self):
        self.index, self.nodes = bytearray(256), []

    def get(self, byte):
        at = self.index[byte]
        return self.nodes[at - 1] if at else None

    def put(self, byte, node):
        at = self.index[byte]
        if at:
            self.nodes[at - 1] = node
        elif len(self.nodes) == 48:
            return _moved(self, _Many()).put(byte, node)
        else:
            self.nodes.append(node)
            self.index[byte] = len(self.nodes)
        return self

    def items(self):
        return ((byte, self.nodes[at - 1]) for byte, at in enumerate(self.index) if at)


class _Many:
    """A place for each of the 256 bytes."""
    __slots__ = ("nodes",)

    def __init__(self):
        self.nodes = [None] * 256

    def get(self, byte):
        return self.nodes[byte]

    def put(self, byte, node):
        self.nodes[byte] = node
        return self

    def items(self):
        return ((byte, node) for byte, node in enumerate(self.nodes) if node is not None)


def _moved(old, new):
    for byte, node in old.items():
        new.put(byte, node)
    return new


def common_bytes(a: bytes, b: bytes) -> int:
    """Length of the longest common beginning."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")).bit_length() + 7) // 8


class _Node:
    """The bytes from ``start`` to ``end`` of ``key``, and what follows them.

    ``n`` conversations lie below, ``low`` being the smallest id; ``ends`` is set where
    some of them end. ``marks`` tells whether the tree's first or last key lies below.
    """
    __slots__ = ("key", "words", "start", "end", "children", "n", "low", "ends", "marks", "leaves", "saved", "tops")

    def __init__(self, key, words, start, end):
        self.key, self.words, self.start, self.end = key, words, start, end
        self.children, self.n, self.low, self.ends, self.marks = _Few(), 0, None, None, 0

    def depths(self) -> range:
        return range(self.start // ID_BYTES + 1, self.end // ID_BYTES + 1)


class RadixTree:
    """Conversations that follow each other in sorted order.

    ``before`` and ``after`` are the turns that the first one shares with the
    conversation before it in the whole order, and the last with the one after it; -1
    where there is none. Nodes within these depths lie in other trees, too.
    """

    def __init__(self, before: int):
        self.before, self.root, self.last = before, _Node(b"", (), -1, 0), None

    def insert(self, key: bytes, words: list, n: int, low: int, ends: str) -> None:
        parent, node = None, self.root
        while True:
            at = node.end
            if node.start >= 0 and key[node.start:at] != node.key[node.start:at]:
                at = node.start + common_bytes(key[node.start:at], node.key[node.start:at])
                upper = _Node(node.key, node.words, node.start, at)
                upper.children.put(node.key[at], node)
                parent.children = parent.children.put(key[node.start], upper)
                node.start, node = at, upper
            if at == len(key):
                break
            child = node.children.get(key[at])
            if child is None:
                child = _Node(key, words, at, len(key))
                node.children = node.children.put(key[at], child)
                node = child
                break
            parent, node = node, child
        node.n, node.low, node.ends = n, low, ends
        if self.last is None:
            node.marks = _FIRST
        self.last = node

    def nodes(self, after: int):
        """Rows of ``_PARTS``. Counts of a node that lies in several trees add up."""
        self.last.marks |= _LAST
        order, stack = [], [self.root]
        while stack:
            order.append(stack.pop())
            stack.extend(child for _, child in order[-1].children.items())
        for node in reversed(order):
            below = [child for _, child in node.children.items()]
            follows = node is self.last and after * ID_BYTES == node.end
            node.leaves = sum(c.leaves for c in below) if below else int(not follows)
            node.low = min(c.low for c in [*below, node] if c.low is not None)
            node.n += sum(c.n for c in below)
            for c in below:
                node.marks |= c.marks
            known, depths, tops = self._known(node), node.depths(), sum(c.tops for c in below)
            node.saved = sum(c.saved for c in below) + sum(self._saved(node, depth, known) for depth in depths)
            node.tops = int(depths[0] > known) if depths else tops
            node.children = (below, tops)
        yield from self._rows(after)

    def _known(self, node: _Node) -> int:
        """Depth to which the tree before this one has the node's turns, too."""
        return self.before if node.marks & _FIRST else -1

    @staticmethod
    def _saved(node: _Node, depth: int, known: int) -> int:
        words = node.words[depth - 1] if depth else 0
        return node.n * words - (words if depth > known else 0)

    def _rows(self, after: int):
        stack = [(self.root, None, None, None)]
        while stack:
            node, parent_low, parent, digest = stack.pop()
            below, tops = node.children
            known = self._known(node)
            shared = max(known, after if node.marks & _LAST else -1)
            saved, depths = node.saved, node.depths()
            for depth in depths:
                if depth <= shared:
                    digest = digest.copy() if digest else blake2b(digest_size=ID_BYTES)
                    digest.update(node.key[(depth - 1) * ID_BYTES:depth * ID_BYTES] if depth else b"")
                here = digest.digest() if depth <= shared else None
                ends_here = depth * ID_BYTES == node.end
                children = tops if depth == depths[-1] else int(depth + 1 > known)
                yield (here, parent, node.low, depth, parent_low, node.n, children, node.leaves, saved,
                       node.ends if ends_here else None)
                saved -= self._saved(node, depth, known)
                parent, parent_low = here, None if here else node.low
            stack.extend((child, parent_low, parent, digest) for child in below)


def _edges(batches):
    """Number of this task, its first key and its last."""
    first = last = None
    for batch in batches:
        if len(batch):
            keys = batch.column("path")
            first, last = first if first is not None else keys[0].as_py(), keys[len(keys) - 1].as_py()
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([first], pa.binary()),
                                          pa.array([last], pa.binary())], names=["task", "first", "last"])


def _trees(shared: dict, limit: int):
    """Build trees of about ``limit`` turns each from sorted keys and emit their nodes."""
    def build(batches):
        before, after = shared.get(TaskContext.get().partitionId(), (-1, -1))
        tree, size, last = RadixTree(before), 0, None
        for batch in batches:
            for key, words, n, low, ends in zip(*(batch.column(c).to_pylist() for c in ("path", "words", "n", "low", "ends"))):
                if size >= limit:
                    common = common_bytes(last, key) // ID_BYTES
                    yield from _batches(tree.nodes(common))
                    tree, size = RadixTree(common), 0
                tree.insert(key, words, n, low, ends)
                size, last = size + len(words) + 1, key
        if last is not None:
            yield from _batches(tree.nodes(after))
    return build


def _batches(rows, size: int = 10_000):
    types = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    held = []

    def made():
        return pa.RecordBatch.from_arrays([pa.array(values, types[c.split()[1]]) for values, c in
                                           zip(zip(*held), _PARTS.split(", "))], names=_NAMES)
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield made()
            held.clear()
    if held:
        yield made()


def _joined_ids(batches):
    """Runs of sorted ids of one path, as text."""
    path, ids = None, []

    def run():
        return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([ids[0]]), pa.array([",".join(map(str, ids))])],
                                          names=["path_id", "low", "ids"])
    for batch in batches:
        for now, conv_id in zip(batch.column("path_id").to_pylist(), batch.column("conv_id").to_pylist()):
            if ids and (now != path or len(ids) == _PIECE_IDS):
                yield run()
                ids = []
            path = now
            ids.append(conv_id)
    if ids:
        yield run()


def _id_digests(batches):
    """SHA-256 of all runs of a path, in order."""
    path, digest = None, None
    out = lambda: pa.RecordBatch.from_arrays([pa.array([path]), pa.array([digest.hexdigest()])], names=["path_id", "ends"])
    for batch in batches:
        for now, ids in zip(batch.column("path_id").to_pylist(), batch.column("ids").to_pylist()):
            if now == path:
                digest.update(b",")
            else:
                if digest:
                    yield out()
                path, digest = now, sha256()
            digest.update(ids.encode())
    if digest:
        yield out()


def _paths(conversations: DataFrame, also: DataFrame | None) -> DataFrame:
    """Every different sequence of turns, with the conversations that have it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", F.struct(
        "turn", F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("id"),
        F.regexp_count(text, F.lit(r"[^ \t-\r]+")).alias("words")).alias("said"))
    if also is not None:
        turns = turns.unionByName(also.select("conv_id"), allowMissingColumns=True)
    talks = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    talks = durable(talks.select("conv_id", F.unhex(F.array_join("said.id", "")).alias("path"), F.col("said.words").alias("words"))
                    .withColumn("path_id", F.md5("path")))
    pieces = map_arrow(talks.select("path_id", "conv_id").repartitionByRange("path_id", "conv_id")
                       .sortWithinPartitions("path_id", "conv_id"), _joined_ids, "path_id string, low long, ids string")
    ends = map_arrow(pieces.repartition("path_id").sortWithinPartitions("path_id", "low"), _id_digests, "path_id string, ends string")
    return talks.groupBy("path_id").agg(F.min("path").alias("path"), F.min("words").alias("words"), F.count("*").alias("n"),
                                        F.min("conv_id").alias("low")).join(ends, "path_id").drop("path_id")


def prefix_trie(conversations: DataFrame, also: DataFrame | None = None, tree_turns: int = _TREE_TURNS) -> DataFrame:
    """One row for every different sequence of turns that conversations begin with.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``also`` may list
    further ``conv_id``, so that conversations without turns count. Columns:

    - ``conv_id``, the smallest of the ``n_convs`` conversations that begin so, and
      ``depth``, the number of turns; both together name a node. Depth 0 is the root;
    - ``parent_conv_id`` (null for the root), ``n_children``, and ``n_leaves``, the nodes
      at or below this one that none continues;
    - ``saved_tokens``: words of turns at or below this node that need no second
      computation if every node is computed once;
    - ``ends_sha256``: digest of the comma-joined ids of conversations that end here.

    Turns are ordered by number (null first), then by a digest of what they say; a
    repeated row is a turn of its own. Null roles and texts are empty, rows without
    conv_id take no part, and an empty table gives no rows.

    Texts are read once and never shuffled. Equal conversations are joined before the
    sort, and sorted ranges may split any opening, so an opening that most conversations
    share is spread over tasks. A tree holds about ``tree_turns`` turns. Only nodes on the
    borders between trees are in several of them; their counts are added up, which each
    tree prepares by knowing how much of its first and last key its neighbours share. Ids
    of equal conversations are joined to text in sorted runs by many tasks; one task then
    reads the runs for their digest, in a stream.
    """
    sorted_paths = durable(_paths(conversations, also).repartitionByRange("path").sortWithinPartitions("path"))
    edges = sorted(map_arrow(sorted_paths.select("path"), _edges, "task int, first binary, last binary").collect())
    common = [-1, *(common_bytes(a.last, b.first) // ID_BYTES for a, b in zip(edges, edges[1:])), -1]
    shared = {e.task: pair for e, pair in zip(edges, zip(common, common[1:]))}
    parts = durable(map_arrow(sorted_paths, _trees(shared, tree_turns), _PARTS))

    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    border = durable(parts.where("node is not null").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in counts), F.max("ends_sha256").alias("ends_sha256")))
    nodes = parts.where("node is null").unionByName(border, allowMissingColumns=True)
    parents = border.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"),
                            F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    sought = nodes.where("parent is not null").withColumn("salt", F.pmod(F.xxhash64("conv_id", "depth"), F.lit(_SALTS)).cast("int"))
    sought = sought.join(parents, ["parent", "salt"]).withColumn("parent_conv_id", F.col("found"))
    columns = ["conv_id", "depth", "parent_conv_id", *counts]
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return nodes.where("parent is null").select(*columns, ends).unionByName(sought.select(*columns, ends))
