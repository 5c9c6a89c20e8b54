"""Groups of documents with nearly the same shingles, by an exact Jaccard join.

Two sets of size n and m are linked when 100 |A and B| >= 80 |A or B|. Shingles
are ordered from rare to frequent; linked sets then share one among the first
fifth of each (their prefix), which an inverted index over the prefixes finds.
Relations between sets save most of the work:

* Equal sets are one node, however many documents have them.
* An index entry holds the shingle's position in its set. What follows it bounds the
  size that a linked set can have. Lists are kept in blocks by size and position,
  and blocks whose bounds rule each other out are skipped whole.
* The members of an index list are first compared with a few representatives. A set
  linked to one takes over its group. For sets that are still in different groups,
  the overlap follows from that of the most similar sets already compared, give or
  take the shingles by which they differ; only where this leaves it open are
  the two sets themselves compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.operators.components import connected_components

from .frames import durable, map_arrow, read_table, scratch, sum_vectors, vector_rows, written
from .words import SPACED_WORDS, iter_words, mix, ngram_hashes

SHINGLE_WORDS = 5
PERCENT = 80
_BITS = 20
_HOT_LIST = 50_000
_REPRESENTATIVES = 16
_HELD_SHINGLES = 1 << 19
_BLOCK = 256
_COMPARED_AT_ONCE = 1 << 20


def _sets(texts: pa.Array, shingle: int):
    """The ascending distinct shingle hashes of each text."""
    for _, _, words in iter_words(texts, SPACED_WORDS):
        h, bounds = ngram_hashes(words, shingle)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own = np.sort(h[a:b])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) > 1 else own


def _digest(own: np.ndarray) -> int:
    """64 bits that name a set of shingles."""
    return int(mix(np.add.reduce(mix(own), keepdims=True) + np.uint64(len(own))).view(np.int64)[0])


def _members(shingle: int):
    """Each document's node and size, then the task's shingle frequencies."""
    def run(batches):
        total = np.zeros(1 << _BITS, np.int64)
        for batch in batches:
            nodes, sizes, buckets, held = [], [], [], 0
            for own in _sets(batch.column("text"), shingle):
                nodes.append(_digest(own) if len(own) else None)
                sizes.append(len(own))
                buckets.append((own >> np.uint64(64 - _BITS)).astype(np.int64))
                held += len(own)
                if held > _HELD_SHINGLES:
                    total += np.bincount(np.concatenate(buckets), minlength=len(total))
                    buckets, held = [], 0
            if buckets:
                total += np.bincount(np.concatenate(buckets), minlength=len(total))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"),
                "node": pa.array(nodes, pa.int64()),
                "n_shingles": pa.array(sizes, pa.int64()), "slice": pa.nulls(len(nodes), pa.int64()),
                "counts": pa.nulls(len(nodes), pa.binary())})
        if total.any():
            rows = vector_rows(total)
            empty = pa.nulls(len(rows), pa.int64())
            yield pa.RecordBatch.from_pydict({
                "doc_id": empty, "text_hash": empty, "node": empty, "n_shingles": empty,
                "slice": rows.column(0), "counts": rows.column(1)})
    return run


_ENTRY = ["key", "node", "size", "position", "route"]


def _prefixes(shingle: int, percent: int, frequency, crowded: int):
    """Index entries of each set's prefix, rare shingles first."""
    def run(batches):
        levels = frequency.value
        seen: set[int] = set()  # nodes of this task
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in _ENTRY]
            for own in _sets(batch.column("text"), shingle):
                n = len(own)
                if not n or (node := _digest(own)) in seen:
                    continue
                seen.add(node)
                level = levels[(own >> np.uint64(64 - _BITS)).astype(np.int64)]
                order = np.argsort((level.astype(np.uint64) << np.uint64(56)) | (own >> np.uint64(8)), kind="stable")
                order = order[:n + (-percent * n // 100) + 1]
                key = own[order].view(np.int64)
                columns[0].append(key)
                columns[1].append(np.full(len(key), node, np.int64))
                columns[2].append(np.full(len(key), n, np.int32))
                columns[3].append(np.arange(len(key), dtype=np.int32))
                columns[4].append(np.where(level[order] >= crowded, key ^ node, key))
            if len(seen) > 2_000_000:
                seen.clear()
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], names=_ENTRY)
    return run


def _shared(batches):
    """Keep the entries of keys that several sets have; crowded keys always do.

    Entries arrive sorted by key and node within a task; repeated ones are dropped.
    """
    last = None
    for batch in batches:
        batch = pa.RecordBatch.from_arrays(batch.columns, names=_ENTRY)
        if last is not None:
            batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        if not len(batch):
            continue
        key, node = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        repeated = (key[1:] == key[:-1]) & (node[1:] == node[:-1])
        batch = batch.filter(pa.array(np.concatenate([[True], ~repeated])))
        key, route = batch.column(0).to_numpy(), batch.column(4).to_numpy()
        same = np.concatenate([[False], key[1:] == key[:-1], [False]])
        keep = same[1:] | same[:-1] | (key != route)
        keep[-1] = False  # decided with the next batch, together with the entry before it
        open_from = len(key) - 2 if same[-2] else len(key) - 1
        if open_from < len(key) - 1:
            keep[open_from] = False
        last = batch.slice(open_from)
        yield batch.filter(pa.array(keep)).select(_ENTRY[:4])
    if last is not None:
        key, route = last.column(0).to_numpy(), last.column(4).to_numpy()
        keep = (key != route) | (len(key) > 1)
        yield last.filter(pa.array(keep)).select(_ENTRY[:4])


def _chosen_sets(shingle: int, wanted):
    """Shingle sets of the documents whose places are in a table of bits."""
    def run(batches):
        bits = wanted.value
        for batch in batches:
            place = batch.column("place").to_numpy().view(np.uint64)
            batch = batch.filter(pa.array((bits[place >> np.uint64(43)] >> _bit(place)) & np.uint64(1) > 0))
            nodes, raw, held = [], [], 0
            for own in _sets(batch.column("text"), shingle):
                if len(own):
                    nodes.append(_digest(own))
                    raw.append(own.tobytes())
                    held += len(own)
                if held > _HELD_SHINGLES:
                    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(raw, pa.binary())],
                                                     names=["node", "shingles"])
                    nodes, raw, held = [], [], 0
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(raw, pa.binary())],
                                             names=["node", "shingles"])
    return run


def _bit(place: np.ndarray) -> np.ndarray:
    return (place >> np.uint64(37)) & np.uint64(63)


def _mark(batches):
    """Set the bits of places; a slice of the table is filled by one task."""
    slices: dict[int, np.ndarray] = {}
    for batch in batches:
        place = batch.column("place").to_numpy().view(np.uint64)
        for k in np.unique(place >> np.uint64(57)).tolist():
            own = place[place >> np.uint64(57) == k]
            words = slices.setdefault(k, np.zeros(1 << 14, np.uint64))
            np.bitwise_or.at(words, ((own >> np.uint64(43)) & np.uint64((1 << 14) - 1)).astype(np.int64),
                             np.uint64(1) << _bit(own))
    yield pa.RecordBatch.from_arrays([pa.array(list(slices), pa.int64()), pa.array([w.tobytes() for w in slices.values()], pa.binary())],
                                     names=["slice", "bits"])


def _bit_table(places: DataFrame) -> np.ndarray:
    """2^27 bits, 16 MB whatever the input, with those of the given places set."""
    dealt = places.repartition(F.shiftrightunsigned("place", 57))
    table = np.zeros(1 << 21, np.uint64)
    for k, raw in map_arrow(dealt, _mark, "slice long, bits binary").collect():
        table[k << 14:(k + 1) << 14] = np.frombuffer(raw, np.uint64)
    return table


def _overlaps(percent: int):
    """How many shingles two sets share, and whether that links them."""
    def run(batches):
        for batch in batches:
            shared, linked = [], []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                joined = np.concatenate([x, y])
                joined.sort(kind="stable")
                both = int((joined[1:] == joined[:-1]).sum())
                shared.append(both)
                linked.append(100 * both >= percent * (len(joined) - both))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(shared, pa.int32()), pa.array(linked, pa.bool_())],
                names=["a", "b", "shared", "linked"])
    return run


def _can_link(percent: int):
    """Whether this can be the first common shingle of two linked sets.

    None of the shingles before it is in both sets then, so no more than those
    from here on are common.
    """
    return F.expr(f"least(x.size - x.position, y.size - y.position) * {100 + percent} >= {percent} * (x.size + y.size)")


_IN_BLOCK = {"node": pa.int64(), "size": pa.int32(), "reach": pa.int32(), "group": pa.int64(), "leader": pa.int64(),
             "led": pa.int32()}
_BLOCKS = ("key long, block long, least_size int, greatest_reach int, node array<long>, size array<int>, "
           "reach array<int>, group array<long>, leader array<long>, led array<int>")


def _blocks(percent: int):
    """Put neighbouring entries of each list into blocks.

    Entries arrive sorted by key, size and position. The reach of an entry is the
    size of the largest set that can be linked with its own if this is their first
    common shingle.
    """
    def run(batches):
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            if not len(batch):
                continue
            column = {n: batch.column(n).to_numpy() for n in batch.schema.names}
            key, size = column["key"], column["size"].astype(np.int64)
            column["reach"] = (size - column["position"]) * (100 + percent) // percent - size
            place = np.arange(len(key))
            new = np.concatenate([[True], key[1:] != key[:-1]])
            new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % _BLOCK == 0
            at = np.flatnonzero(new)
            ends = pa.array(np.append(at, len(key)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[at]), pa.array(number + np.arange(len(at))),
                 pa.array(np.minimum.reduceat(size, at), pa.int32()),
                 pa.array(np.maximum.reduceat(column["reach"], at), pa.int32()),
                 *[pa.ListArray.from_arrays(ends, pa.array(column[n].astype(t.to_pandas_dtype()))) for n, t in _IN_BLOCK.items()]],
                names=["key", "block", "least_size", "greatest_reach", *_IN_BLOCK])
            number += len(at)
    return run


def _pairs_of_blocks(percent: int):
    """Sets of two blocks that can be linked and are in different groups.

    Each comes with the sets they were found most similar to, their leaders, and with
    the overlap that these need to have at least. For two sets with one leader it is
    decided here.
    """
    def run(batches):
        for batch in batches:
            lists = {n: batch.column(n) for n in batch.schema.names}
            value = {n: c.flatten().to_numpy() for n, c in lists.items()}
            length = {k: lists[k + "_node"].value_lengths().to_numpy().astype(np.int64) for k in "xy"}
            start = {k: np.cumsum(n) - n for k, n in length.items()}
            cells = length["x"] * length["y"]
            step = np.cumsum(cells) // _COMPARED_AT_ONCE
            for rows in np.split(np.arange(len(cells)), np.flatnonzero(np.diff(step)) + 1):
                row = np.repeat(rows, cells[rows])
                cell = np.arange(len(row)) - np.repeat(np.cumsum(cells[rows]) - cells[rows], cells[rows])
                at = {"x": start["x"][row] + cell // length["y"][row], "y": start["y"][row] + cell % length["y"][row]}

                def of(k, name):
                    return value[f"{k}_{name}"][at[k]]
                keep = (of("x", "size") <= of("y", "reach")) & (of("y", "size") <= of("x", "reach"))
                keep &= of("x", "group") != of("y", "group")
                at = {k: v[keep] for k, v in at.items()}
                x, y = ({n: of(k, n).astype(np.int64) for n in ("node", "size", "leader", "led")} for k in "xy")
                needed = -(-percent * (x["size"] + y["size"]) // (100 + percent))
                alone = {"x": x["size"] - x["led"], "y": y["size"] - y["led"]}
                most = np.minimum(x["led"], y["led"]) + np.minimum(alone["x"], alone["y"])
                keep = (x["leader"] != y["leader"]) | (most >= needed)
                found = [np.maximum(x["node"], y["node"]), np.minimum(x["node"], y["node"]),
                         np.maximum(x["leader"], y["leader"]), np.minimum(x["leader"], y["leader"]),
                         needed - alone["x"] - alone["y"]]
                yield pa.RecordBatch.from_arrays([pa.array(f[keep]) for f in found],
                                                 names=["a", "b", "leader_a", "leader_b", "needed"])
    return run


def _leaders(answers: DataFrame) -> DataFrame:
    """The compared set that shares most shingles with each node, and how many."""
    both = answers.select(F.col("a").alias("node"), "shared", F.col("b").alias("leader")).unionByName(
        answers.select(F.col("b").alias("node"), "shared", F.col("a").alias("leader")))
    return both.groupBy("node").agg(F.max(F.struct("shared", "leader")).alias("l")).select(
        "node", "l.leader", F.col("l.shared").alias("led"))


def _with_representatives(lists: DataFrame, step: int, percent: int) -> DataFrame:
    """Pairs of the sets in each list with a few of them."""
    order = F.xxhash64("node", F.lit(step))
    few = lists.groupBy("key", F.pmod(order, F.lit(_REPRESENTATIVES))).agg(
        F.min(F.struct(order.alias("order"), "node", "size", "position", "group")).alias("r")).select("key", "r.*")
    pairs = lists.alias("x").join(few.alias("y"), "key").where(F.expr("x.group != y.group") & _can_link(percent))
    return pairs.select(F.expr("greatest(x.node, y.node)").alias("a"), F.expr("least(x.node, y.node)").alias("b"))


def _still_open(lists: DataFrame, answers: DataFrame, percent: int, path: str) -> DataFrame:
    """Pairs of sets of different groups that neither their places nor earlier answers decide.

    Long lists are dealt over several tasks, each of which makes blocks of its part.
    """
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / _HOT_LIST))
    dealt = (lists.withColumn("leader", F.coalesce("leader", "node")).withColumn("led", F.coalesce("led", "size"))
             .repartition("key", part).sortWithinPartitions("key", "size", "position").drop("n"))
    blocks = written(map_arrow(dealt, _blocks(percent), _BLOCKS), path)
    met = blocks.alias("x").join(blocks.alias("y"), "key").where(
        "x.block <= y.block and x.least_size <= y.greatest_reach and y.least_size <= x.greatest_reach")
    met = met.select(*[F.col(f"{k}.{n}").alias(f"{k}_{n}") for k in "xy" for n in _IN_BLOCK])
    pairs = map_arrow(met, _pairs_of_blocks(percent), "a long, b long, leader_a long, leader_b long, needed long").distinct()
    known = answers.select(F.col("a").alias("leader_a"), F.col("b").alias("leader_b"), "shared")
    return pairs.join(known, ["leader_a", "leader_b"], "left").where(
        "shared is null or shared >= needed").select("a", "b")


def similarity_groups(documents: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Documents are linked when their sets of ``shingle``-word shingles have a
    Jaccard similarity of ``percent`` or more; ``component_id`` is the least
    doc_id reachable by links. A text with fewer words is one shingle. Null texts
    and texts without words have no shingles and are linked with nothing. Rows
    with equal ids count as separate documents; a null id is ignored when the
    least id is taken.
    """
    grouped = _grouped(documents, percent, shingle)
    ids = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return durable(grouped.join(ids, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _grouped(documents: DataFrame, percent: int, shingle: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``group`` of every row, the last null without words."""
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with scratch(spark, "similarity") as folder:
        found = written(map_arrow(docs.withColumn("text_hash", F.xxhash64("text")), _members(shingle),
                                  "doc_id long, text_hash long, node long, n_shingles long, slice long, counts binary"),
                        f"{folder}/members")
        members = found.where("n_shingles is not null").select("doc_id", "text_hash", "node", "n_shingles")
        counts = sum_vectors(found.where("slice is not null").select("slice", "counts"), 1 << _BITS)
        levels = np.round(5 * np.log2(counts + 1)).astype(np.uint8)
        crowded = int(np.ceil(5 * np.log2(_HOT_LIST + 4 * counts.mean())))
        entries = map_arrow(docs, _prefixes(shingle, percent, spark.sparkContext.broadcast(levels), crowded),
                            "key long, node long, size int, position int, route long")
        entries = entries.repartition("route").sortWithinPartitions("key", "node")
        entries = written(map_arrow(entries, _shared, "key long, node long, size int, position int"),
                          f"{folder}/entries")
        groups = _group(entries, docs, members, percent, shingle, folder)
        return durable(members.join(groups, "node", "left").select(
            "doc_id", "text_hash", "n_shingles", F.coalesce("component", "node").alias("group")))


def _compared(pairs: DataFrame, docs: DataFrame, tellers: DataFrame, percent: int, shingle: int, path: str) -> DataFrame:
    """Pairs of nodes (``a``, ``b``) with their overlap and whether it links them, written to ``path``.

    ``tellers`` has one document for each node. Only the documents of nodes in
    pairs are read for their shingles.
    """
    asked = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    places = tellers.join(asked, "node", "left_semi").select(F.xxhash64("doc_id").alias("place"))
    wanted = docs.sparkSession.sparkContext.broadcast(_bit_table(places))
    sets = map_arrow(docs.select(F.xxhash64("doc_id").alias("place"), "text"), _chosen_sets(shingle, wanted),
                     "node long, shingles binary")
    # Documents with one id may differ in text, and a bit may stand for several ids.
    sets = written(sets, f"{path}-sets").dropDuplicates(["node"])
    rows = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"))
    return written(map_arrow(rows.select("a", "b", "x", "y"), _overlaps(percent), _ANSWER), path)


_ANSWER = "a long, b long, shared int, linked boolean"


def _group(entries: DataFrame, docs: DataFrame, members: DataFrame, percent: int, shingle: int,
           folder: str) -> DataFrame:
    """The group of each node that is linked with another."""
    spark = docs.sparkSession
    tellers = members.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    answers = spark.createDataFrame([], _ANSWER)
    groups = spark.createDataFrame([], "node long, component long")
    # First with some representatives of each list, twice; then with all that are still apart.
    for step in range(3):
        last = step == 2
        known = groups.join(_leaders(answers), "node", "full") if last else groups
        placed = entries.join(known, "node", "left").withColumn("group", F.coalesce("component", "node"))
        placed = written(placed.drop("component"), f"{folder}/placed{step}")
        apart = placed.groupBy("key").agg(F.min("group").alias("l"), F.max("group").alias("h"),
                                          F.count("*").alias("n")).where("l != h").select("key", "n")
        if last:
            pairs = _still_open(placed.join(apart, "key"), answers, percent, f"{folder}/blocks")
        else:
            pairs = _with_representatives(placed.join(apart, "key", "left_semi"), step, percent).distinct()
        pairs = written(pairs.join(answers, ["a", "b"], "left_anti"), f"{folder}/pairs{step}")
        if not pairs.isEmpty():
            answers = answers.unionByName(_compared(pairs, docs, tellers, percent, shingle, f"{folder}/answers{step}"))
            groups = durable(connected_components(answers.where("linked").select("a", "b")))
    return groups


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents of a data folder."""
    return similarity_groups(read_table(spark, data_dir, "documents"))


def keep_one_of_each(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents with one row kept of each near-duplicate group.

    A row with the least doc_id stays; rows without an id count as the last. Of rows
    that are equal in id and text one stays. Texts without words all stay as they are.
    """
    rows = _grouped(documents, percent, SHINGLE_WORDS)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    first = rows.where("group is not null").groupBy("group", "doc_id", "text_hash").count().groupBy("group").agg(
        F.min_by(F.struct("doc_id", "text_hash", "count"), order).alias("r")).select("r.*")
    empty = rows.where("group is null").select("doc_id", "text_hash").distinct().withColumn("count", F.lit(1))
    kept = first.unionByName(empty).select(F.struct("doc_id", "text_hash").alias("_kept"), "count")
    own = F.struct(documents["doc_id"].cast("long").alias("doc_id"), F.xxhash64(documents["text"]).alias("text_hash"))

    def of(which: str) -> DataFrame:
        chosen = kept.where(which)
        return documents.join(chosen, own == chosen["_kept"], "left_semi")
    repeated = of("count > 1")
    return of("count = 1").unionByName(repeated.dropDuplicates(["doc_id", "text"]))
