"""Nearest vectors by inner product, searched through one-bit codes.

Vectors are turned by a random rotation and keep one bit for each turned
dimension, with two correction numbers. From the bits follow an estimate of the
inner product with a query and a bound on its error; only vectors whose bound
reaches the best exact scores found so far are scored exactly. Bounds hold with
high probability, so a few neighbours may be missed, never misjudged.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sitelens.llm.frames import durable, map_arrow, read_table

_SEED = 11
_SAMPLE = 4096
_ROWS = 8192
_QUERIES = 512
_INDEXED = "key binary, ids array<long>, vector array<double>, code binary, length double, fit double"


def random_rotation(width: int, bits: int) -> np.ndarray:
    """Orthonormal columns that turn vectors of ``width`` numbers into ``bits`` ones."""
    turned, _ = np.linalg.qr(np.random.default_rng(_SEED).standard_normal((bits, width)))
    return turned.astype(np.float32)


def _turned(vectors: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Turned vectors of length 1 and their lengths; only the lengths need double range."""
    length = np.linalg.norm(vectors, axis=1)
    unit = vectors / np.where(length > 0, length, 1.0)[:, None]
    return unit.astype(np.float32) @ rotation.T, length


def encode(vectors: np.ndarray, centre: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the turned vectors, their lengths from ``centre``, and how well
    the signs fit: the cosine between a turned vector and its signs."""
    turned, length = _turned(vectors - centre, rotation)
    fit = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
    return np.packbits(turned > 0, axis=1), length, np.where(length > 0, fit, 1.0)


def estimate(code: np.ndarray, length: np.ndarray, fit: np.ndarray, centred: np.ndarray,
             queries: np.ndarray, centre: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (query, vector) and one standard error of each.

    ``centred`` is the inner product of each vector with the centre.
    """
    bits = rotation.shape[0]
    away = queries - centre
    turned, distance = _turned(away, rotation)
    signs = np.unpackbits(code, axis=1, count=bits).astype(np.float32) * 2 - 1
    scale = length / (fit * np.sqrt(bits))
    guess = (turned @ signs.T) * scale * distance[:, None] + (away @ centre)[:, None] + centred
    spread = length * np.sqrt(np.maximum(1 - fit ** 2, 0) / max(bits - 1, 1)) / fit
    return guess, distance[:, None] * spread


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _keys(vectors: np.ndarray) -> pa.Array:
    return pa.array([blake2b(v.tobytes(), digest_size=16).digest() for v in vectors + 0.0], pa.binary())


def _best(scores: np.ndarray, first_ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((first_ids, -scores))[:k]


def _searcher(k: int, width: float, centre: np.ndarray, rotation: np.ndarray):
    """Best vectors of a block for a block of queries."""
    def search(key, queries: pa.Table, block: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(queries) and len(block):
            vectors, ids = _matrix(block.column("vector")), block.column("ids").to_pylist()
            first_ids = np.array([i[0] for i in ids])
            code = np.stack([np.frombuffer(c, np.uint8) for c in block.column("code").to_pylist()])
            length, fit = (block.column(c).to_numpy() for c in ("length", "fit"))
            keys, asked = queries.column("key").to_pylist(), _matrix(queries.column("vector"))
            centred = vectors @ centre
            for at in range(0, len(asked), _QUERIES):
                part = asked[at:at + _QUERIES]
                guess, error = estimate(code, length, fit, centred, part, centre, rotation)
                for i, query in enumerate(part):
                    likely = np.argpartition(-guess[i], min(k, len(ids)) - 1)[:k]
                    floor = (vectors[likely] * query).sum(axis=1).min() if len(likely) == k else -np.inf
                    chosen = np.union1d(np.flatnonzero(guess[i] + width * error[i] >= floor), likely)
                    scores = (vectors[chosen] * query).sum(axis=1)
                    best = _best(scores, first_ids[chosen], k)
                    out += [(keys[at + i], float(scores[b]), ids[chosen[b]]) for b in best]
        columns = list(zip(*out)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.float64(), pa.list_(pa.int64())))],
                        names=["key", "score", "ids"])
    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, bits: int = 256, width: float = 3.0) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``. Columns: ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``, exact in double precision; ties go to the smaller id,
    and a row is no neighbour of its own id. ``bits`` is the length of a code (at least
    the vectors' width) and ``width`` the number of standard errors that a bound allows.

    Rows without id and vectors that are null, empty, zero or hold a null or non-finite
    number take no part, nor do vectors of another width than most. Repeated rows count
    once; an id with several vectors stands for each of them.

    Equal vectors are one entry with its k + 1 smallest ids, so a vector that fills most
    of the table is coded and searched once. Blocks of vectors meet blocks of queries in
    one task for each pair of blocks, both of bounded size; a fixed set of queries thus
    costs time in proportion to the vectors. The centre of the codes is the median of
    about 4096 vectors, which a few long ones do not move; it changes the bounds' width,
    not the scores.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asked"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.sum(F.col("asked").cast("long")).alias("asked"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    size, n, asked = most or (1, 0, 0)
    rows = rows.where(F.size("vector") == size)
    share = max(1, n // _SAMPLE)
    sample = rows.where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(share)) == 0).select("vector").limit(2 * _SAMPLE).collect()
    centre = np.median([r.vector for r in sample], axis=0) if sample else np.zeros(size)
    rotation = random_rotation(size, max(bits, -(-size // 8) * 8))

    def index(batches):
        for batch in batches:
            values = _matrix(batch.column("vector"))
            code, length, fit = encode(values, centre, rotation)
            yield pa.RecordBatch.from_arrays(
                [_keys(values), batch.column("ids"), batch.column("vector"), pa.array([c.tobytes() for c in code], pa.binary()),
                 pa.array(length.astype(np.float64)), pa.array(fit.astype(np.float64))],
                names=["key", "ids", "vector", "code", "length", "fit"])

    def name(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("query_id"), _keys(_matrix(batch.column("vector"))),
                                              batch.column("vector")], names=["query_id", "key", "vector"])

    ranked = rows.withColumn("_at", F.dense_rank().over(W.partitionBy("vector").orderBy("vec_id"))).where(F.col("_at") <= k + 1)
    entries = ranked.groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
    indexed = map_arrow(entries.select("ids", "vector"), index, _INDEXED)
    named = map_arrow(rows.where("asked").select(F.col("vec_id").alias("query_id"), "vector"), name,
                      "query_id long, key binary, vector array<double>")

    # Both sides name a block by numbers of one type: Spark places an int and a long apart.
    deal = lambda count: F.pmod(F.xxhash64("key"), F.lit(count)).cast("int")
    row_blocks, query_blocks = n // _ROWS + 1, asked // _ROWS + 1
    left = named.groupBy("key").agg(F.first("vector").alias("vector")).select(
        "key", "vector", deal(query_blocks).alias("q"), F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))).alias("r"))
    right = indexed.select("*", deal(row_blocks).alias("r"),
                           F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q"))
    found = left.groupBy("q", "r").cogroup(right.groupBy("q", "r")).applyInArrow(
        _searcher(k + 1, width, centre, rotation), "key binary, score double, ids array<long>")

    best = lambda *order: F.row_number().over(W.partitionBy("key").orderBy(*order))
    found = found.withColumn("_at", best(F.desc("score"), F.col("ids")[0])).where(F.col("_at") <= k + 1)
    found = found.select("key", "score", F.explode("ids").alias("vec_id"))
    found = found.withColumn("_at", best(F.desc("score"), "vec_id")).where(F.col("_at") <= k + 1)
    found = found.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("_at", "vec_id", "score"))).alias("near"))
    near = F.slice(F.filter("near", lambda x: x.vec_id != F.col("query_id")), 1, k)
    return (named.select("query_id", "key").distinct().join(durable(found), "key")
            .select("query_id", F.posexplode(near).alias("_at", "_near"))
            .select("query_id", (F.col("_at") + 1).cast("int").alias("rank"), "_near.vec_id", "_near.score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every row whose id is divisible by 20."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
