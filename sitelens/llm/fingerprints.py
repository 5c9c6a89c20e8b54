"""Bottom-k sketches of word shingles.

A sketch holds the k smallest distinct shingle hashes of a text, ascending. The
sketch of a union is the k smallest of both sketches, so sketches of parts
merge into the sketch of the whole in any order.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .frames import map_arrow, read_table
from .words import SPACED_WORDS, iter_words, ngram_hashes

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def sketches(texts: pa.Array, k: int = SKETCH_SIZE, shingle: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """One sketch per text; a null text or one without words has an empty one."""
    out = []
    for _, _, words in iter_words(texts, SPACED_WORDS):
        h, bounds = ngram_hashes(words, shingle)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own = h[a:b]
            size = 4 * k
            if len(own) > 2 * size:  # repeats may leave fewer than k distinct: then take all
                low = np.unique(np.partition(own, size)[:size])
                if len(low) >= k:
                    out.append(low[:k])
                    continue
            out.append(np.unique(own)[:k])
    return out


def merge(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """Sketch of the union."""
    return np.union1d(a, b)[:k]


def distinct_count(sketch: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles; exact below k."""
    if len(sketch) < k:
        return float(len(sketch))
    return (k - 1) * 2.0 ** 64 / float(sketch[-1])


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated Jaccard similarity; 1 for two empty sketches."""
    union = merge(a, b, k)
    if not len(union):
        return 1.0
    both = np.intersect1d(a, b, assume_unique=True)
    return float(np.searchsorted(both, union[-1], side="right")) / len(union)


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of a's shingles that b has too; 1 for an empty a."""
    own = distinct_count(a, k)
    return min(1.0, resemblance(a, b, k) * distinct_count(merge(a, b, k), k) / own) if own else 1.0


def to_text(sketch: np.ndarray) -> str:
    """A sketch in short: the leading 32 bits of each hash, in base64."""
    return base64.b64encode((sketch >> np.uint64(32)).astype(">u4").tobytes()).decode()


def _read(raw: pa.Scalar) -> np.ndarray:
    return np.frombuffer(raw.as_buffer(), ">u8").astype(np.uint64)


def fingerprint(documents: DataFrame, k: int = SKETCH_SIZE, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``sketch`` (k smallest shingle hashes, unsigned big-endian
    bytes) and ``n_distinct`` (estimated distinct shingles) of every row.

    A null or empty text has an empty sketch. Equal texts have equal sketches.
    """
    def run(batches):
        for batch in batches:
            made = sketches(batch.column(1), k, shingle)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.astype(">u8").tobytes() for s in made], pa.binary()),
                 pa.array([distinct_count(s, k) for s in made], pa.float64())],
                names=["doc_id", "sketch", "n_distinct"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_arrow(documents.select("doc_id", "text"), run,
                     f"doc_id {kind}, sketch binary, n_distinct double")


def merge_sketches(sketched: DataFrame, by: str, k: int = SKETCH_SIZE) -> DataFrame:
    """The sketch of the union of each group: columns ``by`` and ``sketch``.

    Each task first merges what it reads, so the shuffle carries at most a few
    sketches per group and task, however many rows a group has.
    """
    kind = to_arrow_type(sketched.schema[by].dataType)

    def table(merged: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(merged), kind),
             pa.array([s.astype(">u8").tobytes() for s in merged.values()], pa.binary())], names=[by, "sketch"])

    def unite(batches):
        merged: dict = {}
        for batch in batches:
            for key, raw in zip(batch.column(by).to_pylist(), batch.column("sketch")):
                own = _read(raw)
                merged[key] = merge(merged[key], own, k) if key in merged else own
            if len(merged) > 20_000:
                yield table(merged)
                merged = {}
        yield table(merged)

    def unite_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(unite(group.to_batches())))

    schema = f"`{by}` {sketched.schema[by].dataType.simpleString()}, sketch binary"
    return map_arrow(sketched.select(by, "sketch"), unite, schema).groupBy(by).applyInArrow(unite_group, schema)


def _ranges(documents: DataFrame, pieces: int) -> list[int]:
    """At most pieces - 1 ids that cut the ids into ranges of near equal count."""
    ids = documents.where("doc_id is not null")
    cuts = ids.approxQuantile("doc_id", [i / pieces for i in range(1, pieces)], 0.2 / pieces)
    return sorted({int(c) for c in cuts})


def with_next_text(documents: DataFrame, pieces: int) -> DataFrame:
    """Deal rows out so that each task has runs of neighbours by descending id.

    Returns ``piece``, ``doc_id``, ``text`` and ``guard``, sorted by descending
    doc_id within ``piece``. The row that follows a piece is repeated at its end
    with ``guard`` set (after the last piece, the first row follows), so every
    row finds its successor beside it and the texts are shuffled once.
    """
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = _ranges(docs, pieces)
    # Null ids come last. Piece 0 has the largest ids.
    piece = F.lit(len(cuts))
    if cuts:
        edges = F.array(*[F.lit(c) for c in cuts])
        piece = F.size(F.filter(edges, lambda e: e > F.col("doc_id")))
    piece = F.when(F.col("doc_id").isNull(), len(cuts) + 1).otherwise(piece).cast("int")
    docs = docs.withColumn("piece", piece)
    # A piece's first row: the largest id and, among its rows, the least text digest.
    order = F.struct(-F.col("doc_id"), F.xxhash64("text"))
    heads = sorted((r[0], tuple(r[1])) for r in docs.groupBy("piece").agg(F.min(order)).collect())
    before = [heads[i - 1][0] for i in range(len(heads))]
    guards = None
    if heads:
        first = docs.sparkSession.createDataFrame(
            [(h[0], h[1][1], p) for h, p in zip(heads, before)], "_piece int, _digest long, _before int")
        ids = [-h[1][0] for h in heads if h[1][0] is not None]
        named = docs.where(F.col("doc_id").isNull() | F.col("doc_id").isin(ids))
        guards = (named.join(F.broadcast(first), (F.col("piece") == F.col("_piece")) & (F.xxhash64("text") == F.col("_digest")))
                  .dropDuplicates(["piece"])
                  .select(F.col("_before").alias("piece"), "doc_id", "text", F.lit(True).alias("guard")))
    rows = docs.select("piece", "doc_id", "text", F.lit(False).alias("guard"))
    rows = rows if guards is None else rows.unionByName(guards)
    return (rows.repartitionById(max(1, len(cuts) + 2), "piece")
            .sortWithinPartitions("piece", "guard", F.desc_nulls_last("doc_id"), F.xxhash64("text")))


def _with_edits(batches):
    """Fingerprint each text and its edit; the row after it is needed for both."""
    held = None  # (doc_id, text, sketch) of the last row so far
    for batch in batches:
        ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
        guard, own = batch.column("guard").to_pylist(), sketches(batch.column("text"))
        pairs = []
        for row in zip(ids, texts, own, guard):
            if held:
                pairs.append((held, row))
            held = None if row[3] else row
        edited = []
        for (_, text, _, _), (_, after, _, _) in pairs:
            half = len(text) // 2
            edited.append(text[:len(text) - half] + after[:half])
        changed = sketches(pa.array(edited, pa.string()))
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array([a[0] for a, _ in pairs], pa.int64()),
            "n_chars": pa.array([len(a[1]) for a, _ in pairs], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
            "fingerprint": pa.array([to_text(a[2]) for a, _ in pairs], pa.string()),
            "edited_fingerprint": pa.array([to_text(s) for s in changed], pa.string()),
            "near_edited": pa.array([resemblance(a[2], s) for (a, _), s in zip(pairs, changed)], pa.float64()),
            "near_next": pa.array([resemblance(a[2], b[2]) for a, b in pairs], pa.float64())})


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fingerprints of all documents react to a half replaced text.

    Every document is fingerprinted as it is and with its second half replaced by
    the beginning of the next document (by descending id; the first follows the
    last), and compared with that edit and with the next document.
    """
    docs = read_table(spark, data_dir, "documents")
    pieces = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return map_arrow(with_next_text(docs, pieces), _with_edits,
                     "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                     "edited_fingerprint string, near_edited double, near_next double")
