"""Shards of near equal bytes whose documents have similar metadata.

A k-d tree splits the documents again and again along the metadata dimension in
which a part is widest, at the median by bytes, until the parts have the wanted
size. Documents with equal text share the metadata of the one with the least
id, so that they stay together unless a median falls among them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import durable, numbered, read_table

ROW_BYTES = 16
_VALUE_BITS, _TEXT_BITS, _ROW_BITS, _DIGIT = 20, 22, 18, 10
_KEY_BITS = _VALUE_BITS + _TEXT_BITS + _ROW_BITS


@dataclass
class Part:
    """A part of the documents: ``leaves`` shards, first ``shard``; split once cut."""

    shard: int
    leaves: int
    dimension: int = 0
    cut: int | None = None
    low: Part | None = None
    high: Part | None = None

    def column(self) -> Column:
        """First shard of the part that a row belongs to."""
        if self.cut is None:
            return F.lit(self.shard)
        return F.when(F.col(f"k{self.dimension}") < self.cut, self.low.column()).otherwise(self.high.column())


def _keys(rows: DataFrame, dimensions: list[str]) -> DataFrame:
    """Sortable 60-bit keys k0, k1, ...: metadata value, then text, then row.

    Numbers are placed by their logarithm; texts by a hash, which keeps equal
    values together.
    """
    text = F.pmod(F.col("digest"), F.lit(1 << _TEXT_BITS))
    row = F.pmod(F.xxhash64("doc_id"), F.lit(1 << _ROW_BITS))
    for i, name in enumerate(dimensions):
        if rows.schema[name].dataType.typeName() in ("string", "boolean", "date", "timestamp"):
            value = F.pmod(F.xxhash64(name), F.lit(1 << _VALUE_BITS))
        else:
            value = F.least(F.lit((1 << _VALUE_BITS) - 1), F.floor(F.log2(F.greatest(
                F.col(name).cast("double"), F.lit(0.0)) + 1) / 64 * (1 << _VALUE_BITS)))
        value = F.coalesce(value, F.lit(0)).cast("long")
        rows = rows.withColumn(f"k{i}", F.shiftleft(value, _TEXT_BITS + _ROW_BITS)
                               + F.shiftleft(text.cast("long"), _ROW_BITS) + row)
    return rows


def _split(rows: DataFrame, root: Part, parts: list[Part], n_dimensions: int, tolerance: float) -> list[Part]:
    """Cut all parts of one level at once; returns the parts below them."""
    rows = rows.withColumn("part", root.column())
    spread = [f(F.shiftright(f"k{i}", _TEXT_BITS + _ROW_BITS)) for i in range(n_dimensions) for f in (F.min, F.max)]
    found = {r[0]: r[1:] for r in rows.groupBy("part").agg(F.sum("size"), *spread).collect()}
    whole = [max((v[2 + 2 * i] for v in found.values()), default=0)
             - min((v[1 + 2 * i] for v in found.values()), default=0) for i in range(n_dimensions)]
    wanted, prefix, below = {}, {}, {}
    for p in parts:
        total, *ends = found.get(p.shard, (0, *[0] * 2 * n_dimensions))
        widths = [(ends[2 * i + 1] - ends[2 * i]) / max(1, whole[i]) for i in range(n_dimensions)]
        p.dimension = widths.index(max(widths))
        wanted[p.shard], prefix[p.shard], below[p.shard] = total * (p.leaves // 2) / p.leaves, 0, 0
    open_parts, shift = {p.shard: p for p in parts}, _KEY_BITS
    lookup = lambda values: F.create_map(*[F.lit(x) for kv in values for x in kv])[F.col("part")]
    while open_parts and shift:
        shift -= _DIGIT
        key = F.array(*[F.col(f"k{i}") for i in range(n_dimensions)])[
            lookup([(s, p.dimension) for s, p in open_parts.items()])]
        inside = rows.where(F.col("part").isin(list(open_parts))).withColumn("key", key).where(
            F.shiftright("key", shift + _DIGIT) == lookup([(s, prefix[s]) for s in open_parts]))
        sums: dict[int, list] = {}
        for part, digit, size in inside.groupBy("part", F.shiftright("key", shift)).agg(F.sum("size")).collect():
            sums.setdefault(part, []).append((digit, size))
        for s, p in list(open_parts.items()):
            digit, size = 0, 0
            for digit, size in sorted(sums.get(s, [(0, 0)])):
                if below[s] + size >= wanted[s]:
                    break
                below[s] += size
            prefix[s] = digit
            if size <= tolerance or not shift:  # cut on the nearer side of what is left
                after = below[s] + size - wanted[s] < wanted[s] - below[s]
                p.cut = (digit + after) << shift
                del open_parts[s]
    for p in parts:
        half = p.leaves // 2
        p.low, p.high = Part(p.shard, half), Part(p.shard + half, p.leaves - half)
    return [q for p in parts for q in (p.low, p.high) if q.leaves > 1]


def shard_documents(documents: DataFrame, dimensions: list[str], shards: int | None = None,
                    target_bytes: int | None = None) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    ``dimensions`` names the metadata columns. Give the number of ``shards`` or
    their ``target_bytes``. A row's size is the UTF-8 length of its text plus 16,
    and a null text has none. Shards differ by about one document; ``slot``
    numbers the rows of a shard from 0. Null metadata is a value of its own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("digest"),
                            *[F.col(d).alias(f"m{i}") for i, d in enumerate(dimensions)])
    names = [f"m{i}" for i in range(len(dimensions))]
    rows = durable(rows)
    shared = (rows.groupBy("digest").agg(F.count("*").alias("n"), F.min_by(F.struct(*names), "doc_id").alias("own"))
              .where("n > 1").select(F.col("digest").alias("_digest"), "own"))
    rows = rows.join(shared, F.col("digest") == F.col("_digest"), "left")
    rows = rows.withColumns({m: F.when(F.col("own").isNotNull(), F.col(f"own.{m}")).otherwise(F.col(m)) for m in names})
    rows = durable(_keys(rows, names).drop("own", "_digest", *names))
    if not shards:
        total = rows.agg(F.sum("size")).first()[0] or 0
        shards = max(1, round(total / target_bytes))
    root = Part(0, shards)
    parts, total = [root] if shards > 1 else [], rows.agg(F.sum("size")).first()[0] or 0
    while parts:
        parts = _split(rows, root, parts, len(names), total / shards / 1000)
    placed = rows.withColumn("shard", root.column().cast("int"))
    placed = numbered(placed, "shard", [F.col("doc_id"), F.col("digest")], "slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(documents: DataFrame, placed: DataFrame, path: str) -> None:
    """Write the documents as Parquet, one folder for each shard (unique doc_ids)."""
    documents.join(placed.select("doc_id", "shard"), "doc_id").repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Place all documents into shards of near equal bytes, by source, language and size."""
    docs = read_table(spark, data_dir, "documents").withColumn("bytes", F.octet_length("text"))
    placed = shard_documents(docs, ["source", "lang", "bytes"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
