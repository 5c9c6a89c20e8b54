"""How text filters interact: what each removes at every place in every order.

A filter that runs late seems to remove little, because earlier ones have taken
what it would. This audit counts, for all orders of five filters, what every step
keeps and removes. A document's failures are a mask of five bits. Each mask stands
for one wide integer that holds its outcomes in all 600 places (120 orders of 5
steps) in fields of 64 bits; integers are added up per part of the corpus, and the
sum is cut into its fields again. A field never exceeds the number of documents, so
none overflows into the next.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.frames import durable, read_table
from sitelens.session import ship_package

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
_SPACE = r"[ \t-\r]+"
_SCHEMA = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS) + ", shapley long"


@lru_cache(maxsize=None)
def wide_counter(mask: int, good: bool, toxic: bool) -> int:
    """One document's outcomes in every order and step, packed into an integer."""
    fields = np.zeros((len(ORDERS), len(FILTERS), len(COUNTS)), "<u8")
    for order, steps in zip(ORDERS, fields):
        there = True
        for letter, counts in zip(order, steps):
            bit = 1 << FILTERS.index(letter)
            fails, removed = bool(mask & bit), there and bool(mask & bit)
            counts[:] = (there and not fails, removed, fails and not there, mask == bit, removed and good, removed and toxic)
            there = there and not fails
    return int.from_bytes(fields.tobytes(), "little")


def unpack(total: int) -> np.ndarray:
    """The fields of summed counters, by order, step and kind of count."""
    shape = (len(ORDERS), len(FILTERS), len(COUNTS))
    return np.frombuffer(total.to_bytes(8 * int(np.prod(shape)), "little"), "<u8").reshape(shape).astype(np.int64)


def _outcomes(rows: pa.Table) -> pa.Table:
    cells = zip(*(rows.column(c).to_pylist() for c in ("mask", "good", "toxic", "n")))
    counts = unpack(sum(n * wide_counter(mask, good, toxic) for mask, good, toxic, n in cells))
    letters = np.array([list(order) for order in ORDERS])
    removed = counts[:, :, COUNTS.index("removed")]
    shapley = np.zeros(removed.shape, np.int64)
    for letter in FILTERS:
        shapley[letters == letter] = removed[letters == letter].sum()
    places = removed.size
    flat = [pa.array(counts[:, :, k].ravel()) for k in range(len(COUNTS))]
    return pa.table([pa.array([rows.column("part")[0].as_py()] * places, pa.string()),
                     pa.array(np.repeat(ORDERS, len(FILTERS)), pa.string()),
                     pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS))),
                     *flat, pa.array(shapley.ravel())],
                    names=[c.split()[0] for c in _SCHEMA.split(", ")])


def filter_outcomes(cells: DataFrame) -> DataFrame:
    """Outcomes of every filter order in each part of a corpus.

    ``cells`` has ``part``, ``mask`` (bit i: fails filter i of ABCDE), ``good``,
    ``toxic`` and ``n``, the number of such documents. There is one row per part,
    order and step: documents ``kept`` after the step and ``removed`` by it; those
    that fail its filter but are gone already (``redundant``), or that fail no other
    filter (``unique_fails``); the removed ones that are good or toxic; and
    ``shapley``, what its filter removes over all orders together.
    """
    ship_package(cells.sparkSession)
    cells = cells.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))
    return cells.groupBy("part").applyInArrow(_outcomes, _SCHEMA)


def failure_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Count documents by part, failed filters and labels.

    The filters fail a text that has under 100 words (A), fewer than 80 distinct words
    in 100 (B), over 10 % capital letters A-Z (C), any of ``#$%&*|`` (D), or that
    repeats the text of a document with a smaller id (E). Null texts are empty, and
    the part is the language, null being empty. Repeated rows share an id, so none of
    them repeats another; rows without id come after all others. Documents with
    several labels have each mark that any of them gives; those without have none.

    Texts are read once and never shuffled. Of equal texts only the row with the
    smallest id passes E, so the rest are counted, not joined: a text that fills most
    of the table costs one row a task.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    told = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"), words.alias("words"),
        text.alias("text")).select(
        "doc_id", "part", "digest",
        (F.when(F.size("words") < 100, 1).otherwise(0)
         + F.when(100 * F.size(F.array_distinct("words")) < 80 * F.size("words"), 2).otherwise(0)
         + F.when(100 * F.regexp_count("text", F.lit("[A-Z]")) > 10 * F.length("text"), 4).otherwise(0)
         + F.when(F.col("text").rlike("[#$%&*|]"), 8).otherwise(0)).alias("mask"))
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    told = durable(told.join(marks, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "part", "digest", "mask", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic"))))
    kinds = ["part", "mask", "good", "toxic"]
    same_id = told.groupBy("digest", "doc_id", *kinds).agg(F.count("*").alias("n"))
    cells = same_id.groupBy("digest", "doc_id").agg(F.collect_list(F.struct(*kinds, "n")).alias("cells"))
    first = cells.groupBy("digest").agg(F.min_by("cells", F.struct(F.col("doc_id").isNull(), "doc_id")).alias("cells"))
    first = first.select(F.inline("cells"))
    repeats = F.col("mask").bitwiseOR(16).alias("mask")
    return (told.groupBy(*kinds).agg(F.count("*").alias("n")).select("part", repeats, "good", "toxic", "n")
            .unionByName(first)
            .unionByName(first.select("part", repeats, "good", "toxic", (-F.col("n")).alias("n"))))


def document_filter_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions of the five filters over all documents, by language."""
    return filter_outcomes(failure_cells(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
