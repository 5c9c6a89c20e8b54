"""Choose documents that resemble a target, by importance resampling.

Two generative models give each hashed n-gram a probability: one fitted on
target text, one on the text it is compared with. The ratio of a document's
probabilities is its importance weight; adding Gumbel noise to the log weights and
taking the k largest draws k documents without replacement in proportion to their
weights. Both models hold each language in equal parts, so a language with little
target text is not taken for text unlike the target.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import durable, map_arrow, read_table, sum_vectors, vector_rows
from .language import language_samples, telling
from .words import PLAIN_WORDS, Words, iter_words, mix

BITS = 14
#: A log weight counts as that of a document with so many n-grams.
SCALE = 100.0
#: Every document counts as having so many more n-grams that tell nothing.
NEUTRAL = 20
#: Documents whose log weight is at least this are taken to resemble the target.
LEAST_WEIGHT = -10.0
MAX_DOCUMENTS = 50_000

#: Runs of ASCII characters other than letters, digits and white space.
_MARKS = np.arange(256, dtype=np.uint8)
_MARKS[[i for i in range(256) if i >= 127 or i <= 32 or chr(i).isalnum()]] = 0


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the text of each."""
    h = words.hash
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    pair = np.flatnonzero(text[1:] == text[:-1])
    # A word after itself is one feature, whatever the word.
    pairs = np.where(h[pair] == h[pair + 1], np.uint64(7), h[pair] * np.uint64(31) + h[pair + 1])
    bucket = np.concatenate([h, mix(pairs)]) >> np.uint64(64 - BITS)
    return bucket.astype(np.int64), np.concatenate([text, text[pair]])


def _counting(languages: list[str], tell):
    """Bucket counts of each language's other text, then of its target text.

    ``tell`` adds the language in the same Python process, which saves a second one
    for every task.
    """
    def run(batches):
        total = np.zeros((2 * len(languages)) << BITS, np.int64)
        for batch in tell(batches):
            kind = 2 * pc.index_in(batch.column("lang_pred"), pa.array(languages)).to_numpy(zero_copy_only=False)
            kind = kind.astype(np.int64) + batch.column("target").to_numpy(zero_copy_only=False)
            for table in (PLAIN_WORDS, _MARKS):
                for a, b, words in iter_words(batch.column("text"), table):
                    bucket, text = _features(words)
                    total += np.bincount((kind[a:b][text] << BITS) + bucket, minlength=len(total))
        yield vector_rows(total)
    return run


def _weighing(ratio):
    def run(batches):
        for batch in batches:
            weight, size = np.zeros(len(batch)), np.zeros(len(batch), np.int64)
            for table in (PLAIN_WORDS, _MARKS):
                for a, b, words in iter_words(batch.column("text"), table):
                    bucket, text = _features(words)
                    weight[a:b] += np.bincount(text, ratio.value[bucket], minlength=b - a)
                    size[a:b] += np.bincount(text, minlength=b - a)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(size), pa.array(SCALE * weight / (size + NEUTRAL))],
                names=[*batch.schema.names, "n_ngrams", "log_weight"])
    return run


def fit_ratio(documents: DataFrame, target_ids: DataFrame, other_ids: DataFrame | None = None) -> np.ndarray:
    """Log ratio of each n-gram bucket's probability in target and in compared text.

    ``target_ids`` has the ``doc_id`` of target documents and ``other_ids`` of those
    known not to be; both together are the compared text, so text that nobody judged
    counts neither way. Without ``other_ids`` all documents are compared. Of each, at
    most ``MAX_DOCUMENTS``, drawn by a hash of the id, are used.

    A bucket's target count is held against the count expected if each language had
    its share of target text in every bucket. Languages are told from the text, if
    ``documents`` has a ``lang`` to learn them from; text in none has the overall
    share. Without target text every ratio is 0.
    """
    def drawn(ids, target):
        ids = ids.where("doc_id is not null").select(F.col("doc_id").alias("_id")).distinct()
        return ids.orderBy(F.xxhash64("_id")).limit(MAX_DOCUMENTS).withColumn("_in", F.lit(target))
    ids, how = drawn(target_ids, True), "left"
    if other_ids is not None and not other_ids.isEmpty():
        ids, how = ids.union(drawn(other_ids, False)).groupBy("_id").agg(F.max("_in").alias("_in")), "inner"
    rows = documents.select("doc_id", "text").join(F.broadcast(ids), F.col("doc_id") == F.col("_id"), how).select(
        "text", F.coalesce("_in", F.lit(False)).alias("target"))
    samples = language_samples(documents) if "lang" in documents.columns else {}
    languages = ["und", *sorted(samples.keys() - {"und"})]
    tell = telling(rows.sparkSession, samples)
    counts = sum_vectors(map_arrow(rows, _counting(languages, tell), "slice long, counts binary"),
                         (2 * len(languages)) << BITS).reshape(len(languages), 2, -1)
    target, every = counts[:, 1], counts.sum(axis=1)
    share = target.sum(axis=1) / np.maximum(1, every.sum(axis=1))
    share[0] = target.sum() / max(1, every.sum())
    return np.log((target.sum(axis=0) + 1) / (share @ every + 1))


def weigh(documents: DataFrame, ratio: np.ndarray, seed: int = 0) -> DataFrame:
    """Add ``n_ngrams``, ``log_weight`` and ``draw`` (log weight plus Gumbel noise).

    The log weight is the mean over a document's n-grams times ``SCALE``, so that
    length alone decides nothing; a few n-grams tell little, and none give 0. The noise
    depends on id, text and seed only. Input columns of these names are replaced.
    """
    docs = documents.drop("n_ngrams", "log_weight", "draw")
    types = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    weighed = map_arrow(docs, _weighing(docs.sparkSession.sparkContext.broadcast(ratio)),
                        f"{types}, n_ngrams long, log_weight double")
    even = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    return weighed.withColumn("draw", F.col("log_weight") - F.log(-F.log(even)))


def kth_largest(values: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The k-th largest value of a double column, or -inf if there are fewer.

    Counts in equal ranges narrow the search until few values are left, so the
    driver sees counts and no more than ``few`` values are sorted.
    """
    low, high, n = values.agg(F.min(column), F.max(column), F.count(column)).first()
    if k > n:
        return -math.inf
    if k <= 0:
        return math.inf
    inside, parts = values.select(column), 1000
    while n > few and high > low:
        width = (high - low) / parts
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(parts - 1)).alias("place")
        groups = inside.groupBy(place).agg(F.count("*").alias("n"), F.min(column).alias("low"),
                                           F.max(column).alias("high")).orderBy(F.desc("place")).collect()
        for g in groups:
            if k <= g.n:
                break
            k -= g.n
        low, high, n = g.low, g.high, g.n
        inside = inside.where(F.col(column).between(low, high))
    if high == low:
        return low
    return inside.orderBy(F.desc(column)).limit(k).agg(F.min(column)).first()[0]


def _draw(weighed: DataFrame, share: float | None) -> Column:
    """Whether a row is among the k largest draws."""
    n, fit = weighed.agg(F.count("*"), F.count(F.when(F.col("log_weight") >= LEAST_WEIGHT, 1))).first()
    k = fit if share is None else round(share * n)
    return F.col("draw") >= F.lit(kth_largest(weighed, "draw", k))


def resample(documents: DataFrame, target_ids: DataFrame, share: float | None = None, seed: int = 0,
             other_ids: DataFrame | None = None) -> DataFrame:
    """Draw documents that resemble the target documents; columns stay as they are.

    ``other_ids`` has documents known to be unlike the target, as for ``fit_ratio``.

    ``share`` is the share of rows to draw. Without it, as many are drawn as have
    a log weight of ``LEAST_WEIGHT`` or more. Rows that tie with the last
    one drawn are drawn too. Null and empty texts have weight 1 (log 0).
    """
    ratio = fit_ratio(documents, target_ids, other_ids)
    chosen = _draw(durable(weigh(documents.select("doc_id", "text"), ratio, seed).select("log_weight", "draw")), share)
    rows = weigh(documents.select(F.struct("*").alias("_row"), "doc_id", "text"), ratio, seed).where(chosen)
    return rows.select(*[F.col("_row").getField(c).alias(c) for c in documents.columns])


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that people labelled as good."""
    return read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def poor_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that people labelled as bad."""
    return read_table(spark, data_dir, "labels").where("quality = 0").select("doc_id")


def document_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every document against well-rated text, and whether it is drawn."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    ratio = fit_ratio(docs, good_documents(spark, data_dir), poor_documents(spark, data_dir))
    weighed = durable(weigh(docs.drop("lang"), ratio).drop("text"))
    return weighed.withColumn("selected", _draw(weighed, None))
