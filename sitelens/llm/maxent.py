"""A maximum-entropy language model with hashed features.

The probability of a word is that of its class after the words before it, times
the word's share of its class. Classes follow from a word's ending, so words never
seen have one too. The class distribution is a softmax over weights of hashed
features: the last word, the word before it (a skip), both together, and the last
classes. A word's share is its smoothed count in the training texts.

Weights are trained by distributed gradient steps: tasks start from the same
weights, take mini-batch steps over the texts they read, and each feature's
weights are averaged over the tasks in proportion to its occurrences there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import durable, fold, map_arrow, read_table, scratch, sum_vectors, vector_rows, written
from .words import SPACED_WORDS, iter_words, mix

CLASSES = 24
_END_CLASS = CLASSES - 1
_END = np.uint64(0x5BF03635F0A31E9D)
_ROW_BITS = 14
_BATCH = 16384
_RATE = 0.15
_FIXED = 1 << 12
#: At most so many words have at least this fraction of all tokens.
FREQUENT_WORDS = 1 << 20


class Tokens:
    """Word hashes and classes of texts, each text closed by an end token."""

    def __init__(self, words):
        n = len(words.bounds) - 1
        self.bounds = words.bounds + np.arange(n + 1)
        self.text = np.repeat(np.arange(n), np.diff(self.bounds))
        inside = np.ones(len(self.text), bool)
        inside[self.bounds[1:] - 1] = False
        self.word = np.full(len(self.text), _END)
        self.word[inside] = words.hash
        self.kind = np.full(len(self.text), _END_CLASS)
        if len(words.hash):
            folded = SPACED_WORDS[words.data]
            ending = folded[words.end - 1].astype(np.uint64) << np.uint64(8)
            ending |= np.where(words.end - words.start > 1, folded[words.end - 2], 0).astype(np.uint64)
            self.kind[inside] = (mix(ending) % np.uint64(_END_CLASS)).astype(np.int64)

    def features(self) -> list[np.ndarray]:
        """Weight rows of each token's context, one array per template."""
        place = np.arange(len(self.word)) - self.bounds[:-1][self.text]

        def before(values, k, none):
            moved = np.concatenate([np.full(min(k, len(values)), none, values.dtype), values[:-k]])
            return np.where(place >= k, moved, none)
        one, two = (before(self.word, k, _END) for k in (1, 2))
        kinds = sum(before(self.kind, k, _END_CLASS) * CLASSES ** (k - 1) for k in (1, 2, 3))
        found = (one, two + np.uint64(1), one * np.uint64(31) + two, kinds.astype(np.uint64))
        return [(mix(f) >> np.uint64(64 - _ROW_BITS)).astype(np.int64) for f in found]


def _class_odds(weights: np.ndarray, prior: np.ndarray, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Odds of all classes for each token, and their sums."""
    odds = np.take(weights, rows[0], axis=0, mode="clip") + prior
    for r in rows[1:]:
        odds += np.take(weights, r, axis=0, mode="clip")
    np.exp(np.clip(odds, -60, 60, out=odds), out=odds)
    return odds, odds @ np.ones(odds.shape[1], np.float32)


def _counting(batches):
    """Occurrences of each word, merged within the task as far as memory allows."""
    words, kinds, counts, held = [], [], [], 0

    def merged():
        word, first, place = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
        n = np.bincount(place, np.concatenate(counts), minlength=len(word)).astype(np.int64)
        return word, np.concatenate(kinds)[first], n
    for batch in batches:
        for _, _, found in iter_words(batch.column(0), SPACED_WORDS):
            t = Tokens(found)
            word, first, n = np.unique(t.word, return_index=True, return_counts=True)
            words.append(word)
            kinds.append(t.kind[first])
            counts.append(n)
            held += len(word)
            if held > 3_000_000:
                words, kinds, counts = ([x] for x in merged())
                held = len(words[0])
                if held > 1_500_000:
                    yield _count_rows(words[0], kinds[0], counts[0])
                    words, kinds, counts, held = [], [], [], 0
    if words:
        yield _count_rows(*merged())


def _count_rows(word, kind, n) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(kind.astype(np.int32)), pa.array(n)],
                                      names=["word", "kind", "n"])


@dataclass
class Model:
    """What scoring needs: class weights, counts of frequent words, class sizes."""

    weights: np.ndarray
    prior: np.ndarray
    frequent: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int
    class_tokens: np.ndarray
    class_types: np.ndarray


def _training(model):
    def run(batches):
        start = model.value
        weights = start.weights.copy()
        squares = np.full_like(weights, 1e-2)
        total, seen = np.zeros_like(weights), np.zeros(len(weights), np.int64)
        for batch in batches:
            for _, _, found in iter_words(batch.column(0), SPACED_WORDS):
                t = Tokens(found)
                features = t.features()
                for a in range(0, len(t.word), _BATCH):
                    rows = [f[a:a + _BATCH] for f in features]
                    slope, whole = _class_odds(weights, start.prior, rows)
                    slope /= whole[:, None]
                    slope[np.arange(len(slope)), t.kind[a:a + _BATCH]] -= 1
                    row, by_class = np.concatenate(rows), np.tile(slope.T.astype(np.float64), len(rows))
                    for k in range(CLASSES):
                        total[:, k] = np.bincount(row, by_class[k], minlength=len(total))
                    squares += total ** 2
                    weights -= _RATE * total / np.sqrt(squares)
                    seen += np.bincount(row, minlength=len(seen))
        yield vector_rows(np.concatenate([np.round(weights * _FIXED * seen[:, None]).astype(np.int64).ravel(), seen]))
    return run


def train(documents: DataFrame, counts: DataFrame, rounds: int = 1) -> Model:
    """Fit the class weights on the texts of ``documents``, in passes over all of them."""
    spark = documents.sparkSession
    sizes = {r.kind: r for r in counts.groupBy("kind").agg(F.sum("n").alias("tokens"), F.count("*").alias("types")).collect()}
    tokens = np.array([sizes[k].tokens if k in sizes else 0 for k in range(CLASSES)], np.int64)
    types = np.array([sizes[k].types if k in sizes else 0 for k in range(CLASSES)], np.int64)
    often = counts.where(F.col("n") * FREQUENT_WORDS >= int(tokens.sum())).select("word", "n").toArrow()
    word = often.column(0).to_numpy().view(np.uint64)
    order = np.argsort(word)
    model = Model(np.zeros((1 << _ROW_BITS, CLASSES), np.float32),
                  np.log((tokens + 1) / (tokens.sum() + CLASSES)).astype(np.float32), word[order],
                  often.column(1).to_numpy()[order], int(tokens.sum()), int(types.sum()), tokens, types)
    texts = documents.select("text")
    for _ in range(rounds if model.tokens else 0):
        made = sum_vectors(map_arrow(texts, _training(spark.sparkContext.broadcast(model)), "slice long, counts binary"),
                           model.weights.size + len(model.weights))
        seen = np.maximum(made[model.weights.size:], 1)[:, None]
        model.weights = (made[:model.weights.size].reshape(-1, CLASSES) / (_FIXED * seen)).astype(np.float32)
    return model


_ROW = "row long, word long, times long, n_tokens long, n_known long, logs double, classes double"


def _scoring(model):
    """Per text a row with what the model and frequent words give, and a row for
    each other word, whose count is looked up later."""
    def run(batches):
        m = model.value
        room = np.log10(m.class_tokens + m.class_types + 1.0)
        logs = np.log10(m.counts + 1.0)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for a, b, found in iter_words(batch.column("text"), SPACED_WORDS):
                t = Tokens(found)
                features = t.features()
                classes = np.zeros(len(t.word))
                for s in range(0, len(t.word), _BATCH):
                    kind = t.kind[s:s + _BATCH]
                    odds, whole = _class_odds(m.weights, m.prior, [f[s:s + _BATCH] for f in features])
                    classes[s:s + _BATCH] = np.log10(odds[np.arange(len(kind)), kind] / whole) - room[kind]
                place = np.minimum(np.searchsorted(m.frequent, t.word), max(0, len(m.frequent) - 1))
                known = m.frequent[place] == t.word if len(m.frequent) else np.zeros(len(t.word), bool)
                per_text = lambda v, at=slice(None): np.bincount(t.text[at], v, minlength=b - a)
                whole = {"row": row + np.arange(b - a), "word": t.word[t.bounds[:-1]].view(np.int64) ^ np.arange(a, b),
                         "times": np.zeros(b - a, np.int64), "n_tokens": np.diff(t.bounds),
                         "n_known": per_text(known).astype(np.int64),
                         "logs": per_text(logs[place[known]], known) if known.any() else np.zeros(b - a),
                         "classes": per_text(classes)}
                kept = batch.slice(a, b - a)
                yield pa.RecordBatch.from_pydict(
                    {n: kept.column(n) for n in kept.schema.names if n != "text"} | {k: pa.array(v) for k, v in whole.items()})
                rare = np.flatnonzero(~known)
                order = rare[np.lexsort((t.word[rare], t.text[rare]))]
                word, text = t.word[order], t.text[order]
                new = np.ones(len(order), bool)
                new[1:] = (word[1:] != word[:-1]) | (text[1:] != text[:-1])
                at = np.flatnonzero(new)
                rest = {"row": row + text[at], "word": word[at].view(np.int64),
                        "times": np.diff(np.concatenate([at, [len(order)]]))}
                yield pa.RecordBatch.from_pydict(
                    {n: pa.nulls(len(at), kept.schema.field(n).type) for n in kept.schema.names if n != "text"}
                    | {n: pa.array(rest[n], pa.int64()) if n in rest else
                       pa.nulls(len(at), pa.float64() if n in ("logs", "classes") else pa.int64()) for n in whole})
                row += b - a
    return run


def score_texts(documents: DataFrame, learn_from: Column) -> DataFrame:
    """Learn from the rows where ``learn_from`` is true and score all rows.

    ``documents`` needs ``doc_id`` and ``text``. Returned per row: ``doc_id``;
    ``learned``, whether it was learned from; ``n_tokens``, its words (lower case,
    between white space) and the end; ``n_known``, those that occur in training
    texts; ``train_tokens``; ``base_score``, the log10 probability under smoothed
    word counts alone; and ``score``, that under the model. Both leave room for one
    unseen word (in each class). A null text is empty and has its end token alone.

    Counts of words that make up at least a 2^-20 part of all tokens, a million at
    most, go to every task; those of rarer words are joined by word.
    """
    spark = documents.sparkSession
    docs = documents.select("doc_id", F.coalesce(learn_from, F.lit(False)).alias("learned"), "text")
    texts = docs.where("learned").select("text")
    with scratch(spark, "language-model") as folder:
        counts = map_arrow(texts, _counting, "word long, kind int, n long").groupBy("word").agg(
            F.first("kind").alias("kind"), F.sum("n").alias("n"))
        counts = written(counts, f"{folder}/counts")
        model = train(texts, counts)
        kind = documents.schema["doc_id"].dataType.simpleString()
        rows = map_arrow(docs, _scoring(spark.sparkContext.broadcast(model)), f"doc_id {kind}, learned boolean, {_ROW}")
        rare = counts.where(F.col("n") * FREQUENT_WORDS < model.tokens).select(F.col("word").alias("_word"), "n")
        rows = rows.join(rare, F.col("word") == F.col("_word"), "left")
        found = F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)
        scored = rows.groupBy("row").agg(
            F.max("doc_id").alias("doc_id"), F.max("learned").alias("learned"), F.max("n_tokens").alias("n_tokens"),
            (F.max("n_known") + F.sum(found)).alias("n_known"), F.max("classes").alias("classes"),
            (F.max("logs") + F.sum(found * F.log10(F.coalesce("n", F.lit(0)) + 1.0))).alias("logs"))
        room = float(np.log10(model.tokens + model.types + 1))
        return durable(scored.select(
            "doc_id", "learned", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
            (F.col("logs") - F.col("n_tokens") * room).alias("base_score"), (F.col("logs") + F.col("classes")).alias("score")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_texts(docs, fold(F.col("doc_id"), 7) != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
