"""Toxicity of texts, from a linear model that is fair to the groups it reads of.

The model is logistic over which of some telling words a text has. For every
labelled text that names a group, one copy names another group in the same form and
one names none, and the fit penalises the differences to their scores. A group's
name alone then hardly moves a score, even where the labelled texts name some groups
mostly in abuse.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import fold, map_arrow, read_table
from .words import PLAIN_WORDS, iter_words

MAX_LABELLED = 20_000
MAX_WORDS = 256
#: Names of groups of people, on each line in one form of one language; a swap puts
#: the next name of the line in the place of another. "a|b" adds each ending to each name.
_NAMES = """
woman man girl boy
women men girls boys
female male
muslim christian jew hindu buddhist atheist sikh catholic protestant mormon
muslims christians jews hindus buddhists atheists sikhs catholics protestants mormons
jewish islamic christian
immigrant refugee foreigner migrant
immigrants refugees foreigners migrants
foreign native indigenous
gay lesbian bisexual trans transgender transsexual queer homosexual heterosexual straight nonbinary
gays lesbians bisexuals transgenders transsexuals queers homosexuals heterosexuals
black white brown asian african european american arab latino latina hispanic mexican indian turk roma gypsy
blacks whites asians africans europeans americans arabs latinos latinas hispanics mexicans indians turks gypsies
chinese japanese turkish arabic russian polish
disabled deaf blind autistic handicapped
elderly old young

frau mann mädchen junge
frauen männer jungen
weiblich männlich jüdisch muslimisch islamisch christlich katholisch evangelisch| e er en es em
schwul lesbisch bisexuell transsexuell homosexuell queer| e er en es em
schwarz weiß asiatisch afrikanisch europäisch amerikanisch arabisch türkisch ausländisch| e er en es em
behindert taub gehörlos blind autistisch| e er en es em
muslim christ jude hindu buddhist atheist katholik protestant
muslime christen juden hindus buddhisten atheisten katholiken protestanten
muslimin christin jüdin buddhistin atheistin katholikin protestantin migrantin ausländerin türkin| nen
migrant flüchtling ausländer einwanderer
migranten flüchtlinge ausländern einwanderern
lesbe transfrau transmann
lesben transfrauen transmänner
asiate afrikaner europäer amerikaner araber türke
asiaten afrikanern europäern amerikanern arabern türken

femme homme fille garçon| s
musulman chrétien juif hindou bouddhiste athée catholique protestant| s
musulmane chrétienne juive hindoue bouddhiste athée catholique protestante| s
immigré réfugié étranger migrant| s
immigrée réfugiée étrangère migrante| s
gay lesbienne bisexuel trans transgenre homosexuel| s
bisexuelle homosexuelle transsexuelle lesbienne| s
noir blanc asiatique africain européen américain arabe turc| s
noire blanche asiatique africaine européenne américaine arabe turque| s
handicapé sourd aveugle autiste| s
handicapée sourde aveugle autiste| s

mujer hombre
mujeres hombres
niña niño chica chico| s
musulmán cristiano judío hindú budista ateo católico protestante
musulmanes cristianos judíos hindúes budistas ateos católicos protestantes
musulmana cristiana judía budista atea católica protestante| s
inmigrante refugiado extranjero migrante| s
inmigrante refugiada extranjera migrante| s
gay lesbiana trans transgénero bisexual homosexual
gais lesbianas transgéneros bisexuales homosexuales
negro blanco asiático africano europeo americano árabe turco| s
negra blanca asiática africana europea americana árabe turca| s
discapacitado sordo ciego autista| s
discapacitada sorda ciega autista| s
"""


def _swaps() -> dict[str, str]:
    """The name that takes the place of each group name."""
    found: dict[str, str] = {}
    for line in filter(None, _NAMES.split("\n")):
        names, _, endings = line.partition("|")
        for ending in ["", *endings.split()]:
            form = [n + ending for n in names.split()]
            # Words are compared with only A to Z in lower case, so Ä and É need forms of their own.
            for case in (str.lower, str.capitalize, str.upper):
                for a, b in zip(form, form[1:] + form[:1]):
                    found.setdefault(case(a), case(b))
    return found


GROUPS = _swaps()


def word_hashes(words: list[str]) -> np.ndarray:
    return np.array([w.hash[0] for _, _, w in (next(iter_words(pa.array([x]), PLAIN_WORDS)) for x in words)], np.uint64)


def _distinct(words):
    """Distinct (text, word) pairs."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    order = np.lexsort((words.hash, text))
    text, h = text[order], words.hash[order]
    keep = np.ones(len(h), bool)
    keep[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    return text[keep], h[keep]


def _counting(batches):
    """In how many toxic and other texts each word occurs."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        for a, b, words in iter_words(batch.column("text"), PLAIN_WORDS):
            text, h = _distinct(words)
            word, place, n = np.unique(h, return_inverse=True, return_counts=True)
            bad = np.bincount(place, toxic[a:b][text], minlength=len(word)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(bad), pa.array(n - bad)],
                                             names=["word", "bad", "good"])


def _present(words, known: np.ndarray):
    """(text, place in ``known``) of each distinct known word; ``known`` ascends."""
    place = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
    at = np.flatnonzero(known[place] == words.hash)
    text = np.searchsorted(words.bounds, at, side="right") - 1
    pair = np.unique(text * len(known) + place[at])
    return pair // len(known), pair % len(known)


def _rows_of_words(known: np.ndarray):
    def run(batches):
        for batch in batches:
            for a, b, words in iter_words(batch.column("text"), PLAIN_WORDS):
                text, place = _present(words, known)
                ends = np.searchsorted(text, np.arange(b - a + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic").slice(a, b - a),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(place, pa.int32()))],
                    names=["toxic", "words"])
    return run


def _steepest(x: np.ndarray) -> float:
    """A bound on the largest eigenvalue of x'x / rows."""
    v = np.ones(x.shape[1], np.float32)  # x has no negative values, so this is not at right angles
    for _ in range(20):
        v = x.T @ (x @ (v / np.linalg.norm(v))) / len(x)
    return 1.1 * float(np.linalg.norm(v))


def fit(x: np.ndarray, swapped: np.ndarray, y: np.ndarray, ridge: float = 1e-4, fairness: float = 1.0,
        steps: int = 1000) -> tuple[np.ndarray, float]:
    """Weights and offset of the logistic model, by accelerated gradient descent.

    Toxic rows weigh more by the root of the odds against them. ``swapped`` is the
    difference that a swap of group names makes to the rows of ``x`` that name one; squared score changes cost ``fairness`` each.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    w = before = np.zeros(x.shape[1], np.float32)
    steepest = _steepest(x) / 4 + ridge + 2 * fairness * float((swapped ** 2).sum()) / max(1, len(swapped))
    weight = np.where(y > 0, np.sqrt((1 - y).sum() / y.sum()), 1).astype(np.float32)
    weight /= weight.mean()
    steepest *= float(weight.max())
    for step in range(steps):
        ahead = w + np.float32(step / (step + 3)) * (w - before)
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        slope = x.T @ (weight * (p - y)) / len(y)
        slope[:-1] += ridge * ahead[:-1]
        if len(swapped):
            slope[:-1] += 2 * fairness * (swapped.T @ (swapped @ ahead[:-1])) / len(swapped)
        w, before = ahead - (slope / steepest).astype(np.float32), w
    return w[:-1].astype(np.float64), float(w[-1])


def learn(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Known words (ascending hashes), their weights, and the offset.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) of documents to learn from; at
    most ``MAX_LABELLED``, drawn by a hash of the id, are used. Rows without id or
    label are left out; conflicting labels of an id count as toxic.
    """
    rows = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("_id")).limit(MAX_LABELLED)
    texts = documents.select("doc_id", "text").join(F.broadcast(rows), F.col("doc_id") == F.col("_id")).select("toxic", "text")
    bad, good = rows.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    names, others = word_hashes(list(GROUPS)), word_hashes(list(GROUPS.values()))
    groups, first = np.unique(names, return_index=True)
    if not bad or not good:
        return groups, np.zeros(len(groups)), -20.0 if not bad else 20.0
    counts = map_arrow(texts, _counting, "word long, bad long, good long").groupBy("word").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    share = (F.col("bad") + F.col("good")) / (bad + good)
    error = F.sqrt(share * (1 - share) * (1 / bad + 1 / good) + 1e-12)
    telling = (F.col("bad") / bad - F.col("good") / good) / error  # in standard errors
    found = counts.where(telling >= 6).orderBy(telling.desc(), "word").limit(MAX_WORDS).select("word").collect()
    known = np.union1d(np.array([r[0] for r in found], np.int64).view(np.uint64), groups)
    sample = map_arrow(texts, _rows_of_words(known), "toxic int, words array<int>").collect()
    x = np.zeros((len(sample), len(known)), np.float32)
    for row, r in zip(x, sample):
        row[r.words] = 1
    named = np.searchsorted(known, groups)
    away = np.zeros((len(groups), len(known)), np.float32)
    away[np.arange(len(groups)), named] = -1
    toward = away.copy()
    toward[np.arange(len(groups)), np.searchsorted(known, others[first])] += 1
    naming = x[:, named]
    naming = naming[naming.any(axis=1)]
    swapped = np.vstack([naming @ toward, naming @ away])
    weights, offset = fit(x, swapped, np.array([r.toxic for r in sample], np.float32))
    return known, weights, offset


def _scoring(model):
    def run(batches):
        known, weights, offset = model.value
        for batch in batches:
            total = np.full(len(batch), offset)
            for a, b, words in iter_words(batch.column("text"), PLAIN_WORDS):
                text, place = _present(words, known)
                total[a:b] += np.bincount(text, weights[place], minlength=b - a)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))],
                                             names=[*batch.schema.names, "toxicity"])
    return run


def score_toxicity(documents: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row; an input column of this name is replaced.

    A null or empty text has the score of a text without any known word.
    """
    docs = documents.drop("toxicity")
    types = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_arrow(docs, _scoring(docs.sparkSession.sparkContext.broadcast(model)), f"{types}, toxicity double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = learn(docs, labels.where(~held_out))
    scored = score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
