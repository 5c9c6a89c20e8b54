"""Language of texts by cross-parsing.

For each language a suffix automaton holds every substring of some labelled
text. A text is parsed with it from left to right into the longest phrases that
occur there; text of the same language needs the fewest phrases. A phrase costs
the bits that name a place in the labelled text, so languages with more and less
of it compare. Letters are in lower case, with anything else between words as one
space.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import fold, held, map_arrow, read_table
from .words import spans, text_bytes

LEARN_CHARS = 40_000
LEARN_TOTAL_CHARS = 1_500_000
#: So many letters, the most frequent ones, have their transitions in a full table.
_FREQUENT = 60
_BLOCK = 512
_OTHER, _SPACE, _END = 1, 2, 0
#: No letter has a code point from here on.
_CODE_POINTS = 0x34000
#: Labelled text counts as having so many more characters that tell nothing.
_UNTOLD = 100


def _plain(text: str) -> str:
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


class SuffixAutomaton:
    """Automaton of all substrings of some symbols; state 0 is the start.

    ``table`` has the transitions by symbols below its width and ``keys`` (ascending,
    state times ``symbols`` plus symbol) with ``targets`` those by others; 0 means
    none. ``start`` has the state after each symbol as the first of a phrase: a symbol
    that never occurs leads to a state with nothing after it, so it is a phrase by
    itself. Symbol 0 leads to a state that is never left.
    """

    def __init__(self, text: list[int], width: int, symbols: int):
        step = _transitions(text)
        states = np.repeat(np.arange(len(step)), [len(s) for s in step])
        by = np.array([c for s in step for c in s], np.int64)
        to = np.array([t for s in step for t in s.values()], np.int32)
        self.start = np.full(symbols, len(step), np.int32)
        self.start[by[states == 0]] = to[states == 0]
        self.start[_END] = len(step) + 1
        self.table = np.zeros((len(step) + 2, width), np.int32)
        often = by < width
        self.table[states[often], by[often]] = to[often]
        self.table[0] = self.start[:width]
        self.table[:, _END] = len(step) + 1
        self.symbols = symbols
        keys = states[~often] * symbols + by[~often]
        order = np.argsort(keys)
        self.keys, self.targets = keys[order], to[~often][order]

    def seldom(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """States after symbols that are not in the table."""
        if not len(self.keys):
            return np.where(state == 0, self.start[symbol], 0)
        key = state.astype(np.int64) * self.symbols + symbol
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = np.where(self.keys[place] == key, self.targets[place], 0)
        return np.where(state == 0, self.start[symbol], found)


def _transitions(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of each state of the suffix automaton."""
    step: list[dict[int, int]] = [{}]
    length, link = [0], [-1]
    last = 0
    for c in symbols:
        made = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = made
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[p] + 1 < length[q]:
                clone = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[made] = clone
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = clone
                    p = link[p]
            else:
                link[made] = q
        last = made
    return step


class CrossParser:
    """Phrase counts of many texts under each language's labelled text."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        plain = [_plain(samples[k]) for k in self.languages]
        sizes = [max(2, len(p)) for p in plain]
        self.learned = max(sizes, default=2)
        self.bits = np.log2(np.array(sizes, float) + _UNTOLD)
        letters = Counter("".join(plain).replace(" ", ""))
        code = {c: i + 3 for i, (c, _) in enumerate(letters.most_common())} | {" ": _SPACE}
        lower = [chr(i).lower()[:1] for i in range(_CODE_POINTS)]
        self.symbol = np.array([code.get(c, _OTHER) if c.isalpha() else _SPACE for c in lower], np.int32)
        self.width = min(len(letters), _FREQUENT) + 3
        self.automata = [SuffixAutomaton([code[c] for c in p], self.width, len(letters) + 3) for p in plain]

    def parse(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases (texts by languages) and letters of each text."""
        phrases, _, letters = self._parse(texts)
        return phrases, letters

    def _parse(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases, those of a single symbol among them, and letters."""
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.symbol[np.minimum(codes, len(self.symbol) - 1)]
        text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        keep = symbols != _SPACE
        letters = np.bincount(text[keep], minlength=len(texts))
        keep[1:] |= keep[:-1] & (text[1:] == text[:-1])  # one space after a word
        symbols, text = symbols[keep], text[keep]
        sizes = np.bincount(text, minlength=len(texts))
        blocks = -(-sizes // _BLOCK)
        first = np.concatenate([[0], np.cumsum(blocks)])
        at = np.arange(len(symbols)) - (np.cumsum(sizes) - sizes)[text]
        grid = np.zeros((_BLOCK, first[-1]), np.int32)
        grid[at % _BLOCK, first[text] + at // _BLOCK] = symbols
        owner = np.repeat(np.arange(len(texts)), blocks)
        used = np.minimum(_BLOCK, sizes[owner] - (np.arange(first[-1]) - first[owner]) * _BLOCK)
        seldom = [np.flatnonzero(row >= self.width) for row in grid]
        common = np.where(grid < self.width, grid, _OTHER)
        phrases, single = (np.zeros((len(texts), len(self.automata))) for _ in range(2))
        for k, automaton in enumerate(self.automata):
            flat, start = automaton.table.ravel(), automaton.start
            state, count = np.zeros(grid.shape[1], np.int32), np.ones(grid.shape[1], np.int32)
            begun, short = np.zeros_like(count), np.zeros_like(count)
            for i, row in enumerate(grid):
                after = flat[state * self.width + common[i]]
                if len(at := seldom[i]):
                    after[at] = automaton.seldom(state[at], row[at])
                state = after
                ended = np.flatnonzero(state == 0)
                count[ended] += 1
                short[ended] += begun[ended] == i - 1
                begun[ended] = i
                state[ended] = start[row[ended]]
            short += begun == used - 1
            phrases[:, k] = np.bincount(owner, count, minlength=len(texts))
            single[:, k] = np.bincount(owner, short, minlength=len(texts))
        return phrases, single, letters

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and confidence of each text."""
        phrases, single, letters = self._parse(texts)
        # A single symbol tells of no language and costs the same in all of them.
        bits = (phrases - single) * self.bits + single * self.bits.max()
        best = bits.argmin(axis=1)
        bits -= bits.min(axis=1, keepdims=True)
        sure = 1 / np.exp2(-np.minimum(bits, 1000)).sum(axis=1)
        return ([self.languages[b] if n else "und" for b, n in zip(best, letters)],
                np.where(letters > 0, sure, 0.0))


def _unknown(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(["und"] * len(batch), pa.string()), pa.array(np.zeros(len(batch)))],
            names=[*batch.schema.names, "lang_pred", "score"])


def telling(spark: SparkSession, samples: dict[str, str]):
    """A function that adds ``lang_pred`` and ``score`` to Arrow batches with a ``text``."""
    return _predicting(spark.sparkContext.broadcast(samples)) if samples else _unknown


def _predicting(samples):
    def run(batches):
        known = samples.value
        parser = held(("languages", tuple(sorted(known.items()))), lambda: CrossParser(known))
        for batch in batches:
            texts = batch.column("text").fill_null("")
            names, sure = [], []
            for a, b in spans(text_bytes(texts)[1]):
                found = parser.predict(texts[a:b].to_pylist())
                names += found[0]
                sure.append(found[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(np.concatenate(sure) if sure else [], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"])
    return run


def language_samples(labelled: DataFrame, documents_each: int = 400, longest: int = 20_000) -> dict[str, str]:
    """Labelled text of each language: ``text`` and ``lang`` of a bounded sample.

    About ``documents_each`` different texts are drawn per language by a hash, fewer if
    there are over ten languages; of a longer text, ``longest`` characters are used. Rows
    without text or language are left out. A language gets at most ``LEARN_CHARS``
    characters, and all together at most ``LEARN_TOTAL_CHARS``.
    """
    rows = labelled.where("text is not null and text != '' and lang is not null").select("lang", "text")
    place = F.xxhash64("text")
    counts = {r[0]: r[1] for r in rows.groupBy("lang").agg(F.approx_count_distinct(place)).collect()}
    if not counts:
        return {}
    wanted = min(documents_each, 10 * documents_each / len(counts))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, wanted / max(1, n)))])
    drawn = rows.where(F.pmod(place, F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    drawn = drawn.select("lang", F.substring("text", 1, longest).alias("text")).distinct()
    each = min(LEARN_CHARS, LEARN_TOTAL_CHARS // len(counts))
    texts: dict[str, list[str]] = {k: [] for k in counts}
    for lang, text in sorted(drawn.collect(), key=lambda r: hash_order(r[1])):
        if sum(map(len, texts[lang])) < 2 * each:
            texts[lang].append(text)
    return {k: _plain(" ".join(v))[:each] for k, v in texts.items() if _plain(" ".join(v))}


def hash_order(text: str) -> int:
    """A stable order that does not follow the alphabet."""
    return zlib.crc32(text.encode("utf-8", "surrogatepass"))


def identify(documents: DataFrame, samples: dict[str, str]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (confidence, 0 to 1) to every row.

    ``samples`` has labelled text by language. A null text or one without letters
    is ``und`` with score 0, as is every text where there are no samples. Input
    columns named like the added ones are replaced.
    """
    docs = documents.drop("lang_pred", "score")
    types = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_arrow(docs, telling(docs.sparkSession, samples), f"{types}, lang_pred string, score double")


def in_known_language(documents: DataFrame, samples: dict[str, str], least: float = 0.5) -> DataFrame:
    """The documents whose language is told with confidence ``least`` or more."""
    rows = documents.select(F.struct("*").alias("_row"), "text")
    kept = identify(rows, samples).where((F.col("lang_pred") != "und") & (F.col("score") >= least))
    return kept.select(*[F.col("_row").getField(c).alias(c) for c in documents.columns])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    samples = language_samples(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), samples).drop("text")
