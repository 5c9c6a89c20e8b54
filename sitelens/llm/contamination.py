"""Find and remove passages of benchmark items in training documents.

The words of the items form a generalised suffix automaton. Each document's
words are streamed through it; the length of the longest match that ends at a
word tells whether the last ``window`` words occur in an item. Word pairs that
no item has cannot lie inside such a match, so a bit table of the items' word
pairs first picks the runs worth streaming.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import map_arrow
from .words import PLAIN_WORDS, Words, iter_words, mix

_BITS = 20


def _pairs(h: np.ndarray) -> np.ndarray:
    """Table positions of neighbouring words."""
    return (mix(h[:-1] * np.uint64(0xA0761D6478BD642F) + h[1:]) >> np.uint64(64 - _BITS)).astype(np.int64)


@dataclass
class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items of each state."""

    window: int
    next: list[dict[int, int]] = field(default_factory=lambda: [{}])
    length: list[int] = field(default_factory=lambda: [0])
    link: list[int] = field(default_factory=lambda: [-1])
    items: dict[int, set[str]] = field(default_factory=dict)
    whole: dict[int, list[tuple[int, str]]] = field(default_factory=dict)
    shortest: int = 0

    def _state(self, length: int, link: int, step: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(step)
        return len(self.length) - 1

    def _split(self, p: int, word: int, q: int) -> int:
        """The state of the strings that end p's longest string plus ``word``."""
        if self.length[q] == self.length[p] + 1:
            return q
        clone = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = clone
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = clone
            p = self.link[p]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        made = self._state(self.length[last] + 1, 0, {})
        p = last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = made
            p = self.link[p]
        if p >= 0:
            self.link[made] = self._split(p, word, self.next[p][word])
        return made

    def build(self, items: list[tuple[str, list[int]]]) -> ItemAutomaton:
        for _, words in items:
            last = 0
            for w in words:
                last = self._extend(last, w)
        self.shortest = min([self.window, *(len(words) for _, words in items)])
        for name, words in items:
            state = 0
            for n, w in enumerate(words, 1):
                state = self.next[state][w]
                if n >= self.window:
                    self.items.setdefault(self._suffix(state, self.window), set()).add(name)
            if len(words) < self.window:
                self.whole.setdefault(self._suffix(state, len(words)), []).append((len(words), name))
        return self

    def _suffix(self, state: int, n: int) -> int:
        """The state that holds the last n words of a state's strings."""
        while self.length[self.link[state]] >= n:
            state = self.link[state]
        return state

    def stream(self, words: list[int], hit: np.ndarray, found: set[str]) -> None:
        """Mark in ``hit`` the words inside windows and collect their items."""
        state = matched = 0
        for at, w in enumerate(words):
            while state and w not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if w not in self.next[state]:
                continue
            state, matched = self.next[state][w], matched + 1
            if matched >= self.window:
                found |= self.items[self._suffix(state, self.window)]
                hit[at + 1 - self.window:at + 1] = True
            up = state if self.whole else 0
            while up > 0:
                for n, name in self.whole.get(up, ()):
                    if n <= matched:
                        found.add(name)
                        hit[at + 1 - n:at + 1] = True
                up = self.link[up]


class ItemMatcher:
    """An automaton with the tables that pick the runs to stream."""

    def __init__(self, names: list[str], texts: pa.Array, window: int):
        items: list[tuple[str, list[int]]] = []
        self.ids: dict[int, int] = {}
        self.known = np.zeros(1 << _BITS, bool)
        self.pairs = np.zeros(1 << _BITS, bool)
        for a, _, words in iter_words(texts, PLAIN_WORDS):
            self.known[(words.hash >> np.uint64(64 - _BITS)).astype(np.int64)] = True
            for k in range(len(words.bounds) - 1):
                h = words.hash[words.bounds[k]:words.bounds[k + 1]]
                if len(h):
                    self.pairs[_pairs(h)] = True
                    items.append((names[a + k], [self.ids.setdefault(x, len(self.ids)) for x in h.tolist()]))
        self.automaton = ItemAutomaton(window).build(items)

    def match(self, words: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Hit flag of each word, and the items found by text."""
        h, bounds = words.hash, words.bounds
        hit = np.zeros(len(h), bool)
        found: dict[int, set[str]] = {}
        least = self.automaton.shortest
        if not least or not len(h):
            return hit, found
        if least == 1:
            joined = self.known[(h >> np.uint64(64 - _BITS)).astype(np.int64)]
        else:
            joined = np.zeros(len(h), bool)
            joined[:-1] = self.pairs[_pairs(h)]
            joined[bounds[1:][bounds[1:] > 0] - 1] = False
        edge = np.flatnonzero(np.diff(np.concatenate([[0], joined.view(np.int8), [0]])))
        first, end = edge[::2], edge[1::2] + (least > 1)
        if least == 1:  # known words of neighbouring texts may touch
            cut = np.setdiff1d(bounds[1:-1], [0, len(h)])
            cut = cut[joined[cut] & joined[cut - 1]]
            first, end = np.union1d(first, cut), np.union1d(end, cut)
        long = end - first >= least
        first, end = first[long], end[long]
        for a, b, text in zip(first.tolist(), end.tolist(),
                              (np.searchsorted(bounds, first, side="right") - 1).tolist()):
            self.automaton.stream([self.ids.get(x, -1) for x in h[a:b].tolist()], hit[a:b],
                                  found.setdefault(text, set()))
        return hit, found


def _cut(words: Words, hit: np.ndarray, a: int, b: int, text: str) -> str:
    """The text without its hit passages, each cut from first to last word."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
    raw, base = text.encode(), int(words.offsets[a])
    kept, at = [], 0
    for first, end in zip(edge[::2], edge[1::2]):
        kept.append(raw[at:int(words.start[b + first]) - base])
        at = int(words.end[b + end - 1]) - base
    return b"".join([*kept, raw[at:]]).decode()


def _matching(matcher, first: bool):
    def run(batches):
        m = matcher.value
        for batch in batches:
            texts = batch.column("text")
            n_words, hits, items, cleaned = [], [], [], []
            before = None if first else (batch.column("_hits"), batch.column("items").to_pylist())
            for a, b, words in iter_words(texts, PLAIN_WORDS):
                hit, found = m.match(words)
                for k in range(b - a):
                    lo, hi = int(words.bounds[k]), int(words.bounds[k + 1])
                    own, names = hit[lo:hi], found.get(k, set())
                    if before:
                        earlier = np.frombuffer(before[0][a + k].as_py(), np.uint8)
                        if len(earlier):
                            own = own | np.unpackbits(earlier, count=hi - lo).view(bool)
                        names = names | set(before[1][a + k])
                    any_hit = bool(names)
                    n_words.append(hi - lo)
                    hits.append(np.packbits(own).tobytes() if any_hit else b"")
                    items.append(sorted(names))
                    cleaned.append((int(own.sum()), _cut(words, own, k, lo, texts[a + k].as_py()))
                                   if any_hit else (0, None))
            made = {"n_words": pa.array(n_words, pa.int64()),
                    "n_hit": pa.array([x[0] for x in cleaned], pa.int64()),
                    "items": pa.array(items, pa.list_(pa.string())),
                    "cleaned": pa.array([x[1] for x in cleaned], pa.string()),
                    "_hits": pa.array(hits, pa.binary())}
            kept = {f.name: batch.column(i) for i, f in enumerate(batch.schema) if f.name not in made}
            yield pa.RecordBatch.from_pydict(kept | made)
    return run


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                       block_words: int = 1_000_000) -> DataFrame:
    """Mark the benchmark passages in each document.

    ``documents`` needs ``text``; ``benchmark`` needs ``item_id`` and ``text``.
    A passage is ``window`` consecutive words of an item, or a whole shorter
    item. Words are digits, ASCII letters in lower case and non-ASCII
    characters. Added columns: ``n_words``; ``n_hit``, the words inside
    passages; ``items``, the ids (as text) of items with passages here; and
    ``cleaned``, the text without its passages, null where it has none. Input
    columns of these names are replaced.

    A null or empty text has no words; an empty benchmark hits nothing. Repeated
    items count once. The items go to the executors in blocks of about
    ``block_words`` words, one narrow pass over the documents for each, so
    memory stays bounded for a benchmark of any size.
    """
    spark = documents.sparkSession
    added = ("n_words", "n_hit", "items", "cleaned", "_hits")
    out = documents.drop(*added)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / 5 / block_words))
    types = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in out.schema)
    schema = ", ".join(x for x in (types, "n_words long, n_hit long, items array<string>, "
                                          "cleaned string, _hits binary") if x)
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).distinct().collect()
        matcher = ItemMatcher([r[0] for r in own], pa.array([r[1] for r in own], pa.string()), window)
        out = map_arrow(out, _matching(spark.sparkContext.broadcast(matcher), k == 0), schema)
    return out.drop("_hits")


def remove_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                         max_coverage: float = 0.5) -> DataFrame:
    """Documents without benchmark passages.

    Passages are cut out of the text. A document with more than ``max_coverage``
    of its words inside passages is dropped. Columns stay as they are, but for
    ``n_chars``, which follows the text where it exists. A document without
    passages is returned unchanged, a null text included.
    """
    found = find_contamination(documents.select(F.struct("*").alias("_row"), "text"), benchmark, window)
    kept = found.where(F.col("n_hit") <= max_coverage * F.col("n_words"))
    text = F.coalesce("cleaned", "text")
    changed = {"text": text}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(F.col("cleaned").isNull(), F.col("_row.n_chars")).otherwise(
            F.length("cleaned")).cast(documents.schema["n_chars"].dataType)
    return kept.select(*[changed.get(c, F.col("_row").getField(c)).alias(c) for c in documents.columns])


def contamination_report(spark, data_dir: str) -> DataFrame:
    """Benchmark passages in every document of a data folder.

    Per document: its word count, the words inside passages, the number of items
    they come from, a digest of those items' sorted ids, and a flag.
    """
    from .frames import read_table

    found = find_contamination(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                               read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
