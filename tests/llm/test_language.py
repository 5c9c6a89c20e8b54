"""Language of texts: held-out labels, phrases against a plain parse, odd rows."""

import os
import random

import pyarrow.parquet as pq

from sitelens.llm import language as lang
from sitelens.llm.frames import fold, read_table


def test_held_out_languages(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.1"), "documents")
    held = fold(docs.doc_id, 5) == 0
    rows = lang.identify(docs.where(held), lang.language_samples(docs.where(~held))).select("lang", "lang_pred").collect()
    assert sum(a == b for a, b in rows) / len(rows) > .98


def test_tiny_language_leaves_the_others_alone(data_root):
    docs = pq.read_table(os.path.join(data_root, "sf0.01", "documents.parquet")).to_pylist()
    rows = sorted((d for d in docs if any(map(str.isalpha, d["text"] or ""))), key=lambda d: len(d["text"]))[:120]
    used = {d["doc_id"] for d in rows}
    samples = {k: " ".join(d["text"] for d in docs if d["lang"] == k and d["doc_id"] not in used)[:40_000]
               for k in {d["lang"] for d in docs}}
    right = lambda known: sum(a == d["lang"] for a, d in zip(lang.CrossParser(known).predict([d["text"] for d in rows])[0], rows))
    assert right(samples | {"xx": "okay"}) == right(samples) > 115
    assert right(samples | {"fr": samples["fr"][:1000]}) > 115


def test_letters_of_large_alphabets_stay_apart():
    # Made up for the test: two languages with a thousand letters each, in the same script.
    rng = random.Random(3)
    words = [["".join(chr(0x4E00 + 2 * rng.randrange(1000) + k) for _ in range(3)) for _ in range(300)] for k in (0, 1)]
    text = lambda k, n: "".join(rng.choices(words[k], k=n))
    parser = lang.CrossParser({"a": text(0, 3000), "b": text(1, 3000), "en": "the cat sat on the mat " * 400})
    names, sure = parser.predict([text(k, 3) for k in (0, 1) * 50])
    assert names == ["a", "b"] * 50 and min(sure) > .99


def test_phrases_equal_a_plain_parse():
    learned = {"a": "the cat sat on the mat and the dog ran", "b": "zzz the yyy cat xxx sat www on the vvv mat"}
    parser = lang.CrossParser(learned)
    texts = ["The cat ran: on THE mat!!", "dog dog q", "", "...", "x"]
    phrases, letters = parser.parse(texts)
    for i, text in enumerate(texts):
        plain = lang._plain(text) + " " * (text[-1:] in "!." and bool(lang._plain(text)))
        for k, name in enumerate(parser.languages):
            known, count, start = lang._plain(learned[name])[:parser.learned], 0, 0
            while start < len(plain):
                end = start + 1
                while end < len(plain) and plain[start:end + 1] in known:
                    end += 1
                count, start = count + 1, end
            assert phrases[i, k] == count, (text, name)
        assert letters[i] == sum(c.isalpha() for c in text)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "12 !?", None), (3, "", "x"), (4, "ein Haus und ein Hund", "x"), (4, "ein Haus und ein Hund", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    samples = {"de": "das Haus und der Hund und ein Baum " * 3, "en": "the house and the dog and a tree " * 3}
    got = [(r.doc_id, r.lang_pred) for r in lang.identify(docs, samples).orderBy("doc_id").collect()]
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "de"), (4, "de")]
    assert {r.lang_pred for r in lang.identify(docs, {}).collect()} == {"und"}
    assert [r.doc_id for r in lang.in_known_language(docs, samples).collect()] == [4, 4]
    assert lang.language_samples(docs.selectExpr("text", "cast(null as string) lang")) == {}
    assert lang.identify(docs.limit(0), samples).count() == 0


def test_languages_of_long_or_repeated_texts_are_learned(spark):
    rows = [("fr", "le chat est sur la table " * 2000)] * 3
    rows += [(f"l{k}", f"{chr(97 + k) * 3} {chr(98 + k) * 2} ") for k in range(8) for _ in range(500)]
    rows += [("en", f"the cat number {i} sits there") for i in range(900)] + [(None, "x"), ("en", None), ("xx", "")]
    samples = lang.language_samples(spark.createDataFrame(rows, "lang string, text string"))
    assert set(samples) == {"fr", "en", *(f"l{k}" for k in range(8))} and len(samples["fr"]) > 19_000
