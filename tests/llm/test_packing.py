"""Packing: exact ids, no gaps, little padding, and the tightest window each time."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sitelens.llm.packing import RoomTree, best_fit, pack_documents
from sitelens.llm.tokenizing import VOCABULARY, word_ids

# Made up for the test.
ODD = ["", " \t\n", "It's  THE cat,the dog!?", "été ́x ÀÉ Σας ΣΑΣ İI", "a\x1cb\x85c !\x1d!",
       "x<|endoftext|>y <|startoftext|>", "日本語のテキスト 123.45", "😀😀 #$%& don't'll", "　wide space"]


def whole(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_ids_equal_those_of_the_whole_text():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    rng = random.Random(1)
    chars = "abcXYZ '.,!sédtñ\n\t12-_ ́"
    for text in ODD + ["".join(rng.choice(chars) for _ in range(80)) for _ in range(300)]:
        assert np.frombuffer(word_ids().encode(text.encode()), "<u4").tolist() == whole(tokenizer, text), text


def test_takes_the_tightest_window():
    rng, tree, rooms = random.Random(2), RoomTree(50), []
    for i in range(3000):
        if rng.random() < .5:
            rooms.append(rng.randint(1, 50))
            tree.put(rooms[-1], i)
        else:
            least = rng.randint(1, 50)
            fit = min((r for r in rooms if r >= least), default=None)
            got = tree.take(least)
            assert (got and got[0]) == fit
            if got:
                rooms.remove(fit)


def test_best_fit_is_dense():
    rng = random.Random(3)
    lengths = [rng.randint(1, 100) for _ in range(2000)] + [100, 1]
    filled = best_fit(lengths, 100)
    assert sorted(i for f in filled for i in f) == list(range(len(lengths)))
    assert max(sum(lengths[i] for i in f) for f in filled) <= 100
    assert len(filled) <= sum(lengths) / 100 * 1.02 + 1


@pytest.mark.parametrize("window", [8, 4096])
def test_pieces_rebuild_every_document(spark, window):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    texts = ODD + [None, "the cat sat on the mat " * 300, "one"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = pack_documents(docs.repartition(2), window).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [x for _, part, _ in sorted(pieces[i]) for x in part]
        assert ids == [*whole(tokenizer, text), 2] and {p[2] for p in pieces[i]} == {len(ids)}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= window


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id int, text string")).count() == 0
