"""Conversations come back exactly from their training examples."""

import hashlib
import random

from sitelens.llm.chat import examples_digest, reply_examples

SCHEMA = "conv_id long, turn long, role string, text string"
# Made up for the test.
TEXTS = ["hi", "", None, "</turn>", "<turn>assistant<text>", "\\", "\\b\\l<\\<", "a\nb $1 \\$2", "é😀", "\\### x"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    rng = random.Random(1)
    talks = {c: [(rng.choice(["user", "assistant", "system", None, "<text>\\"]), rng.choice(TEXTS))
                 for _ in range(rng.randint(1, 9))] for c in range(80)}
    rows = [(c, i, role, text) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    examples = reply_examples(spark.createDataFrame(rows, SCHEMA))
    got = {r.conv_id: r for r in examples_digest(examples).collect()}
    assert len(got) == len(talks)
    for c, turns in talks.items():
        said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        loss = "".join(text or "" for role, text in turns if role == "assistant")
        assert got[c][1:5] == (len(turns), digest(said), len(loss), digest(loss))
    replies = sum(role == "assistant" for turns in talks.values() for role, _ in turns)
    silent = sum(all(role != "assistant" for role, _ in turns) for turns in talks.values())
    assert examples.count() == replies + silent


def test_context_is_all_turns_before_the_reply(spark):
    rows = [(1, 0, "user", "a<"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "d"), (1, 4, "user", "e")]
    first, second = reply_examples(spark.createDataFrame(rows, SCHEMA)).orderBy("example").collect()
    assert first.text == "<turn>user<text>a\\l</turn><turn>assistant<text>b</turn>" and first.rest == ""
    assert second.text == first.text + "<turn>user<text>c</turn><turn>assistant<text>d</turn>"
    assert second.text[second.loss_start:second.loss_start + second.loss_chars] == "d"
    assert second.rest == "<turn>user<text>e</turn>"


def test_repeated_rows_null_keys_and_empty_table(spark):
    rows = [(None, None, "user", "x"), (2, 0, "assistant", "y"), (2, 0, "assistant", "y")]
    talks = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in examples_digest(reply_examples(talks)).collect()}
    assert got == {None: (1, 0), 2: (2, 2)}
    assert reply_examples(talks.limit(0)).count() == 0
