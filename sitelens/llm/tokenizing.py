"""Token ids of whole texts from a public BPE vocabulary, word by word.

The tokenizer drops white space and never joins characters across it, so the
ids of a text are the ids of its words in order. Each Python worker keeps the
ids of words it has met; only new words reach the BPE model.
"""

from __future__ import annotations

import json
import os
import re
from array import array

from tokenizers import Tokenizer

from .frames import held

VOCABULARY = "word_bpe_49k.json"
_KEPT_WORDS = 150_000


class WordIds(dict):
    """Word (UTF-8 bytes) to its ids (little-endian 32-bit integers as bytes).

    When the words are too many, those met before the last such time are dropped.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.mark = os.path.commonprefix(self.special)
        # The vocabulary's own split pattern, as it reads for lower-case ASCII text.
        pattern = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = re.compile(pattern.replace("\\p{L}", "a-z").replace("\\p{N}", "0-9"), re.ASCII).findall
        self.pieces: dict[str, bytes] = {}
        self.older: tuple[dict, dict] = {}, {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older[0].get(word)
        if ids is None:
            text = word.decode()
            if self.mark in text and any(s in text for s in self.special):
                ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
            elif text.isascii() and text.isprintable():
                ids = b"".join([self._piece(p) for p in self.split(text.lower())])
            else:
                normal = self.tokenizer.normalizer.normalize_str(text)
                ids = b"".join([self._piece(p) for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)])
        self[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.older[1].get(piece)
            if ids is None:
                ids = array("I", [t.id for t in self.tokenizer.model.tokenize(piece)]).tobytes()
            self.pieces[piece] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole text."""
        if len(self) > _KEPT_WORDS:
            self.older = dict(self), self.pieces
            self.clear()
            self.pieces = {}
        return b"".join(map(self.__getitem__, text.split()))


def word_ids(path: str | None = None) -> WordIds:
    """The encoder of a vocabulary file, kept by the Python worker.

    Without a path it is ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names on the worker's machine.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return held(("words", path), lambda: WordIds(path))
