"""Byte-level BPE token ids of whole texts, quick on text that repeats its words."""

from __future__ import annotations

import os
import re
from array import array
from typing import TypeVar

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

T = TypeVar("T")

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
_SPACES = "\u0120\u010a"  # how the vocabulary writes a space and a line break
_DOUBLE_SPACE = re.compile(r"\s\s")
_MARKS = ",.!?;:'\"()"
#: The last Latin letter that every Unicode version knows.
_LAST_LATIN = "\u024f"


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer and remembers the words it has met.

    Its pre-tokenizer never joins white space to the word before it, so a text
    without runs of white space can be cut before each space and line break and
    encoded word by word with the same ids. Nor does it join letters and marks, so a
    word is learnt without the marks at its end. Other texts are encoded in one piece. The memory
    holds ``max_words`` words and then starts afresh; that never changes a result.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 1_000_000) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.max_words = max_words
        self.openers: dict[str, bytes] = {"": b""}
        self.words: dict[str, bytes] = {"": self._encode(" ").tobytes()}
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token[0] in _SPACES]] = True
        split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        #: How the vocabulary writes the bytes of letters up to ``_LAST_LATIN``.
        self.letters = {b: c for i in range(0x80, ord(_LAST_LATIN) + 1) for b, c in zip(chr(i).encode(), split(chr(i))[0][0])}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        """Encode words that follow a space: those of Latin letters directly, the others as one text."""
        model, others = self.tokenizer.model, []
        for word in words:
            stem = word.rstrip(_MARKS)
            if not stem.isalpha() or max(stem) > _LAST_LATIN:
                others.append(word)
                continue
            ids = self.words.get(stem)
            if ids is None:
                letters = stem if stem.isascii() else stem.encode().decode("latin-1").translate(self.letters)
                ids = self.words[stem] = array("I", [token.id for token in model.tokenize(_SPACES[0] + letters)]).tobytes()
            if stem != word:
                self.words[word] = ids + self._opener(word[len(stem) :])
        if others:
            self._learn_together(others)

    def _opener(self, text: str) -> bytes:
        """Ids of a text that follows no space."""
        if text not in self.openers:
            self.openers[text] = self._encode(text).tobytes()
        return self.openers[text]

    def _learn_together(self, words: list[str]) -> None:
        """Encode all words as one text; each begins at the next id that holds white space."""
        ids = self._encode((" " + " ".join(words)).replace(" \n", "\n"))
        starts = (np.flatnonzero(self.opens_word[ids]) * ids.itemsize).tolist()
        found = ids.tobytes()
        self.words.update(zip(words, map(found.__getitem__, map(slice, starts, [*starts[1:], len(found)]))))

    def encode(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids of the text, then the end id. NULL counts as empty."""
        end = np.uint32(END_ID).tobytes()
        if not text:
            return end
        if "<|" in text or _DOUBLE_SPACE.search(text):
            return self._encode(text).tobytes() + end
        first, *rest = text.replace("\n", " \n").split(" ")
        missing = set(rest).difference(self.words)
        if missing:
            if len(self.words) + len(missing) > self.max_words:
                self.words, self.openers = {"": self.words[""]}, {"": b""}
                missing = set(rest) - {""}
            self._learn(list(missing))
        return b"".join([self._opener(first), *map(self.words.__getitem__, rest), end])


def share(spark: SparkSession, *tools: object) -> Broadcast:
    """Broadcast what the tools know. ``shared`` rebuilds them inside a task.

    A Python worker loads a broadcast value once, so what a tool learns in one
    task, such as an encoder's words, is there for the worker's next task.
    """
    return spark.sparkContext.broadcast([vars(tool) for tool in tools])


def shared(kind: type[T], known: dict) -> T:
    """A tool of the given kind that reads and extends ``known``."""
    tool = object.__new__(kind)
    tool.__dict__ = known
    return tool
