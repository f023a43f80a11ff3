"""Encoding whole texts with a tokenizer file, one distinct word at a time.

Byte-pair encoding never joins tokens across the pieces a tokenizer first splits a text into, so a text's
ids are the ids of its words in a row. Texts repeat their words, so each process keeps the ids of words
it has seen, up to a bound and from one task to the next, and asks the tokenizers library for new words only.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A word of Latin letters, which no tokenizer handled here splits further before its merges.
_LATIN = rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+"
_PLAIN = re.compile(rb" ?" + _LATIN)
# Tokenizers split between a letter and a full stop or comma, so such words are looked up without it.
_WORDS = re.compile(_LATIN + rb"(?![^\x20\x09-\x0D.,])|[^\x20\x09-\x0D]+")
# White space before a word gives its last space to the word and stands apart otherwise.
_SPACED = re.compile(rb" ?" + _LATIN + rb"(?![^\x20\x09-\x0D.,])| ?[^\x20\x09-\x0D]+"
                     rb"|[\x20\x09-\x0D]+(?![^\x20\x09-\x0D])|[\x20\x09-\x0D]+")
# Texts whose full stops and commas all stand between a letter and no other symbol can be cut there at once.
_ENTANGLED = re.compile(rb"[.,](?:(?<![A-Za-z][.,])(?<!\xc3[\x80-\x96\x98-\xb6\xb8-\xbf][.,])|[^\x20\x09-\x0DA-Za-z0-9])")
# Texts with none of these, and no white space at either end, have one space or line break between words.
_UNEVEN = (b"  ", b"\n\n", b" \n", b"\n ", b"\t", b"\x0b", b"\x0c", b"\r")
_WIDE_SPACE = re.compile(
    rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordIds(dict):
    """Ids of texts as little-endian unsigned 32-bit integers; the dict holds the ids of known words.

    ``spaced``: the tokenizer keeps white space and joins a space to the word behind it. Otherwise it
    drops white space and case.
    """

    def __init__(self, path: str, spaced: bool, limit: int = 200_000):
        super().__init__()
        # Words of the generation before; those used again move up, the others go when this one is full too.
        self.older: dict[bytes, bytes] = {}
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel
        self.tokenizer, self.spaced, self.limit = Tokenizer.from_file(path), spaced, limit
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = " " + "".join(map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0x100)]))
        self.letters = {ord(c): level.pre_tokenize_str(c)[0][0] for c in letters}

    def __missing__(self, key: bytes) -> bytes:
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(key)
        if ids is None:
            ids = self.looked_up(key)
        self[key] = ids
        return ids

    def looked_up(self, key: bytes) -> bytes:
        """The tokenizer's ids of a word; byte 255 at its start stands for a space."""
        word = b" " + key[1:] if key[:1] == b"\xff" else key
        if not self.spaced and word.isalpha():
            return array("I", [t.id for t in self.tokenizer.model.tokenize(word.lower().decode())]).tobytes()
        if _PLAIN.fullmatch(word):
            text = word.decode()
            text = (text if self.spaced else text.lower()).translate(self.letters)
            return array("I", [t.id for t in self.tokenizer.model.tokenize(text)]).tobytes()
        return self.direct(word)

    def direct(self, text: bytes) -> bytes:
        """The ids that the tokenizer gives for the whole of ``text``."""
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: bytes | None) -> bytes:
        """The ids of ``text``; null counts as empty."""
        text = text or b""
        ids = self.__getitem__
        if not self.spaced:
            # Lower case can turn other text into the name of a special token.
            text = text if b"<|" in text else text.lower()
            if _ENTANGLED.search(text):
                return b"".join(map(ids, _WORDS.findall(text)))
            return b"".join(map(ids, text.replace(b".", b" . ").replace(b",", b" , ").split()))
        if _WIDE_SPACE.search(text):
            return self.direct(text)
        if text != text.strip() or any(map(text.__contains__, _UNEVEN)) or _ENTANGLED.search(text):
            return b"".join(map(ids, _SPACED.findall(text)))
        # Byte 255, which no text holds, stands for the space before a word.
        words = text.replace(b" ", b" \xff").replace(b"\n", b" \n ").replace(b".", b" . ").replace(b",", b" , ")
        return b"".join(map(ids, filter(None, words.split(b" "))))


@cache
def known_words(path: str, spaced: bool) -> WordIds:
    """The ids this process has found so far; Spark runs many tasks in one Python worker."""
    return WordIds(path, spaced)


def encoded(docs: DataFrame, path: str, spaced: bool, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, little-endian unsigned 32-bit) of every row, each ending with ``end_id``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = known_words(path, spaced), np.array([end_id], "<u4").tobytes()
        for b in batches:
            for at in range(0, b.num_rows, 1000):
                part = b.slice(at, 1000)
                ids = [words.encode(t.as_py()) + end for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")) \
        .mapInArrow(run, "doc_id long, ids binary")
