"""Token ids in wavelet matrices, one compressed file per shard.

A shard holds the ids of consecutive documents. Its file has one plane of bits per binary digit of the
largest id. The first plane holds the highest digit of every token in order; each further plane holds the next
digit, after all tokens with a 0 in the plane before have moved in front of those with a 1. With counts
of ones kept for every 512 bits, a token, the number of times an id occurs before a place, and the place
of its k-th occurrence are found from the file's bytes without decoding the rest.

File layout, little-endian: ``WVM1``, then unsigned 32-bit number of digits, unsigned 64-bit numbers of tokens and documents;
document ids (signed 64-bit, the smallest value standing for null); the place after each document's last
token (unsigned 64-bit); then per plane its number of zeros (unsigned 64-bit), the ones before each
block of 512 bits (unsigned 32-bit) and the bits, padded to whole blocks.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from possum.llm.binaryfiles import write_files
from possum.llm.common import staged, table
from possum.llm.tokens import known_words, tokenizer_file
from possum.session import run_location

BLOCK = 512
NO_ID = -(2 ** 63)
_HEAD = "<4sIQQ"


def build(ids: np.ndarray, doc_ids: np.ndarray, ends: np.ndarray) -> bytes:
    """The bytes of a shard's file for the tokens ``ids`` of documents that end at ``ends``."""
    digits = max(1, int(ids.max(initial=0)).bit_length())
    parts = [struct.pack(_HEAD, b"WVM1", digits, len(ids), len(doc_ids)), doc_ids.astype("<i8").tobytes(),
             ends.astype("<u8").tobytes()]
    left = ids.astype(np.uint16 if digits <= 16 else np.uint32)
    blocks = -(-len(ids) // BLOCK)
    for digit in reversed(range(digits)):
        ones = (left >> digit & 1).astype(bool)
        bits = np.zeros(blocks * BLOCK // 8, np.uint8)
        packed = np.packbits(ones, bitorder="little")
        bits[:len(packed)] = packed
        counts = np.bitwise_count(bits.reshape(blocks, -1)).sum(axis=1, dtype=np.uint32)
        zeros = left[~ones]
        parts += [struct.pack("<Q", len(zeros)), (np.cumsum(counts, dtype=np.uint32) - counts).astype("<u4").tobytes(),
                  bits.tobytes()]
        left = np.concatenate((zeros, left[ones]))
    return b"".join(parts)


class WaveletMatrix:
    """Reads a shard's file: tokens, counts and places of ids, and whole documents."""

    def __init__(self, content: bytes):
        magic, self.digits, self.size, docs = struct.unpack_from(_HEAD, content)
        if magic != b"WVM1":
            raise ValueError("not a wavelet matrix file")
        at = struct.calcsize(_HEAD)
        self.doc_ids = np.frombuffer(content, "<i8", docs, at)
        self.ends = np.frombuffer(content, "<u8", docs, at + 8 * docs)
        at += 16 * docs
        blocks = -(-self.size // BLOCK)
        self.planes = []
        for _ in range(self.digits):
            zeros, = struct.unpack_from("<Q", content, at)
            before = np.frombuffer(content, "<u4", blocks, at + 8)
            bits = np.frombuffer(content, np.uint8, blocks * BLOCK // 8, at + 8 + 4 * blocks)
            self.planes.append((zeros, before, bits))
            at += 8 + 4 * blocks + blocks * BLOCK // 8

    def _ones(self, plane: int, at: int) -> int:
        """Ones among the first ``at`` bits of a plane."""
        _, before, bits = self.planes[plane]
        block, rest = divmod(at, BLOCK)
        if not rest:
            return int(before[block]) if block < len(before) else self.size - self.planes[plane][0]
        first, whole = block * BLOCK // 8, rest // 8
        count = int(before[block]) + int(np.bitwise_count(bits[first:first + whole]).sum(dtype=np.int64))
        return count + (int(bits[first + whole]) & (1 << rest % 8) - 1).bit_count() if rest % 8 else count

    def access(self, at: int) -> int:
        """The token at place ``at``."""
        token = 0
        for plane, (zeros, _, bits) in enumerate(self.planes):
            one = int(bits[at // 8]) >> at % 8 & 1
            ones = self._ones(plane, at)
            token, at = token << 1 | one, zeros + ones if one else at - ones
        return token

    def _range(self, token: int, to: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before place ``to`` stand after the last plane."""
        first = 0
        for plane, (zeros, _, _) in enumerate(self.planes):
            a, b = self._ones(plane, first), self._ones(plane, to)
            first, to = (zeros + a, zeros + b) if token >> self.digits - 1 - plane & 1 else (first - a, to - b)
        return first, to

    def rank(self, token: int, to: int) -> int:
        """How often ``token`` occurs before place ``to``."""
        if token >> self.digits:
            return 0
        first, last = self._range(token, to)
        return last - first

    def select(self, token: int, k: int) -> int:
        """The place of occurrence ``k`` (from 0) of ``token``; -1 if there are fewer."""
        if k >= self.rank(token, self.size):
            return -1
        low, high = 0, self.size
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.rank(token, middle) <= k else (low, middle)
        return low

    def tokens(self) -> np.ndarray:
        """All tokens in order, as unsigned 32-bit integers."""
        out = np.zeros(self.size, np.uint16 if self.digits <= 16 else np.uint32)
        for plane in reversed(range(self.digits)):
            zeros, _, bits = self.planes[plane]
            ones = np.unpackbits(bits, count=self.size, bitorder="little").astype(bool)
            before = np.empty_like(out)
            before[~ones] = out[:zeros]
            before[ones] = out[zeros:] | out.dtype.type(1 << self.digits - 1 - plane)
            out = before
        return out.astype("<u4")


def write_shards(docs: DataFrame, path: str, tokenizer: str, spaced: bool = False, end_id: int = 1,
                 shard_tokens: int = 2_000_000) -> None:
    """Encode ``docs`` in ascending ``doc_id`` order and write a file per ``shard_tokens`` tokens to ``path``.

    A document is never cut, so a shard may be longer by one document. Null texts are empty; null ids
    come first. Every document ends with ``end_id``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = known_words(tokenizer, spaced), np.array([end_id], "<u4").tobytes()
        names, held, size = [], [], 0

        def shard() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // 4 for x in held])
            content = build(np.frombuffer(b"".join(held), "<u4"), np.array(names, np.int64), ends)
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for b in batches:
            for name, text in zip(b.column(0), b.column(1)):
                ids = words.encode(text.as_py()) + end
                names.append(NO_ID if name.as_py() is None else name.as_py())
                held.append(ids)
                size += len(ids) // 4
                if size >= shard_tokens:
                    yield shard()
                    names, held, size = [], [], 0
        if held:
            yield shard()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_files(ordered.mapInArrow(run, "content binary"), "content", path)


def read_shards(spark: SparkSession, path: str, columns: dict[str, Column]) -> DataFrame:
    """Every document in the files in ``path``: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``.

    ``columns`` are further columns, worked out from ``ids`` (binary, little-endian unsigned 32-bit) before rows are
    written and joined; ``{"ids": F.col("ids")}`` returns the ids themselves.
    """
    files = spark.read.format("binaryFile").load(path)
    name = F.col("_metadata.file_name")
    shard = (F.regexp_extract(name, r"part-(\d+)", 1).cast("long") * 1_000_000
             + F.regexp_extract(name, r"-c(\d+)\.", 1).cast("long")).alias("shard")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for number, content in zip(b.column(0), b.column(1)):
                matrix = WaveletMatrix(content.as_buffer())
                ids, ends = matrix.tokens(), matrix.ends.astype(np.int64)
                starts = np.concatenate(([0], ends[:-1]))
                for at in range(0, len(ends), 1000):
                    to = min(len(ends), at + 1000)
                    names = matrix.doc_ids[at:to]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([number.as_py()] * (to - at), pa.int64()), pa.array(names, mask=names == NO_ID),
                        pa.array(starts[at:to]), pa.array((ends - starts)[at:to]),
                        pa.array([ids[x:y].tobytes() for x, y in zip(starts[at:to], ends[at:to])], pa.binary())],
                        ["shard", "doc_id", "local", "n_tokens", "ids"])

    found = staged(files.select(shard, "content").mapInArrow(
        run, "shard long, doc_id long, local long, n_tokens long, ids binary").withColumns(columns).select(
        "shard", "doc_id", "local", "n_tokens", *columns), "read-shards")
    # One row per file: the tokens of the shards before it.
    sizes = found.groupBy("shard").agg(F.max(F.col("local") + F.col("n_tokens")).alias("tokens"))
    before = sizes.select("shard", (F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")).alias("before"))
    return found.join(before, "shard").select(
        "doc_id", (F.col("before") + F.col("local")).alias("start"), "n_tokens", *columns)


def token_files(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document's tokens stand in the written shards, with a checksum of them as read back."""
    path = run_location(spark, "token-shards")
    write_shards(table(spark, location, "documents"), path, tokenizer_file("word_bpe_49k.json", tokenizers))
    return read_shards(spark, path, {"ids_crc32": F.crc32("ids")})
