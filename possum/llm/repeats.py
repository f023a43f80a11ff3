"""Exact removal of repeated passages, with windows of words counted by super-k-mers.

A window is ``window`` consecutive words of one document. A word is removed when a window covering it
has the same words as a window that starts anywhere else, in the same document or another one.

Every window has a minimiser: the word group inside it whose hash is smallest. Consecutive windows
mostly share it, so they travel together as one packed string (a super-k-mer) to the minimiser's
bucket, and equal windows always meet in one bucket, where sorting finds them. Three things keep the
work in proportion to the text that can repeat at all:

* Equal windows in two places mean that their minimiser was chosen in two places. Minimisers are
  counted first, and only strings whose minimiser is chosen at least twice are packed.
* Equal strings are counted before they move to their bucket, so thousands of copies arrive as one.
* Windows of a minimiser chosen more than ``CROWDED`` times go to a bucket of their own each, as a
  digest, so no bucket has to hold them together.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from possum.llm.common import WORD_BREAK, brought_back, keyed, set_apart, staged, table

GROUP = 5
CROWDED = 5000
_PLACE = np.uint64((1 << 28) - 1)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def minimiser_runs(words: list[bytes], window: int, group: int = GROUP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and number of windows of each run of windows that share a minimiser."""
    count = len(words) - window + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
    group = min(group, window)
    each = np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) * np.uint64(0x9E3779B97F4A7C15)
    grams = each[:len(words) - group + 1].copy()
    for k in range(1, group):
        grams = grams * np.uint64(0x100000001B3) + (each[k:len(each) - group + 1 + k] >> np.uint64(7))
    grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(29)
    # The place in the low bits makes the leftmost of equal hashes the smallest.
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    width, reach = window - group + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:count], least[width - reach:width - reach + count])
    places = least & _PLACE
    first = np.concatenate(([0], np.flatnonzero(places[1:] != places[:-1]) + 1))
    sizes = np.diff(np.concatenate((first, [count])))
    return grams[places[first]].view(np.int64), first.astype(np.int32), sizes.astype(np.int32)


def repeated_windows(pieces: list[tuple[bytes, int]], window: int) -> list[list[int]]:
    """For each (string of words, copies), the starts of its windows that occur at least twice in all."""
    found: list[list[int]] = [[] for _ in pieces]
    windows = []
    for k, (piece, copies) in enumerate(pieces):
        ends = [m.end() for m in _WORD.finditer(piece)]
        start = 0
        for i, end in enumerate(ends[window - 1:]):
            windows.append((piece[start:end], k, i, copies))
            start = ends[i] + 1
    windows.sort()
    for _, same in groupby(windows, key=lambda w: w[0]):
        same = list(same)
        if len(same) > 1 or same[0][3] > 1:
            for _, k, i, _ in same:
                found[k].append(i)
    return found


def _runs(docs: DataFrame, window: int) -> DataFrame:
    """Per document, its minimisers with the first window and the number of windows of each run."""
    kind = "_id long, _body long, runs array<struct<minimiser: long, first: int, n: int>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            parts = [minimiser_runs((t.as_py() or b"").split(), window) for t in b.column(2)]
            offsets = np.cumsum([0, *(len(p[0]) for p in parts)]).astype(np.int32)
            fields = [pa.array(np.concatenate([p[k] for p in parts])) for k in range(3)] if parts else \
                [pa.array([], pa.int64()), pa.array([], pa.int32()), pa.array([], pa.int32())]
            runs = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
                fields, ["minimiser", "first", "n"]))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), runs], ["_id", "_body", "runs"])

    return docs.select("_id", "_body", F.col("text").cast("binary")).mapInArrow(run, kind)


def _pieces(docs: DataFrame, spans: DataFrame, window: int) -> DataFrame:
    """The packed strings of the ``spans`` of each document, or a digest per window of crowded ones."""
    kind = "_id long, _body long, first int, bucket long, name binary, piece binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows: list[tuple] = []
            for i, body, text, runs in zip(*(c.to_pylist() for c in b.columns)):
                words = text.split()
                for r in runs:
                    first, n = r["first"], r["n"]
                    if r["crowded"]:
                        for at in range(first, first + n):
                            name = hashlib.blake2b(b" ".join(words[at:at + window]), digest_size=16).digest()
                            rows.append((i, body, at, int.from_bytes(name[:8], "little", signed=True), name, None))
                    else:
                        piece = b" ".join(words[first:first + n + window - 1])
                        name = hashlib.blake2b(piece, digest_size=16).digest()
                        rows.append((i, body, first, r["minimiser"], name, piece))
                if len(rows) > 20_000:
                    yield batch(rows)
                    rows = []
            if rows:
                yield batch(rows)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          ["_id", "_body", "first", "bucket", "name", "piece"])

    return docs.select("_id", "_body", F.col("text").cast("binary").alias("text")).join(
        spans, ["_id", "_body"]).select("_id", "_body", "text", "runs").mapInArrow(run, kind)


def _marked(strings: DataFrame, window: int) -> DataFrame:
    """``name`` and ``marks``: the windows of each distinct packed string that occur at least twice.

    A string without ``piece`` stands for the one window that ``name`` is the digest of.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []

        def done() -> list[tuple]:
            marks = repeated_windows([(p, n) for _, p, n in held if p is not None], window)
            strings = [name for name, p, _ in held if p is not None]
            alone = [(name, [0]) for name, p, n in held if p is None and n > 1]
            return alone + [(name, m) for name, m in zip(strings, marks) if m]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()),
                                               pa.array([r[1] for r in rows], pa.list_(pa.int32()))], ["name", "marks"])

        for b in batches:
            out: list[tuple] = []
            for key, name, piece, n in zip(*(c.to_pylist() for c in b.columns)):
                if key != bucket:
                    out += done()
                    bucket, held = key, []
                held.append((name, piece, n))
            yield batch(out)
        yield batch(done())

    return strings.select("bucket", "name", "piece", "n").repartition("bucket").sortWithinPartitions("bucket") \
        .mapInArrow(run, "name binary, marks array<int>")


def repeated_starts(docs: DataFrame, window: int = 35) -> DataFrame:
    """``_id``, ``_body`` and ``starts``: where the repeated windows of each document begin, by word.

    ``docs`` comes from ``keyed``. Only documents with a repeated window are returned.
    """
    runs = staged(_runs(docs, window), "minimisers").select("_id", "_body", F.explode("runs").alias("run")).select(
        "_id", "_body", "run.*")
    chosen = runs.groupBy("minimiser").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    spans = runs.join(chosen, "minimiser").groupBy("_id", "_body").agg(F.collect_set(F.struct(
        "minimiser", "first", "n", (F.col("times") > CROWDED).alias("crowded"))).alias("runs"))
    pieces = staged(_pieces(docs, spans, window), "packed-windows")
    strings = pieces.groupBy("bucket", "name").agg(F.count(F.lit(1)).alias("n"), F.max("piece").alias("piece"))
    marked = staged(_marked(strings, window), "repeated-windows")
    return pieces.select("_id", "_body", "first", "name").join(marked, "name").groupBy("_id", "_body").agg(
        F.flatten(F.collect_set(F.transform("marks", lambda m: m + F.col("first")))).alias("starts"))


def without_windows(text: bytes, starts: list[int], window: int) -> tuple[bytes, int]:
    """``text`` without the words covered by windows at ``starts``, and how many words those were."""
    words = [m.span() for m in _WORD.finditer(text)]
    gone = np.zeros(len(words) + 1, np.int64)
    at = np.array(starts, np.int64)
    np.add.at(gone, at, 1)
    np.add.at(gone, np.minimum(at + window, len(words)), -1)
    covered = np.cumsum(gone)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], covered, [False])).astype(np.int8)))
    kept, at = [], 0
    for first, after in zip(edges[::2].tolist(), edges[1::2].tolist()):
        kept.append(text[at:words[first][0]])
        at = words[after][0] if after < len(words) else len(text)
    kept.append(text[at:])
    return b"".join(kept), int(covered.sum())


def without_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_removed``: the words cut.

    Texts without a repeated window, null, empty and blank ones included, come back as they are. Of a
    passage that occurs several times no copy stays, so exact copies of a document with at least
    ``window`` words become empty: remove whole duplicates first where one copy should stay.
    White space between the words that stay is kept. Repeated rows count as copies. All other columns come back
    unchanged, whatever their names, but for an earlier ``n_removed``.
    """
    docs = docs.drop("n_removed")
    apart = set_apart(docs)
    columns = apart.columns
    rows = keyed(apart.withColumn("text", F.col("text").cast("string")))
    starts = staged(repeated_starts(rows, window), "repeated-starts")
    at = columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, removed = [], []
            for text, found in zip(b.column(at), b.column(len(columns))):
                text, found, gone = text.as_py(), found.as_py(), 0
                if found:
                    kept, gone = without_windows(text.encode(), found, window)
                    text = kept.decode()
                texts.append(text)
                removed.append(gone)
            data = [*b.columns[:-1], pa.array(removed, pa.int64())]
            data[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(data, [*columns, "n_removed"])

    kind = T.StructType([*rows.select(*columns).schema.fields, T.StructField("n_removed", T.LongType())])
    found = rows.join(starts, ["_id", "_body"], "left").select(*columns, "starts").mapInArrow(run, kind)
    return brought_back(found, docs, "n_removed")


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Words, removed words and a digest of the kept words of every document, for windows of 35 words."""
    found = without_repeats(table(spark, location, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), WORD_BREAK, " "))
    words = F.when(kept == "", 0).otherwise(F.length(kept) - F.length(F.translate(kept, " ", "")) + 1)
    return found.select("doc_id", (words + F.col("n_removed")).cast("long").alias("n_words"), "n_removed",
                        F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
