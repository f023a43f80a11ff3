"""Finding benchmark items in documents by greedy string tiling, also when their parts are reordered.

Tiles are the longest passages that an item and a document share, found one after the other without overlap.
An item counts as leaked into a document when tiles of at least ``LEAST`` words cover enough of its words.

Three steps keep the work small: a fixed-size bitmap of the items' word groups finds the passages of a document
that an item can share at all; an equality join on the word groups finds which items those are; only such
pairs are tiled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.llm.common import keyed, staged, table

LEAST = 5
BITS = 1 << 24
_MARKS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_PRIME, _BASE = (1 << 61) - 1, 1_000_003


def tokens(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode().translate(_MARKS).split()


def seeds(words: list[bytes], least: int = LEAST) -> np.ndarray:
    """A 64-bit hash of every ``least`` consecutive words."""
    if len(words) < least:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) * np.uint64(0x9E3779B97F4A7C15)
    count = len(words) - least + 1
    found = each[:count].copy()
    for k in range(1, least):
        found = (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + each[k:k + count]
    return found ^ (found >> np.uint64(32))


def tiles(item: list[bytes], passages: list[list[bytes]], least: int = LEAST) -> list[tuple[int, int, int, int]]:
    """Greedy string tiling: (place in item, passage, place in passage, words) of each tile, longest first.

    The longest length at which the free words still share a window is found by halving, since a shared window holds
    shorter ones. At that length, all shared windows that do not overlap become tiles; then the next length is found. A
    window's hash follows from running hashes of the words before it (Karp-Rabin), and equal hashes are confirmed word
    by word.
    """
    def running(words: list[bytes]) -> list[int]:
        out = [0]
        for w in words:
            out.append((out[-1] * _BASE + zlib.crc32(w) + 1) % _PRIME)
        return out

    def free(sums: list[int], marked: bytearray, length: int) -> Iterator[tuple[int, int]]:
        """Hash and start of every window without a marked word."""
        power, run = pow(_BASE, length, _PRIME), 0
        for end, taken in enumerate(marked, 1):
            run = 0 if taken else run + 1
            if run >= length:
                yield (sums[end] - sums[end - length] * power) % _PRIME, end - length

    sums, marked = running(item), bytearray(len(item))
    others = [(p, running(p), bytearray(len(p))) for p in passages]

    def shared(length: int) -> bool:
        known = {h for h, _ in free(sums, marked, length)}
        return any(h in known for _, own, taken in others for h, _ in free(own, taken, length))

    found = []
    high = min(len(item), max(map(len, passages), default=0))
    while high >= least:
        low = least - 1
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if shared(middle) else (low, middle - 1)
        length = low
        if length < least:
            break
        windows: dict[int, list[int]] = {}
        for h, i in free(sums, marked, length):
            windows.setdefault(h, []).append(i)
        for k, (words, own, taken) in enumerate(others):
            for h, j in list(free(own, taken, length)):
                if any(taken[j:j + length]):
                    continue
                # Starts whose words are taken by now are dropped for good, so a phrase that repeats is not tried again.
                starts = windows.get(h, [])
                while starts and any(marked[starts[0]:starts[0] + length]):
                    starts.pop(0)
                if starts and item[starts[0]:starts[0] + length] == words[j:j + length]:
                    i = starts.pop(0)
                    marked[i:i + length] = taken[j:j + length] = b"\x01" * length
                    found.append((i, k, j, length))
        high = length - 1
    return found


def _bitmap(items: DataFrame) -> np.ndarray:
    """One bit per hash value of the items' seeds: 2 MB for any number of items."""
    bits = np.zeros(BITS // 8, np.uint8)
    places = items.select(F.pmod("seed", F.lit(BITS)).cast("int").alias("at")).distinct().toArrow()
    at = places.column(0).to_numpy()
    np.bitwise_or.at(bits, at >> 3, (1 << (at & 7)).astype(np.uint8))
    return bits


def leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6) -> DataFrame:
    """``doc_id``, ``_body``, ``item_id``, ``n_item_words``, ``n_covered`` and ``coverage`` of every leaked item.

    ``_body`` is the hash of the document's text that ``keyed`` gives, since different texts may share an id.

    A pair is returned when tiles cover at least ``coverage`` of the item's words. Items with fewer than ``LEAST`` words
    must occur as a whole. Null and empty texts match nothing. Repeated rows give one pair. Ids may be null.
    """
    def item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words = [tokens(t.as_py()) for t in b.column(1)]
            found = [np.unique(seeds(w, min(LEAST, max(1, len(w)))), return_counts=True) for w in words]
            yield pa.RecordBatch.from_arrays([
                b.column(0), pa.array([b" ".join(w).decode() for w in words], pa.string()), pa.array(list(map(len, words)), pa.int64()),
                pa.array([s.view(np.int64) for s, _ in found], pa.list_(pa.int64())),
                pa.array([n for _, n in found], pa.list_(pa.int64()))],
                ["item_id", "item", "n_item_words", "seeds", "times"])

    items = staged(benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
                   .distinct().mapInArrow(item_seeds, "item_id long, item string, n_item_words long, seeds array<long>, times array<long>")
                   .withColumn("_item", F.monotonically_increasing_id()), "benchmark-items")
    item_seed = items.select("_item", "n_item_words", F.inline(F.arrays_zip("seeds", "times")).alias("seed", "times"))
    # Items shorter than a seed are seeds of their own length.
    lengths = [r[0] for r in items.where(f"n_item_words between 1 and {LEAST - 1}").select("n_item_words").distinct().collect()]
    bits = docs.sparkSession.sparkContext.broadcast(_bitmap(item_seed))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents with the passages whose every word stands in a seed that the bitmap knows."""
        known = bits.value
        for b in batches:
            rows = []
            for i, body, text in zip(*b.columns):
                words = tokens(text.as_py())
                inside, found = np.zeros(len(words) + 1, np.int64), []
                for length in (LEAST, *lengths):
                    own = seeds(words, length)
                    at = (own & np.uint64(BITS - 1)).astype(np.int64)
                    hits = np.flatnonzero(known[at >> 3] >> (at & 7).astype(np.uint8) & 1)
                    found.append(own[hits])
                    np.add.at(inside, hits, 1)
                    np.add.at(inside, hits + length, -1)
                edges = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(inside) > 0)).astype(np.int8)))
                if len(edges):
                    passages = [b" ".join(words[x:y]).decode() for x, y in zip(edges[::2], edges[1::2])]
                    rows.append((i.as_py(), body.as_py(), passages, np.unique(np.concatenate(found)).view(np.int64)))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "_body", "passages", "seeds"])

    rows = keyed(docs.select("doc_id", F.col("text").cast("string").alias("text")))
    hits = staged(rows.select(F.col("doc_id").cast("long"), "_body", "text").mapInArrow(
        shared, "doc_id long, _body long, passages array<string>, seeds array<long>"), "benchmark-passages")
    # Each place of a seed in the item covers at most LEAST words, so fewer shared places cannot reach the coverage.
    pairs = hits.select("doc_id", "_body", F.explode("seeds").alias("seed")).join(item_seed, "seed").groupBy(
        "doc_id", "_body", "_item", "n_item_words").agg(F.sum("times").alias("n")).where(
        F.col("n") * LEAST >= coverage * F.col("n_item_words")).select("doc_id", "_body", "_item")

    def tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            covered = []
            for item, passages in zip(b.column(3).to_pylist(), b.column(5).to_pylist()):
                words = item.encode().split()
                covered.append(sum(t[3] for t in tiles(words, [p.encode().split() for p in passages], min(LEAST, len(words)))))
            yield pa.RecordBatch.from_arrays([*(b.column(k) for k in (0, 1, 2, 4)), pa.array(covered, pa.int64())],
                                             ["doc_id", "_body", "item_id", "n_item_words", "n_covered"])

    mine = hits.select(F.col("doc_id").alias("_d"), F.col("_body").alias("_b"), "passages")
    full = pairs.join(items, "_item").join(mine, F.col("doc_id").eqNullSafe(F.col("_d")) & (F.col("_body") == F.col("_b"))).select(
        "doc_id", "_body", "item_id", "item", "n_item_words", "passages")
    share = F.col("n_covered") / F.col("n_item_words")
    return full.mapInArrow(tiled, "doc_id long, _body long, item_id long, n_item_words long, n_covered long").withColumn(
        "coverage", share).where(F.col("coverage") >= coverage).distinct()


def leaked_items(spark: SparkSession, location: str) -> DataFrame:
    """Benchmark items found in documents, with the share of the item's words that the document covers."""
    return leaks(table(spark, location, "documents"), table(spark, location, "benchmark")).drop("_body").distinct()
