"""Packing documents into token sequences of a fixed length with little padding.

Documents longer than a sequence are cut into full sequences and a rest. How the rests share sequences
follows from their histogram of lengths alone, so the plan takes the same time for any number of
documents: all combinations of up to three lengths that fill a sequence are listed, non-negative least squares finds
how often to use each so that together they use up the histogram, the counts are rounded, and what is
left is packed greedily, the longest first. Every piece then finds its place from its rank among the
pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from possum.llm.common import numbered, staged, table
from possum.llm.tokens import encoded, tokenizer_file


def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """Rows of up to three of ``lengths`` that add up to ``window``, longest first, padded with 0."""
    present = np.zeros(window + 1, bool)
    present[lengths] = True
    rows = [np.array([[window, 0, 0]])] if present[window] else []
    present[0] = True
    for a in lengths[lengths < window]:
        b = np.arange(-(-(window - a) // 2), min(a, window - a) + 1)
        b = b[present[b] & present[window - a - b]]
        rows.append(np.stack([np.full(len(b), a), b, window - a - b], axis=1))
    return np.concatenate(rows) if rows else np.zeros((0, 3), np.int64)


def solve(mixes: np.ndarray, histogram: np.ndarray, rounds: int = 24, batch: int = 40) -> np.ndarray:
    """Repeat counts >= 0 of ``mixes`` that come closest to using up ``histogram`` (least squares).

    Long pieces weigh more, since short ones left over still fit elsewhere. An active-set method: it adds the combinations that would use up most of what is left, solves for the
    chosen ones, and drops those that would go negative. It ends when no combination helps or after ``rounds``;
    what it then leaves over is packed greedily.
    """
    size = len(histogram)
    counts, chosen = np.zeros(len(mixes)), np.zeros(0, np.int64)
    if not len(mixes):
        return counts

    weight = np.arange(size) / size

    def matrix(columns: np.ndarray) -> np.ndarray:
        out = np.zeros((size, len(columns)))
        for k in range(3):
            np.add.at(out, (mixes[columns, k], np.arange(len(columns))), 1)
        return out * weight[:, None]

    target = histogram * weight
    for _ in range(rounds):
        left = weight * (target - matrix(chosen) @ counts[chosen])
        gain = left[mixes].sum(axis=1)
        gain[chosen] = 0
        best = np.argpartition(-gain, min(batch, len(gain) - 1))[:batch]
        best = best[gain[best] > 0.1]
        if not len(best):
            break
        chosen = np.concatenate((chosen, best))
        while len(chosen):
            a = matrix(chosen)
            new = np.linalg.solve(a.T @ a + 1e-6 * np.eye(len(chosen)), a.T @ target)
            if (new > 0).all():
                counts[chosen] = new
                break
            old = counts[chosen]
            low = new <= 0
            step = min(1.0, float(np.min(old[low] / np.maximum(old[low] - new[low], 1e-12))))
            moved = old + step * (new - old)
            drop = low & (moved <= 1e-9)
            counts[chosen] = np.where(drop, 0, moved)
            chosen = chosen[~drop]
    return counts


def greedy(left: np.ndarray, window: int) -> list[tuple[list[int], int]]:
    """Sequences for the lengths that ``left`` still counts: the longest first, then the longest that fits."""
    plan = []
    lengths = np.flatnonzero(left).tolist()
    while lengths:
        taken: dict[int, int] = {}
        pieces, space = [], window
        open_lengths = list(lengths)
        while open_lengths and (k := bisect_right(open_lengths, space)):
            length = open_lengths[k - 1]
            pieces.append(length)
            taken[length] = taken.get(length, 0) + 1
            space -= length
            if taken[length] == left[length]:
                open_lengths.pop(k - 1)
        times = min(int(left[x]) // n for x, n in taken.items())
        for x, n in taken.items():
            left[x] -= times * n
        lengths = [x for x in lengths if left[x]]
        plan.append((pieces, times))
    return plan


def packing_plan(histogram: np.ndarray, window: int) -> list[tuple[list[int], int]]:
    """Which lengths share a sequence and how many such sequences there are; uses up ``histogram`` exactly."""
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    mixes = combinations(np.flatnonzero(left), window)
    counts = np.rint(solve(mixes, left)).astype(np.int64)
    plan = []
    for k in np.argsort(-counts, kind="stable"):
        if not counts[k]:
            break
        pieces = [int(x) for x in mixes[k] if x]
        times = min(int(counts[k]), *(int(left[x]) // pieces.count(x) for x in pieces))
        if times:
            for x in pieces:
                left[x] -= times
            plan.append((pieces, times))
    return plan + greedy(left, window)


def placed(pieces: DataFrame, window: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` in it.

    ``pieces`` is a written table with ``length`` (between 1 and ``window``) and ``_piece``, a number of its own for each
    row; other columns come along. Only the histogram of lengths, at most ``window`` rows, reaches the driver.
    """
    histogram = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    slots: dict[int, list[tuple[int, int, int]]] = {}
    used, sequence = np.zeros(window + 1, np.int64), 0
    for lengths, times in packing_plan(histogram, window):
        offset = 0
        for x in lengths:
            slots.setdefault(x, []).append((int(used[x]), sequence, offset))
            used[x] += times
            offset += x
        sequence += times
    tables = {x: np.array(rows, np.int64) for x, rows in slots.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lengths, ranks = b.column(1).to_numpy(), b.column(2).to_numpy()
            place = np.zeros((len(ranks), 2), np.int64)
            for x in np.unique(lengths):
                own, slot = lengths == x, tables[int(x)]
                row = slot[np.searchsorted(slot[:, 0], ranks[own], side="right") - 1]
                place[own] = np.stack([row[:, 1] + ranks[own] - row[:, 0], row[:, 2]], axis=1)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(place[:, 0]), pa.array(place[:, 1])],
                                             ["_piece", "sequence_id", "offset"])

    # Only keys and lengths are ranked, so the ids of a piece travel once and never through Python.
    places = numbered(pieces.select("_piece", "length"), ["length"], "_piece").select("_piece", "length", "_rank") \
        .mapInArrow(run, "_piece long, sequence_id long, offset long")
    return pieces.drop("sequence_id", "offset").join(places, "_piece").drop("_piece")


def token_pieces(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Every document's ids, ending with ``end_id``, cut into pieces of at most ``window`` ids.

    ``ids`` holds a piece's ids as little-endian unsigned 32-bit integers. Null texts are empty, so they have one id.
    """
    ids = encoded(docs, tokenizer, spaced=True, end_id=end_id).withColumn(
        "doc_tokens", (F.length("ids") / 4).cast("long"))
    cut = ids.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1,
                                               F.lit(window).cast("long"))).alias("start"))
    length = F.least(F.col("doc_tokens") - F.col("start"), F.lit(window).cast("long"))
    return cut.select("doc_id", "start", length.alias("length"), "doc_tokens",
                      F.col("ids").substr((F.col("start") * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"))


def packed(docs: DataFrame, tokenizer: str, window: int = 1024, with_ids: bool = True) -> DataFrame:
    """The pieces of every row of ``docs`` with their place in a sequence.

    Columns: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids_crc32``, ``sequence_id``, ``offset`` and, unless
    switched off, ``ids``. Rows with a null or repeated ``doc_id`` are packed like any other. An empty
    table gives an empty result.
    """
    pieces = token_pieces(docs, tokenizer, window).withColumn("ids_crc32", F.crc32("ids"))
    kept = pieces if with_ids else pieces.drop("ids")
    return placed(staged(kept.withColumn("_piece", F.monotonically_increasing_id()), "token-pieces"), window)


def sequences(pieces: DataFrame, window: int = 1024, pad_id: int = 0) -> DataFrame:
    """``sequence_id`` and ``ids`` of every sequence of ``packed``, padded to ``window`` ids."""
    joined = F.aggregate(F.array_sort(F.collect_list(F.struct("offset", "ids"))), F.lit(b""),
                         lambda a, x: F.concat(a, x["ids"]))
    rows = pieces.groupBy("sequence_id").agg(joined.alias("ids"))
    padding = F.lit(np.full(window, pad_id, "<u4").tobytes())
    return rows.select("sequence_id", F.concat("ids", F.substring(padding, F.lit(1), F.lit(4 * window) - F.length("ids")))
                       .alias("ids"))


def packed_documents(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Every document cut and packed into sequences of 1024 tokens."""
    found = packed(table(spark, location, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers),
                   with_ids=False)
    return found.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
