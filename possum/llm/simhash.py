"""SimHash near-duplicate groups through deletion-variant signatures.

A document's fingerprint has 64 bits; documents whose fingerprints differ in at most ``max_bits``
bits are linked, and linked documents form one group, transitively.

The fingerprint is cut into so few segments that in at least one of them two linked fingerprints
differ by at most one bit. With 4 bits and 3 segments, two segments need a tolerance of one bit and
the third none: differences of 2, 2 and 1 would already be 5. For a segment with tolerance, one
variant per bit is indexed with that bit deleted; two values one bit apart share the variant with
the differing bit gone. An equality join on the variants gives the candidates, and the whole
fingerprints are then compared.

Large variant groups are never expanded into pairs. A group is cut into blocks, each pair of blocks
is one unit of work, and a unit emits only the links of a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.llm.common import staged, table
from possum.plans.analytics import connected_labels

SEED = 42
BLOCK = 4096
PAIRWISE = 16


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """Signed 64-bit SimHash of the lower-cased word shingles of ``text``; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends.tolist()
    k = min(shingle, len(words))
    total, ones = len(words) - k + 1, np.zeros(64, np.int64)
    for at in range(0, total, 65536):
        to = min(total, at + 65536)
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED)
                           for a, b in zip(starts[at:to], ends[at + k - 1:to + k - 1])], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [fingerprint(t.as_py(), shingle) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")) \
        .mapInArrow(run, "doc_id long, fingerprint long")


def variants(value: Column, max_bits: int) -> Column:
    """Index keys of a fingerprint: two within ``max_bits`` bits share at least one."""
    segments = max_bits // 2 + 1
    tolerant = max_bits + 1 - segments
    width = -(-(64 + segments - tolerant) // segments)
    keys, shift = [], 0
    for s in range(segments):
        bits = min(width if s < tolerant else width - 1, 64 - shift) if s < segments - 1 else 64 - shift
        part = F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << bits) - 1))
        for gone in range(bits) if s < tolerant else [None]:
            kept = part if gone is None else part.bitwiseAND(F.lit(~(1 << gone)))
            keys.append(F.struct(F.lit(s * 64 + (0 if gone is None else gone)).alias("v"), kept.alias("k")))
        shift += bits
    return F.array(*keys)


def forest(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links of a spanning forest over the pairs of ``values`` (uint64) within ``max_bits`` bits."""
    links, rest, reached = [], values, []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
            continue
        at = reached.pop()
        near = np.bitwise_count(rest ^ at) <= max_bits
        if near.any():
            found = rest[near]
            links += [(int(at), int(x)) for x in found]
            reached += list(found)
            rest = rest[~near]
    return links


def _links_of_runs(runs: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Near pairs within runs of equal ``runs``: all pairs of short runs, a forest of longer ones."""
    cuts = np.flatnonzero(np.diff(runs)) + 1
    starts = np.concatenate(([0], cuts))
    sizes = np.diff(np.concatenate((starts, [len(runs)])))
    short = np.repeat(sizes <= PAIRWISE, sizes)
    left, right = [], []
    for step in range(1, PAIRWISE):
        a, b = values[:-step], values[step:]
        near = (runs[:-step] == runs[step:]) & short[step:] & (np.bitwise_count(a ^ b) <= max_bits)
        left.append(a[near])
        right.append(b[near])
    for k in np.flatnonzero(sizes > PAIRWISE):
        links = forest(np.unique(values[starts[k]:starts[k] + sizes[k]]), max_bits)
        if links:
            pairs = np.array(links, np.uint64)
            left.append(pairs[:, 0])
            right.append(pairs[:, 1])
    return np.concatenate(left), np.concatenate(right)


def links(values: DataFrame, max_bits: int) -> DataFrame:
    """``a``, ``b``: links that connect all distinct fingerprints within ``max_bits`` bits of each other."""
    index = values.select("fingerprint", F.explode(variants(F.col("fingerprint"), max_bits)).alias("key"))
    index = index.select("fingerprint", F.col("key.v").alias("v"), F.col("key.k").alias("k"))
    crowded = index.groupBy("v", "k").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("n") / BLOCK), F.lit(1)).cast("long")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    tiles = index.join(crowded, ["v", "k"], "left").withColumn("blocks", blocks).withColumn("own", own).select(
        "fingerprint", "v", "k", F.explode(F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
            lambda o: F.least("own", o) * F.col("blocks") + F.greatest("own", o))).alias("tile"))
    unit = F.xxhash64("v", "k", "tile").alias("unit")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_runs, open_values = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def batch(runs: np.ndarray, vals: np.ndarray) -> pa.RecordBatch:
            a, b = _links_of_runs(runs, vals, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for b in batches:
            runs = np.concatenate((open_runs, b.column(0).to_numpy()))
            vals = np.concatenate((open_values, b.column(1).to_numpy().view(np.uint64)))
            if not len(runs):
                continue
            last = int(np.searchsorted(runs, runs[-1]))
            if last:
                yield batch(runs[:last], vals[:last])
            open_runs, open_values = runs[last:], vals[last:]
        if len(open_runs):
            yield batch(open_runs, open_values)

    return tiles.select(unit, "fingerprint").repartition("unit").sortWithinPartitions("unit") \
        .mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest document id of the group. Null, empty and blank texts have
    fingerprint 0 and are linked like any other. Repeated rows come back as often as they went in,
    and a null id is never the smallest unless its group has no other.
    """
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = staged(links(firsts, max_bits), "fingerprint-links")
    edges = found.select(F.col("b").alias("node"), F.col("a").alias("attr")).unionByName(
        found.select(F.col("a").alias("node"), F.col("a").alias("attr"))).distinct()
    labels = connected_labels(edges.select("node").distinct(), edges)
    groups = firsts.join(labels, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label"))
    smallest = groups.groupBy("label").agg(F.min("first").alias("component_id"))
    return prints.join(groups.join(smallest, "label").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate group of every document: its fingerprint in hex and the group's smallest id."""
    found = near_duplicates(table(spark, location, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
