"""Scoring texts for toxicity after learning from confirmed toxic examples and unlabelled text.

Few texts are ever confirmed as toxic, and those without a label may be toxic too. Non-negative positive-unlabelled
learning allows for that: the risk of calling unlabelled texts harmless is corrected by the share of toxic texts among
them (the class prior), and the corrected part is kept from falling below zero, where a model would only learn
its examples by heart. The model is linear over the words that a text contains.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.llm.common import staged, table

WORD = re.compile(r"[^\W\d_]+")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether nothing is learned from a document: a quarter of the ids, and documents without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(True))


def words(text: str | None) -> set[str]:
    """The words of a text without case, digits and punctuation; each counts once, however long the text is."""
    return set(WORD.findall((text or "").lower()))


def examples(docs: DataFrame, labels: DataFrame, confirmed: int, unlabelled: int) -> DataFrame:
    """Texts to learn from: ``toxic`` (confirmed, or else unlabelled) and ``text``, as a written table.

    Ids are picked by hash, at most ``confirmed`` toxic and ``unlabelled`` others, so only that many are broadcast and
    only their texts are read. An id that several documents share gives one text.
    """
    def picked(ids: DataFrame, most: int, toxic: bool) -> DataFrame:
        return ids.where(~held_out()).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) \
            .withColumn("toxic", F.lit(toxic))

    picks = picked(labels.where("toxic = 1"), confirmed, True).unionByName(picked(docs, unlabelled, False))
    found = docs.select("doc_id", "text").join(F.broadcast(picks), "doc_id").groupBy("doc_id", "toxic").agg(
        F.min("text").alias("text"))
    # Copies of a text are one example.
    return staged(found.select("toxic", "text").distinct(), "toxicity-examples")


def vocabulary(found: DataFrame, least: int = 5, lift: float = 3.0, most: int = 20_000) -> list[str]:
    """Words that set confirmed examples apart, at most ``most``.

    At least ``least`` confirmed examples contain them, and ``lift`` times the share of those without a label.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for toxic, text in zip(*b.columns):
                own = sorted(words(text.as_py()))
                yield pa.RecordBatch.from_arrays([pa.array([toxic.as_py()] * len(own), pa.bool_()), pa.array(own, pa.string())],
                                                 ["toxic", "word"])

    sizes = {r["toxic"]: r["count"] for r in found.groupBy("toxic").count().collect()}
    toxic = F.count(F.when(F.col("toxic"), 1))
    counts = found.select("toxic", "text").mapInArrow(run, "toxic boolean, word string").groupBy("word").agg(
        toxic.alias("toxic"), (F.count(F.lit(1)) - toxic).alias("other"))
    apart = F.col("toxic") * sizes.get(False, 0) >= lift * F.col("other") * sizes.get(True, 0)
    rows = counts.where((F.col("toxic") >= least) & apart).orderBy(F.desc("toxic"), "word").limit(most).collect()
    return [r["word"] for r in rows]


def learned(toxic: np.ndarray, ends: np.ndarray, at: np.ndarray, size: int, prior: float, steps: int = 400,
            rate: float = 0.05, decay: float = 3e-4) -> np.ndarray:
    """Weights of ``size`` words and, last, the offset, by non-negative positive-unlabelled learning.

    Text i contains the words ``at[ends[i]:ends[i + 1]]``. The loss is logistic.
    """
    rows = np.repeat(np.arange(len(toxic)), np.diff(ends))
    share = np.where(toxic, prior / max(1, toxic.sum()), 1 / max(1, (~toxic).sum()))
    weights, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        margin = np.bincount(rows, weights[at], len(toxic)) + weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        harmless = np.logaddexp(0, margin)
        # The risk of calling all harmless, less the part that the toxic texts among them account for.
        rest = share[~toxic] @ harmless[~toxic] - share[toxic] @ harmless[toxic]
        if rest >= 0:
            pull = np.where(toxic, share * (chance - 1) - share * chance, share * chance)
        else:
            pull = np.where(toxic, share * chance, -share * chance)
        slope = np.append(np.bincount(at, pull[rows], size), pull.sum())
        slope[:-1] += decay * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def trained(docs: DataFrame, labels: DataFrame, confirmed: int = 4000, unlabelled: int = 16_000,
            prior: float | None = None) -> dict[str, float]:
    """The weight of each word, and under the empty word the offset.

    ``prior`` is the share of toxic texts; by default that among all labels outside the held-out part. Without a
    confirmed example no word weighs anything.
    """
    if prior is None:
        prior = labels.where(~held_out()).agg(F.avg(F.col("toxic").cast("double"))).head()[0]
    prior = min(max(prior or 0.0, 1e-4), 0.5)
    found = examples(docs, labels, confirmed, unlabelled)
    known = vocabulary(found)
    place = {w: i for i, w in enumerate(known)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = [sorted(place[w] for w in words(t.as_py()) & place.keys()) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(at, pa.list_(pa.int32()))], ["toxic", "at"])

    rows = found.select("toxic", "text").mapInArrow(run, "toxic boolean, at array<int>").toArrow()
    if not known or not len(rows):
        return {"": float(np.log(prior / (1 - prior)))}
    at = rows["at"].combine_chunks()
    weights = learned(rows["toxic"].to_numpy(), at.offsets.to_numpy(), at.values.to_numpy(), len(known), prior)
    return dict(zip([*known, ""], weights.tolist()))


def scored(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher if likelier toxic) of every row; null and empty texts get the offset's."""
    offset, known = weights[""], {w: x for w, x in weights.items() if w}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sums = np.array([sum(known[w] for w in known.keys() & words(t.as_py())) for t in b.column(1)], float)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(1 / (1 + np.exp(-np.clip(sums + offset, -500, 500))))],
                                             ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, location: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity of every document, learned from ``labels``."""
    docs = table(spark, location, "documents")
    found = scored(docs, trained(docs, table(spark, location, "labels")))
    return found.select("doc_id", held_out().alias("held_out"), "score",
                        (F.col("score") >= threshold).cast("int").alias("predicted"))
