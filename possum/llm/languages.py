"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed groups of two and three letters' bytes, weighted by TF-IDF and
normalised. Each language has several centroids, since its texts differ in kind; a text gets the language of the centroid
with the largest cosine. A text farther from its centroid than nearly all training texts of that
language is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from possum.llm.common import table

SIZE = 4096
UNKNOWN = "und"
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def counts(text: str) -> np.ndarray:
    """Hashed counts of the groups of two and three bytes in the lower-case letters of ``text``."""
    line = b" " + b" ".join(text.lower().encode().translate(_LETTERS).split()) + b" "
    found = np.zeros(SIZE, np.int64)
    for at in range(0, len(line), 1 << 20):
        a = np.frombuffer(line[at:at + (1 << 20) + 2], np.uint8).astype(np.uint32)
        pairs = a[:-1] << 8 | a[1:]
        for groups in (pairs, (a[:-2] << 16 | pairs[1:]) + np.uint32(1 << 24)):
            found += np.bincount((groups * np.uint32(2654435761)) >> np.uint32(20), minlength=SIZE)
    return found


@dataclass(frozen=True)
class Centroids:
    """A fitted classifier; small enough to travel with each task."""

    weights: np.ndarray
    centres: np.ndarray
    langs: list[str]
    least: np.ndarray

    def vectors(self, texts: list[str]) -> np.ndarray:
        rows = np.log1p(np.array([counts(t) for t in texts], np.float32).reshape(-1, SIZE)) * self.weights
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and whether it is close enough, per text."""
        near = self.vectors(texts) @ self.centres.T
        best = near.argmax(axis=1)
        score = np.clip(near[np.arange(len(texts)), best], 0, 1)
        return [self.langs[k] for k in best], score, score >= self.least[best]


def _clusters(rows: np.ndarray, k: int, rounds: int = 20) -> np.ndarray:
    """Centres of ``rows`` by k-means on the unit sphere, started from rows far apart."""
    centres = rows[:1]
    for _ in range(min(k, len(rows)) - 1):
        centres = np.concatenate((centres, rows[[(rows @ centres.T).max(axis=1).argmin()]]))
    for _ in range(rounds):
        own = (rows @ centres.T).argmax(axis=1)
        sums = np.array([rows[own == c].sum(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def fit(labelled: DataFrame, sample: int = 500, centroids: int = 4, rejected: float = 0.002, most: int = 8000) -> Centroids:
    """A classifier from ``labelled`` (``doc_id``, ``text``, ``lang``).

    It learns from at most ``sample`` documents per language, picked by a hash of their id, and from at most ``most`` in
    all, which many languages share evenly. An id that several documents of a language share gives one text. Document
    frequencies come from the same sample. ``rejected`` is the share of a language's training texts that its distance limit leaves out.
    Rows without text, letters or language are passed over.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = usable.select("doc_id", "lang").where("doc_id is not null").withColumn("_n", F.row_number().over(order)) \
        .where(F.col("_n") <= sample).orderBy("_n", "lang", "doc_id").limit(most).select("doc_id", "lang").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [counts(t.as_py()).astype("<u4").tobytes() for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(rows, pa.binary())], ["lang", "counts"])

    # At most ``most`` ids are broadcast, so only the texts of the sample are moved.
    texts = usable.select("doc_id", "lang", "text").join(F.broadcast(picked), ["doc_id", "lang"]).groupBy("doc_id", "lang").agg(
        F.min("text").alias("text"))
    rows = texts.select(F.col("lang").cast("string"), F.col("text").cast("string")).mapInArrow(
        run, "lang string, counts binary").toArrow()
    langs = np.array(rows.column("lang").to_pylist(), object)
    seen = np.array([np.frombuffer(x.as_py(), "<u4") for x in rows.column("counts")], np.float32).reshape(-1, SIZE)
    if not len(seen):
        return Centroids(np.ones(SIZE, np.float32), np.zeros((1, SIZE), np.float32), [UNKNOWN], np.zeros(1))
    weights = (np.log((1 + len(seen)) / (1 + (seen > 0).sum(axis=0))) + 0.1).astype(np.float32)
    vectors = np.log1p(seen) * weights
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    centres, names, least = [], [], []
    for lang in sorted(set(langs)):
        own = vectors[langs == lang]
        own = own[np.lexsort(own.T[:8])]
        found = _clusters(own, centroids)
        centres.append(found)
        names += [lang] * len(found)
        least += [float(np.quantile((own @ found.T).max(axis=1), rejected))] * len(found)
    return Centroids(weights, np.concatenate(centres).astype(np.float32), names, np.array(least))


def identified(docs: DataFrame, model: Centroids) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``accepted`` of every row of ``docs``.

    Null texts and texts without a letter are ``und`` with score 0. A text too far from all centroids keeps
    the nearest language and is not accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                b = whole.slice(at, 500)
                texts = [t if known else None for t, known in zip(b.column(1).to_pylist(), b.column(2).to_pylist())]
                langs, scores, near = shared.value.predict([t or "" for t in texts])
                known = np.array([t is not None for t in texts])
                yield pa.RecordBatch.from_arrays([
                    b.column(0), pa.array([x if t is not None else UNKNOWN for x, t in zip(langs, texts)], pa.string()),
                    pa.array(np.where(known, scores, 0).astype(float)), pa.array(near & known)],
                    ["doc_id", "lang_pred", "score", "accepted"])

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"),
                       F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("known")).mapInArrow(
        run, "doc_id long, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them; ``held_out`` marks the others.

    Nothing is learnt from documents without an id, so they are held out too.
    """
    docs = table(spark, location, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))
    found = identified(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
