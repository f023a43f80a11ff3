"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it wrote and returns a table; all but the last return the
columns of ``documents``. Where a stage changes ``text``, it counts ``n_chars`` again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.llm import packing, quality, repeats, simhash, tiling
from possum.llm.common import brought_back, keyed, set_apart, staged, table
from possum.llm.tokens import tokenizer_file


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``, and ``n_chars`` counted again if there is such a column."""
    found = brought_back(changed, docs)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject, and failing lines from the others."""
    found = quality.cleaned(set_apart(docs)).where("kept")
    return _with_text(docs, found.withColumn("text", F.col("clean_text")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, the one with the smallest id; ids may be null or repeated."""
    # The key is written before it is used, so that every later read of a row finds the same one.
    rows = staged(set_apart(docs).withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", "_row")
    stays = groups.withColumnRenamed("doc_id", "_row").join(rows.select("_row", F.col("doc_id").alias("id")), "_row") \
        .groupBy("component_id").agg(F.min(first).alias("first")).select("first._row")
    return brought_back(rows.join(stays, "_row"), docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 35 words and more that occur more than once; documents left without a word go."""
    found = repeats.without_repeats(set_apart(docs))
    return _with_text(docs, found.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    found = tiling.leaks(docs, table(spark, sf_dir, "benchmark"))
    leaked = found.select(F.coalesce("doc_id", F.lit(-(2 ** 63)).cast("long")).alias("_id"), "_body").distinct()
    return brought_back(keyed(set_apart(docs)).join(leaked, ["_id", "_body"], "left_anti"), docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in pieces, each with its place in a sequence of 1024 tokens."""
    return packing.packed(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", decontamination),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table under ``sf_dir``; every stage's result is written and read back."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
