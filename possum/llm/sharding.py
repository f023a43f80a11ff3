"""Balanced label propagation: linked documents move to a common shard while shards stay even.

Documents that share a hub (here: the same text) are linked. Linked documents start on shards dealt
by hash. In each round every document looks where the documents it is linked to lie and wants to move to
the shard that holds most of them. A shard takes no more than it has room for. Rounds go on while
they cut fewer links. Documents without links then fill the shards up, so that the numbers of rows differ
by at most one.

A round counts each hub's documents by shard and adds these counts up per document. Links are never written out as
pairs, and a hub with a third of all documents costs one partially aggregated count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.llm.common import numbered, staged, table


def _best(votes: list[Column], allowed: list[Column], spin: Column) -> Column:
    """The allowed shard with most votes; ``spin`` picks the same one of equals for linked documents."""
    n = len(votes)
    choices = F.array(*[F.when(ok & (v > 0), F.struct(v.alias("v"), F.pmod(spin + s, F.lit(n)).alias("r"),
                                                     F.lit(s).alias("s"))) for s, (v, ok) in enumerate(zip(votes, allowed))])
    return F.array_max(choices)["s"]


def propagated(members: DataFrame, shards: int, capacity: list[int]) -> DataFrame:
    """``node`` and ``shard`` of every node in ``members`` (``node``, ``hub``), few links between shards.

    Shards may end a little above their ``capacity``, since documents are admitted by hash.
    """
    labels = staged(members.select("node").distinct().withColumn(
        "shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")), "shard-labels")
    best, least = labels, None
    turn = 0
    while True:
        turn += 1
        placed = members.join(labels, "node")
        hubs = staged(placed.groupBy("hub").agg(*[
            F.count(F.when(F.col("shard") == s, 1)).alias(f"n{s}") for s in range(shards)]), "shard-votes")
        total = sum((F.col(f"n{s}") for s in range(shards)), F.lit(0).cast("long"))
        together = sum((F.col(f"n{s}") * F.col(f"n{s}") for s in range(shards)), F.lit(0).cast("long"))
        cut = hubs.agg(F.coalesce(F.sum((total * total - together).cast("decimal(38,0)")), F.lit(0))).first()[0]
        if least is not None and cut >= least:
            return best
        best, least = labels, cut
        if not cut:
            return best
        held = {r["shard"]: r["count"] for r in labels.groupBy("shard").count().collect()}
        room = [max(0, capacity[s] - held.get(s, 0)) for s in range(shards)]
        votes = members.join(hubs, "hub").groupBy("node").agg(
            F.min("hub").alias("hub"), *[F.sum(f"n{s}").alias(f"n{s}") for s in range(shards)]).join(labels, "node")
        wish = _best([F.col(f"n{s}") for s in range(shards)],
                     [F.lit(room[s] > 0) | (F.col("shard") == s) for s in range(shards)],
                     F.xxhash64("hub", F.lit(turn)))
        wishes = staged(votes.select("node", "shard", wish.alias("wish")), "shard-wishes")
        asked = {r["wish"]: r["count"] for r in wishes.where("wish != shard").groupBy("wish").count().collect()}
        admitted = F.lit(False)
        for s, n in asked.items():
            share = min(1.0, room[s] / n)
            lot = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1_000_000)) < int(share * 1_000_000)
            admitted = admitted | ((F.col("wish") == s) & lot)
        labels = staged(wishes.select("node", F.when(admitted, F.col("wish")).otherwise(F.col("shard")).alias("shard")),
                        "shard-labels")


def balanced_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` columns ``doc_id``, ``size`` and ``text_crc32`` with the ``shard`` and ``slot`` of every row.

    Rows with equal texts are linked. Null texts are linked with each other, and so are empty ones. The
    numbers of rows of two shards differ by at most one. ``slot`` counts the rows of a shard from 0. Repeated rows
    are rows of their own.
    """
    text = F.col("text").cast("string")
    rows = staged(docs.select(
        F.monotonically_increasing_id().alias("node"), F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.coalesce(F.md5(text), F.lit("")).alias("hub")), "shard-rows")
    total = rows.count()
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    shared = rows.groupBy("hub").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hub")
    members = staged(rows.select("node", "hub").join(shared, "hub"), "shard-members")
    labels = propagated(members, shards, capacity)

    # Rows without links have group ``shards``. They, and what a shard holds too much, fill the gaps.
    grouped = staged(rows.drop("hub").join(labels, "node", "left").withColumn(
        "group", F.coalesce("shard", F.lit(shards))).drop("shard"), "shard-groups")
    held = {r["group"]: r["count"] for r in grouped.groupBy("group").count().collect()}
    spare, gap = F.col("_rank"), 0
    offset, extra = F.lit(0), held.get(shards, 0)
    for s in range(shards):
        offset = F.when(F.col("group") == s, F.lit(extra - capacity[s])).otherwise(offset)
        extra += max(0, held.get(s, 0) - capacity[s])
    spare = F.col("_rank") + offset
    stays = F.lit(False)
    shard, slot = F.lit(None).cast("int"), F.lit(None).cast("long")
    for s in range(shards):
        own, free = held.get(s, 0), max(0, capacity[s] - held.get(s, 0))
        stays = stays | ((F.col("group") == s) & (F.col("_rank") < capacity[s]))
        fills = (spare >= gap) & (spare < gap + free)
        shard = F.when(fills, F.lit(s)).otherwise(shard)
        slot = F.when(fills, spare - gap + own).otherwise(slot)
        gap += free
    return numbered(grouped, ["group"], "node").select(
        "doc_id", "size", "text_crc32", F.when(stays, F.col("group")).otherwise(shard).cast("int").alias("shard"),
        F.when(stays, F.col("_rank")).otherwise(slot).cast("long").alias("slot"))


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Every document on one of 8 shards, copies together, with numbers of rows at most one apart."""
    return balanced_shards(table(spark, location, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
