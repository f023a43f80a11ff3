"""A Merkle manifest of a corpus: one root digest that vouches for every document, and proofs to check any of them.

Each document is a leaf. The leaves of one source, by ascending id, form a tree: every three neighbours become the
digest of their digests until one is left. The sources' digests form the last tree in the same way. Its top is the root.

The manifest is a store of records, each of which maps a digest to its children. A proof is found by descent: from the
root down, the digits of the leaf's rank say which child to follow, the others are collected, and the finished path is
turned around. Trees are stored and descended in subtrees of seven levels, so a task never holds more than 2187
nodes of a tree, however many documents a source has.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from possum.llm.common import in_order, staged

RUN, LEVELS = 3, 7
WIDTH = RUN ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def leaf_digest(**replaced: Column) -> Column:
    """The digest of a document: each field's length in bytes, a colon and its value, or a hyphen for null.

    A keyword replaces the column of that name.
    """
    values = [replaced.get(name, F.col(name)).cast("string") for name in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def subtree(digests: list[str], levels: int) -> tuple[str, dict[str, list[str]]]:
    """The top over ``digests`` after ``levels`` levels, and the children of every digest on the way."""
    records = {}
    for _ in range(levels):
        runs = [digests[i:i + RUN] for i in range(0, len(digests), RUN)]
        digests = [sha256("".join(run).encode()).hexdigest() for run in runs]
        records.update(zip(digests, runs))
    return digests[0], records


def height(nodes: int) -> int:
    """How many levels bring ``nodes`` nodes down to one."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // RUN), levels + 1
    return levels


def _store(nodes: DataFrame) -> DataFrame:
    """Digest-to-children records of the lowest seven levels over ``nodes`` (``_tree``, ``_rank``, ``_digest``).

    ``_sub`` numbers the subtrees of a tree. The record without children names a subtree's top.
    """
    sizes = nodes.groupBy("_tree").agg(F.count(F.lit(1)).alias("_size"))

    def run(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        tree, sub, size = (k.as_py() for k in key)
        top, records = subtree(group.sort_by("_rank")["_digest"].to_pylist(), LEVELS if size > WIDTH else height(size))
        return pa.table({"_tree": pa.array([tree] * (len(records) + 1), pa.string()),
                         "_sub": pa.array([sub] * (len(records) + 1), pa.int64()),
                         "_digest": pa.array([top, *records], pa.string()),
                         "_children": pa.array([None, *records.values()], pa.list_(pa.string()))})

    placed = nodes.select("_tree", "_rank", "_digest").join(sizes, "_tree")
    return staged(placed.groupBy("_tree", F.floor(F.col("_rank") / WIDTH).alias("_sub"), "_size").applyInArrow(
        run, "_tree string, _sub long, _digest string, _children array<string>"), "manifest-records")


def descend(top: str, records: dict[str, list[str]], rank: int, levels: int) -> list[tuple[str, str]]:
    """What stands before and after the chosen child on each level, from the leaf up."""
    path, node = [], top
    for level in reversed(range(levels)):
        children, digit = records[node], rank // RUN ** level % RUN
        path.append(("".join(children[:digit]), "".join(children[digit + 1:])))
        node = children[digit]
    return path[::-1]


def _descended(nodes: DataFrame, store: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with ``subroot`` and ``path``, their way to the root.

    ``above`` holds both for the top of each subtree (``_tree``, ``_sub``).
    """
    upper = above.select("_tree", "_sub", F.lit(None).cast("string").alias("_digest"),
                         F.lit(None).cast("array<string>").alias("_children"), "subroot", "path")
    known = store.withColumns({"subroot": F.lit(None).cast("string"), "path": F.lit(None).cast(PATH)}).unionByName(upper)
    requests = nodes.withColumn("_sub", F.floor(F.col("_rank") / WIDTH))
    kept = [f for f in requests.schema.fields if f.name != "_sub"]
    names = [f.name for f in kept]

    def run(asked: pa.Table, found: pa.Table) -> pa.Table:
        records, top, up, subroot = {}, "", [], None
        for row in found.select(["_digest", "_children", "subroot", "path"]).to_pylist():
            if row["_children"] is not None:
                records[row["_digest"]] = row["_children"]
            elif row["_digest"] is not None:
                top = row["_digest"]
            else:
                subroot, up = row["subroot"], [(p["before"], p["after"]) for p in row["path"]]
        levels, node = 0, top
        while node in records:
            node, levels = records[node][0], levels + 1
        before, after, ends = [], [], [0]
        for rank in asked["_rank"].to_pylist():
            for left, right in descend(top, records, rank % WIDTH, levels) + up:
                before.append(left)
                after.append(right)
            ends.append(len(before))
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())],
                                           ["before", "after"])
        return asked.select(names).append_column("subroot", pa.array([subroot] * len(asked), pa.string())) \
            .append_column("path", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps))

    kind = T.StructType([*kept, T.StructField("subroot", T.StringType()),
                         T.StructField("path", PATH)])
    return requests.groupBy("_tree", "_sub").cogroup(known.groupBy("_tree", "_sub")).applyInArrow(run, kind)


def _tops(store: DataFrame) -> DataFrame:
    """The tops of a store's subtrees, which are the nodes of the levels above."""
    return store.where(F.col("_children").isNull()).select("_tree", F.col("_sub").alias("_rank"), "_digest")


def _grown(nodes: DataFrame) -> tuple[list[tuple[DataFrame, DataFrame]], DataFrame]:
    """The stores over ``nodes``, each with the nodes it stands on, the lowest first, and the one top of each tree."""
    bands = []
    while not bands or nodes.where("_rank > 0").head(1):
        bands.append((nodes, _store(nodes)))
        nodes = _tops(bands[-1][1])
    return bands, nodes


def with_proofs(leaves: DataFrame) -> DataFrame:
    """Every row of ``leaves`` with its proof.

    ``leaves`` has ``source``, ``doc_id`` and ``leaf``; other columns come along, except those whose names begin with
    an underscore or are given below. New columns: ``subroot`` (digest of the source), ``root`` and ``path``: for each
    level from the leaf up, the digests that stand before and after the node in its run. Documents without a source
    form a source of their own, before all others. Rows with a null id come first in their source; rows equal in id
    are ordered by digest, so any order of the input gives the same root. An empty table gives an empty result.
    """
    own = leaves.select(*[c for c in leaves.columns if not c.startswith("_") and c not in ("subroot", "root", "path")])
    nodes = in_order(own.withColumns({"_digest": F.col("leaf"), "_tree": F.coalesce(
        F.concat(F.lit("="), F.col("source")), F.lit(""))}), "_tree", ["doc_id", "leaf"])
    bands, subroots = _grown(nodes)
    sources = in_order(subroots.select(F.lit("").alias("_tree"), F.col("_tree").alias("name"), "_digest"), "_tree", ["name"])
    upper_bands, root = _grown(sources)
    root = root.select("_digest").head()
    none = F.array().cast(PATH)
    above = upper_bands[-1][1].select("_tree", "_sub").distinct().select(
        "*", F.lit(None).cast("string").alias("subroot"), none.alias("path"))
    for below, store in reversed(upper_bands):
        paths = staged(_descended(below, store, above), "source-paths")
        above = paths.select("_tree", F.col("_rank").alias("_sub"), "subroot", "path")
    above = paths.select(F.col("name").alias("_tree"), F.lit(0).cast("long").alias("_sub"),
                         F.col("_digest").alias("subroot"), "path")
    for below, store in reversed(bands[1:]):
        above = staged(_descended(below, store, above), "subtree-paths").select(
            "_tree", F.col("_rank").alias("_sub"), "subroot", "path")
    found = _descended(nodes, bands[0][1], above)
    return found.select(*own.columns, "subroot", F.lit(root and root["_digest"]).cast("string").alias("root"), "path")


def folded(leaf: str, path: str = "path") -> Column:
    """The root that follows from a leaf digest and a proof; it equals the manifest's root if the document is whole."""
    return F.aggregate(path, F.col(leaf), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(path: str = "path") -> Column:
    """One digest for all the digests that a proof consists of."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
