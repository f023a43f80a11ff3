"""The Merkle manifest against a plain recursive version, on made-up documents with odd rows."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from possum.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, path string, _rank string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_tree(nodes):
    """The top over ``nodes`` and each one's siblings, level by level."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), list(nodes)
    while len(level) > 1:
        for i, p in enumerate(at):
            paths[i] += [level[j] for j in range(p // 3 * 3, min(len(level), p // 3 * 3 + 3)) if j != p]
        at = [p // 3 for p in at]
        level = [digest(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], paths


def plain(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, plain_leaf(row)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: plain_tree([x[2] for x in sorted(sources[s])]) for s in names}
    root, up = plain_tree([tops[s][0] for s in names])
    return sorted((leaf, tops[s][0], root, digest(*path, *up[k])) for k, s in enumerate(names)
                  for (_, _, leaf), path in zip(sorted(sources[s]), tops[s][1]))


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    out = [(i, "big", "en", 3, f"text\n{rnd.random()}") for i in range(5000)]
    out += [(10_000 + i, f"source {i % 9} é", None, i, "x" * i) for i in range(100)]
    out += [(20_000, None, None, None, None), (None, "big", "en", 1, "a"), (None, "big", "en", 1, "a"), (7, "big", "en", 0, ""),
            (7, "big", "en", 3, "again"), (20_001, "", "en", 9, "long " * 50_000), (20_002, "single", "de", 1, "b")]
    rnd.shuffle(out)
    return [(*r, "clash", "clash") for r in out]


def test_proofs_match_a_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("leaf", manifest.leaf_digest())
    found = manifest.with_proofs(docs)
    assert {"doc_id", "source", "lang", "text", "subroot", "root", "path"} <= set(found.columns)
    got = found.select("leaf", "subroot", "root", manifest.proof_digest(), manifest.folded("leaf")).collect()
    assert sorted(tuple(r[:4]) for r in got) == plain(rows)
    assert all(r[4] == r["root"] for r in got)


def test_changed_documents_do_not_verify(spark, rows):
    docs = spark.createDataFrame(rows[:300], SCHEMA).withColumns(
        {"leaf": manifest.leaf_digest(), "changed": manifest.leaf_digest(text=F.replace("text", F.lit("\n"), F.lit("")))})
    for r in manifest.with_proofs(docs).select("text", "root", manifest.folded("changed").alias("now")).collect():
        assert (r["now"] == r["root"]) == ("\n" not in (r["text"] or ""))


def test_small_and_empty_corpora(spark, rows):
    for some in (rows[:1], rows[:2]):
        docs = spark.createDataFrame(some, SCHEMA).withColumn("leaf", manifest.leaf_digest())
        got = manifest.with_proofs(docs).select("leaf", "subroot", "root", manifest.proof_digest()).collect()
        assert sorted(map(tuple, got)) == plain(some)
    none = spark.createDataFrame([], SCHEMA).withColumn("leaf", manifest.leaf_digest())
    assert manifest.with_proofs(none).count() == 0
