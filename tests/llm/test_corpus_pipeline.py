"""The corpus stages on small made-up documents whose ids are null or repeated."""

import random

import corpus_pipeline
from tests.llm.test_corpus_operators import sentence

SCHEMA = "doc_id long, text string"


def test_different_texts_without_an_own_id_stay(spark):
    rnd = random.Random(11)
    a, b, c, d, e = (sentence(rnd, 80) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (9, c), (3, e), (None, e)]
    found = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(((r.doc_id or 0, r.text) for r in found)) == sorted([(0, a), (0, b), (7, c), (7, d), (3, e)])


def test_only_the_leaked_text_of_an_id_goes(spark, tmp_path):
    rnd = random.Random(12)
    item, a, b, c, d = (sentence(rnd, 40) for _ in range(5))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"{a} {item}"), (None, b), (7, f"{c} {item}"), (7, d)]
    found = corpus_pipeline.decontamination(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert sorted(((r.doc_id or 0, r.text) for r in found)) == sorted([(0, b), (7, d)])


def test_all_stages_on_odd_rows(spark, tmp_path):
    """Nulls, empty texts, copies and columns that are named like the stages' own; every text is made up."""
    rnd = random.Random(13)
    item, shared = sentence(rnd, 40), sentence(rnd, 50)
    good = [sentence(rnd, 120).capitalize() + "." for _ in range(7)]
    texts = [good[0], good[1], good[1], f"{good[2]}\n\nAll rights reserved.\n\n{good[3]}", f"{good[4]}\n{shared}",
             f"{good[5]}\n{shared}", f"{good[6]} {item}", None, "", "one", sentence(rnd, 20_000)]
    names = ("_row", "_id", "_body", "_others", "starts", "n_words", "kept", "text_2", "label", "ids", "length")
    schema = "doc_id long, text string, n_chars int, " + ", ".join(f"`{n}` string" for n in names)
    rows = [(None if k == 5 else k, t, -1, *(f"{n}{k}" for n in names)) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "n_chars", *names]
    left = {r._row: r for r in docs.collect()}
    expected = {0: texts[0], 1: texts[1], 3: f"{good[2]}\n\n\n{good[3]}", 4: good[4], 5: good[5], 10: texts[10]}
    assert {f"_row{k}": t.split() for k, t in expected.items()} == {k: r.text.split() for k, r in left.items()}
    assert left["_row3"].text == expected[3]
    for k, r in left.items():
        assert r.n_chars == len(r.text) and all(r[n] == n + k[4:] for n in names)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == {0, 1, 3, 4, None, 10}
    assert sum(p.length for p in pieces) == sum(p.doc_tokens for p in pieces if p.start == 0)


def test_all_stages_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_near_duplicates_of_documents_without_other_columns(spark, tmp_path):
    """Made-up texts."""
    docs = spark.createDataFrame([(2, "a b c d e f"), (1, "a b c d e f"), (3, "g h i j k l")], "doc_id long, text string")
    found = corpus_pipeline.near_duplicates(spark, docs, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [(1, "a b c d e f"), (3, "g h i j k l")]
