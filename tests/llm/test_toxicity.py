"""The toxicity scores on made-up texts: accuracy on held-out documents, odd rows and the learning rule itself."""

import random

import numpy as np
import pytest

from possum.llm import toxicity

SCHEMA = "doc_id long, text string, score string, toxic string"
# Made-up words that stand for insults, so that no real ones are needed here.
BAD = ["grumbat", "snolk", "fizzwit", "durgle"]


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(4)
    out = []
    for i in range(3000):
        words = ["".join(rnd.choice("aeiklmnorst") for _ in range(rnd.randint(2, 4))) for _ in range(rnd.randint(5, 80))]
        toxic = rnd.random() < 0.12
        if toxic:
            words[rnd.randrange(len(words))] = rnd.choice(BAD).capitalize() + "!"
        out.append((i, " ".join(words), toxic))
    return out


def test_held_out_documents_are_told_apart(spark, rows):
    odd = [(None, f"A {BAD[0]}."), (5000, None), (5001, ""), (5002, "99 % ..."), (5003, "word " * 200_000 + BAD[1]), (7, BAD[2])]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t, _ in rows] + [(*r, None, None) for r in odd], SCHEMA)
    # Half of the toxic texts carry no label, as in practice; a null label says nothing.
    marks = [(i, int(t)) for i, _, t in rows if i % 2] + [(0, None), (None, 1), (1, int(rows[1][2]))]
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    weights = toxicity.trained(docs, labels)
    assert set(BAD) <= set(weights)
    got = toxicity.scored(docs, weights).withColumn("held_out", toxicity.held_out()).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in got)
    truth = {i: t for i, _, t in rows}
    held = [r for r in got if r["held_out"] and r["doc_id"] in truth and r["doc_id"] != 7]
    assert len(held) > 600
    assert np.mean([(r["score"] >= 0.3) == truth[r["doc_id"]] for r in held]) > 0.98
    score = {r["doc_id"]: r["score"] for r in got}
    assert score[5003] >= 0.3 > score[5000] == score[5001] == score[5002]
    assert next(r for r in got if r["doc_id"] is None)["held_out"]


def test_unlabelled_toxic_texts_do_not_teach_harmlessness():
    rnd = np.random.default_rng(1)
    hidden = rnd.random(5000) < 0.3
    toxic = np.r_[np.ones(500, bool), np.zeros(5000, bool)]
    speaks = np.r_[np.ones(500, bool), hidden]
    weights = toxicity.learned(toxic, np.r_[0, np.cumsum(speaks)], np.zeros(speaks.sum(), int), 1, prior=0.3)
    chance = 1 / (1 + np.exp(-weights[-1] - np.array([0, weights[0]])))
    assert chance[0] < 0.1 and chance[1] > 0.9


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None, None)], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.scored(docs, toxicity.trained(docs, labels)).count() == 1
    assert toxicity.scored(docs.limit(0), toxicity.trained(docs.limit(0), labels)).count() == 0
