"""Toxicity scores of small texts that are made up for these tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martforge.llm import toxicity

INSULTS = ("grobbel", "snarkle", "vrutch")


def texts(count, seed):
    """Invented prose; every third text holds an invented insult with a changing ending."""
    rng = random.Random(seed)
    for i in range(count):
        words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 4))) for _ in range(rng.randint(5, 60))]
        if i % 3 == 0:
            words[rng.randrange(len(words))] = rng.choice(INSULTS) + rng.choice(["", "s", "ed", "ing"])
        yield i, " ".join(words), ("en", "de", None)[i % 9 // 3], int(i % 3 == 0)


def test_held_out_insults_are_found(spark):
    table = spark.createDataFrame(list(texts(900, 1)), "doc_id long, text string, lang string, label int").withColumn("parts", F.lit("x"))
    model = toxicity.fit_toxicity(table.where("doc_id < 600"))
    found = table.where("doc_id >= 600").select("label", model.score(F.col("text")).alias("score")).collect()
    right = [(row.score >= toxicity.THRESHOLD) == bool(row.label) for row in found]
    assert all(0 <= row.score <= 1 for row in found) and np.mean(right) > 0.95

    assert set(model.thresholds) <= {"en", "de"}
    odd = spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "... !", "xx"), (4, "bad cab " * 60000 + "grobbels", "en")],
                                "doc_id long, text string, lang string")
    rows = {row.doc_id: row for row in odd.select("doc_id", model.score(F.col("text")).alias("score"),
                                                  model.threshold(F.col("lang")).alias("least")).collect()}
    assert rows[1].score == rows[2].score == rows[3].score < toxicity.THRESHOLD < rows[4].score
    assert rows[1].least == rows[3].least == toxicity.THRESHOLD


def test_without_both_labels_nothing_is_toxic(spark):
    table = spark.createDataFrame([("a b", None, 0), ("c", "en", None), (None, "en", 1)], "text string, lang string, label int")
    for labelled in (table, table.limit(0)):
        model = toxicity.fit_toxicity(labelled)
        assert {row[0] for row in table.select(model.score(F.col("text"))).collect()} == {0.0}


def test_best_threshold_lies_between_scores():
    assert toxicity.best_threshold(np.array([3.0, 1.0, 0.0]), np.array([1.0, 0.0, 0.0])) == pytest.approx(2)
    assert toxicity.best_threshold(np.array([2.0, 2.0, 0.0]), np.array([1.0, 0.0, 0.0])) == pytest.approx(1)


def test_filters_do_not_see_two_texts_at_once():
    random_ = np.random.default_rng(0)
    net = toxicity.Network(np.arange(9, dtype=np.uint32), random_.standard_normal((9, toxicity.DIMENSIONS)).astype(np.float32),
                           [random_.standard_normal((w, toxicity.DIMENSIONS, toxicity.FILTERS)).astype(np.float32) for w in toxicity.WIDTHS])
    net.vectors[0] = 0
    net.output[:] = 1
    rows = random_.integers(0, 9, (12, 5))
    together = net.score(rows, np.array([0, 5, 5, 12]))
    alone = [net.score(rows[a:b], np.array([0, b - a]))[0] for a, b in ((0, 5), (5, 5), (5, 12))]
    assert np.allclose(together, alone, atol=1e-4)
