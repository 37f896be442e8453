"""Invariants of the model queries (fits are random, so results are checked by laws)."""

import math
import os
import re

import numpy as np
import pytest

from tessera.plans import music, network_models, spam


def test_negative_sample_laws(spark, data01):
    neg = music.negative_artist_sample(spark, data01)
    pairs = music.user_artist_totals(spark, data01)
    assert neg.join(pairs, ["user_id", "artist_id"]).count() == 0
    p = pairs.groupBy("user_id").count().withColumnRenamed("count", "p")
    n = neg.groupBy("user_id").count().withColumnRenamed("count", "n")
    assert n.join(p, "user_id").where("n > p").count() == 0
    n_items = pairs.select("artist_id").distinct().count()
    expected = sum(r.p * (1 - r.p / n_items) for r in p.collect())
    assert abs(neg.count() - expected) <= 0.05 * expected


def test_negative_draws_of_large_tables_meet_their_items_in_more_tasks(spark, monkeypatch):
    pairs = spark.range(400).selectExpr("id % 40 AS user_id", "id DIV 4 AS artist_id")
    few = music.negative_sample(pairs, pairs, 400)
    monkeypatch.setattr(music, "ROWS_PER_TASK", 20)
    many = music.negative_sample(pairs, pairs, 400)
    assert sorted(many.collect()) == sorted(few.collect())
    assert re.search(r"hashpartitioning\(item_index#\d+L?, 20\)", many._jdf.queryExecution().toString())


def test_three_way_split(spark, data01):
    a = music.plays_split_three_way(spark, data01, seed=4)
    b = music.plays_split_three_way(spark, data01, seed=4)
    assert a.count() == music.canonical_plays(spark, data01).count()
    assert a.exceptAll(b).count() == 0
    shares = {r.part_name: r["count"] for r in a.groupBy("part_name").count().collect()}
    assert set(shares) == {"train", "validation", "test"}


def test_forest_kfold(spark, data01):
    rows = {r.fold: r for r in network_models.connection_forest_kfold(spark, data01).collect()}
    assert set(rows) == {0, 1, 2, 3, 4}
    assert math.isclose(rows[0].accuracy, sum(rows[k].accuracy for k in range(1, 5)) / 4, rel_tol=1e-12)
    assert rows[0].n_test == sum(rows[k].n_test for k in range(1, 5))


def test_spam_logistic_and_sweep(spark, data01):
    rows = spam.mail_spam_logistic(spark, data01).collect()
    assert [r.threshold for r in rows] == [0.5, 0.17]
    sweep = spam.mail_threshold_sweep(spark, data01).orderBy("threshold").collect()
    sizes = {r.tp + r.fp + r.tn + r.fn for r in sweep}
    assert len(sizes) == 1 and sizes == {rows[0].tp + rows[0].fp + rows[0].tn + rows[0].fn}
    predicted = [r.tp + r.fp for r in sweep]
    assert predicted == sorted(predicted, reverse=True)


def test_word_synonyms_unknown_word(spark, data01):
    with pytest.raises(spam.UnknownWord, match="zzzz-not-a-word"):
        spam.mail_word_synonyms(spark, data01, queries=["zzzz-not-a-word"])
