"""Histories up to a moment, and the model of answers that learns from them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.models import answers
from quarry.operators.history import time_slices, with_earlier_totals
from quarry.plans import learning
from quarry.session import stored


def test_earlier_totals_equal_a_plain_loop(spark):
    rng = random.Random(11)
    rows = [(i, rng.choice([1, 1, 1, 1, 2, 3, None]), rng.choice("ab") if i % 9 else None, rng.randint(0, 40), rng.randint(0, 5)) for i in range(600)]
    rng.shuffle(rows)
    sliced = time_slices(spark.createDataFrame(rows, "id long, user long, kind string, time long, n int"), "user", "time", 7)
    # One user has most of the rows, so the ranges must cut them.
    assert sliced.where("user = 1").select("_slice").distinct().count() > 2
    for by in (["user"], ["user", "kind"]):
        places = [("user", "kind").index(x) + 1 for x in by]
        got = {r.id: (r.total, r.rows) for r in with_earlier_totals(sliced, by, "time", {"total": F.col("n"), "rows": F.lit(1)}).collect()}
        for row in rows:
            earlier = [x[4] for x in rows if x[3] < row[3] and all(x[p] == row[p] for p in places)]
            assert got[row[0]] == (sum(earlier), len(earlier))


def test_last_answers_by_time_then_row(spark):
    rows = [(i, user, time, before) for user, some in ((1, [(5, 0), (5, 0), (7, 2), (9, 3), (9, 3), (9, 3)]), (2, [(1, 0)])) for i, (time, before) in enumerate(some, 10 * user)]
    got = answers.last_answers(spark.createDataFrame(rows, "row_id long, user_id long, timestamp long, earlier_answers long"), 3)
    assert {r.row_id for r in got.where("held_out").collect()} == {14, 15}


def test_answer_model_learns_and_never_looks_ahead(spark, small_root, tmp_path):
    tables = learning.questions(spark, small_root), learning.lectures(spark, small_root)
    log = learning.interactions(spark, small_root)
    rows = stored(answers.last_answers(learning.answer_history(log, *tables)), "test-answers")
    model = answers.fit_answers(rows.where("not held_out"))
    scored = model.probability(rows.where("held_out"))
    assert rows.where("held_out").count() >= 2000
    assert answers.held_out_auc(scored).first()[0] > 0.65

    # The very last answers of all users are turned round: their own chances must stay as they were.
    last = rows.groupBy("user_id").agg(F.max("timestamp").alias("timestamp"))
    turned = stored(log.join(last, ["user_id", "timestamp"], "left_semi").where("content_type_id = 0").select("row_id"), "test-turned")
    flags = log.join(turned.withColumn("turned", F.lit(True)), "row_id", "left")
    other = flags.withColumn("answered_correctly", F.when(F.col("turned"), 1 - F.col("answered_correctly")).otherwise(F.col("answered_correctly")).cast("byte")).drop("turned")
    again = answers.last_answers(learning.answer_history(other, *tables)).where("held_out")
    before = {r.row_id: r.probability for r in scored.collect()}
    assert {r.row_id: r.probability for r in model.probability(again).collect()} == before

    model.save(str(tmp_path / "model"))
    loaded = answers.AnswerModel.load(spark, str(tmp_path / "model"))
    assert {r.row_id: r.probability for r in loaded.probability(rows.where("held_out")).collect()} == before
    unknown = {x: F.lit(None).cast("long") for x in ("part", "part_answers", "part_correct", "watched_before", "prior_question_elapsed_time")}
    unseen = rows.where("held_out").limit(3).withColumns({"content_id": F.lit(-5).cast("short"), **unknown})
    assert all(0 < r.probability < 1 for r in loaded.probability(unseen).collect())
