"""Exact ranks, stratified splits, folds and ROC-AUC against brute-force Python versions."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from quarry.operators.ranking import rank_within, roc_auc, stratified_folds, stratified_split


def _frame(spark, n=503, seed=3):
    rnd = random.Random(seed)
    rows = [(f"s{i:05d}", 1 if rnd.random() < 0.17 else 0, rnd.choice(["a", "b", "c"])) for i in range(n)]
    rows += rows[:7]  # repeated rows, as in the raw tables
    return spark.createDataFrame(rows, "session_id string, target int, grp string"), rows


def test_rank_within_matches_sorting(spark):
    df, rows = _frame(spark)
    got = rank_within(df, ["grp"], ["session_id"], "rank", partitions=5).collect()
    for g in "abc":
        ids = sorted(r[0] for r in rows if r[2] == g)
        ranks = sorted((r.rank, r.session_id) for r in got if r.grp == g)
        assert [r for r, _ in ranks] == list(range(len(ids)))
        assert [s for _, s in ranks] == ids


def test_stratified_split_quotas_and_stability(spark):
    df, rows = _frame(spark)
    n = len(rows)
    first = stratified_split(df, ["target"], "session_id", 0.2, 42)
    val = first.where(F.col("split") == "validation")
    assert val.count() == math.ceil(0.2 * n - 1e-9)
    for t in (0, 1):
        nt = sum(1 for r in rows if r[1] == t)
        vt = val.where(F.col("target") == t).count()
        assert math.floor(0.2 * nt) <= vt <= math.ceil(0.2 * nt)
    again = stratified_split(df.repartition(7), ["target"], "session_id", 0.2, 42)
    assert sorted((r.session_id, r.split) for r in first.collect()) == \
        sorted((r.session_id, r.split) for r in again.collect())
    assert first.count() == n


def test_folds_match_round_robin_blocks(spark):
    df, rows = _frame(spark)
    got = stratified_folds(df, "target", ["session_id"], 2).collect()
    n0 = sum(1 for r in rows if r[1] == 0)
    for t in (0, 1):
        ids = sorted(r[0] for r in rows if r[1] == t)
        n = len(ids)
        take = math.ceil(n / 2) if t == 0 or n0 % 2 == 0 else n // 2
        want = sorted([(s, 1) for s in ids[:take]] + [(s, 2) for s in ids[take:]])
        assert sorted((r.session_id, r.fold) for r in got if r.target == t) == want


def _brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_with_ties(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randint(0, 1), float(rnd.randint(0, 30))) for _ in range(400)]
    df = spark.createDataFrame(pairs, "y int, s double")
    assert abs(roc_auc(df, "y", "s", partitions=4).first().auc - _brute_auc(pairs)) < 1e-12
    small = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, s double")
    assert roc_auc(small, "y", "s").first().auc == 0.875
    one_class = spark.createDataFrame([(1, 0.1), (1, 0.5)], "y int, s double")
    assert roc_auc(one_class, "y", "s").first().auc is None
