"""Enrichment joins: currency conversion, question parts and lecture history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe_rates(rates: DataFrame, date_col: Column) -> DataFrame:
    """(currency, rate date, close, proportion), one row per (currency, date)."""
    return (rates.select(F.col("currency").alias("_rcur"), date_col.alias("_rdate"),
                         F.col("close").alias("_close"), F.col("proportion").cast("double").alias("_prop"))
            .where(F.col("_rcur").isNotNull() & F.col("_rdate").isNotNull())
            .dropDuplicates(["_rcur", "_rdate"]))


def convert_currency(df: DataFrame, rates: DataFrame, amount: Column, currency: str, date: str,
                     out: str = "salary_rub", home: str = "RUB") -> DataFrame:
    """amount * close / proportion at the rate of (currency, date); close and proportion are 1
    without a rate. ``rate_missing`` marks foreign amounts that found no rate. ``rates`` is the
    output of :func:`dedupe_rates`, a daily table that grows with time, not with the data."""
    joined = df.join(rates, (df[currency] == rates["_rcur"]) & (df[date] == rates["_rdate"]), "left")
    value = amount * F.coalesce(rates["_close"], F.lit(1.0)) / F.coalesce(rates["_prop"], F.lit(1.0))
    missing = ~df[currency].eqNullSafe(F.lit(home)) & rates["_rcur"].isNull()
    return joined.select(*[df[c] for c in df.columns], value.cast("double").alias(out), missing.alias("rate_missing"))


def question_parts(log: DataFrame, questions: DataFrame) -> DataFrame:
    """Adds ``part``: the question's part on question rows (content_type_id 0), -1 on lecture
    rows, NULL for unknown questions. The type test sits in the join condition because question
    and lecture ids overlap."""
    q = questions.select(F.col("question_id").alias("_qid"), F.col("part").alias("_qpart"))
    joined = log.join(q, (log["content_type_id"] == 0) & (log["content_id"] == q["_qid"]), "left")
    part = (F.when(log["content_type_id"] == 1, F.lit(-1))
            .when(q["_qid"].isNotNull() & q["_qpart"].isNull(),
                  F.raise_error(F.lit("a known question row received no part")))
            .otherwise(q["_qpart"]))
    return joined.select(*[log[c] for c in log.columns], part.cast("int").alias("part"))


def user_lecture_parts(log: DataFrame, lectures: DataFrame) -> DataFrame:
    """Distinct (user_id, part) of the lectures each user watched. Lecture rows of unknown
    lectures add nothing. Partial aggregation collapses a heavy user before the shuffle."""
    lec = lectures.select(F.col("lecture_id").alias("_lid"), F.col("part").alias("_lpart"))
    watched = log.where(F.col("content_type_id") == 1).select("user_id", "content_id")
    joined = watched.join(lec, watched["content_id"] == lec["_lid"], "inner")
    return joined.select("user_id", F.col("_lpart").cast("int").alias("part")).distinct()


def watched_lecture_flag(with_parts: DataFrame, user_parts: DataFrame) -> DataFrame:
    """Adds ``watched_lecture``: -1 on lecture rows, NULL where part is NULL, else 1 when the user
    watched a lecture of that part at any time, 0 otherwise."""
    up = user_parts.select(F.col("user_id").alias("_uid"), F.col("part").alias("_upart"), F.lit(1).alias("_seen"))
    joined = with_parts.join(
        up, (with_parts["content_type_id"] == 0) & (with_parts["user_id"] == up["_uid"]) & (with_parts["part"] == up["_upart"]),
        "left")
    flag = (F.when(with_parts["content_type_id"] == 1, F.lit(-1))
            .when(with_parts["part"].isNull(), F.lit(None))
            .otherwise(F.coalesce(up["_seen"], F.lit(0))))
    return joined.select(*[with_parts[c] for c in with_parts.columns], flag.cast("int").alias("watched_lecture"))
