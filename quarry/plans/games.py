"""Game-log jobs: round scores, match standings and per-step history features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.games import round_outcome
from quarry.operators import sequences
from quarry.sources.tables import read_table


def rounds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rounds")


def whole_matches(spark: SparkSession, root: str) -> DataFrame:
    """Rounds dealt by match once. A match is short, and every later step works within one."""
    return sequences.dedupe_steps(rounds(spark, root).repartition("match_id"))


def standings(rounds_df: DataFrame) -> DataFrame:
    """Wins, losses and draws per left-seat player, most wins first. A match is decided by the sign
    of the sum of its round scores; null scores count 0."""
    steps = sequences.dedupe_steps(rounds_df)
    scored = steps.withColumn("_score", F.coalesce(round_outcome(F.col("left_move"), F.col("right_move")), F.lit(0)))
    matches = scored.groupBy("match_id", "left_player").agg(F.sum("_score").alias("_total"))
    table = matches.groupBy(F.col("left_player").alias("player")).agg(
        F.count_if(F.col("_total") > 0).cast("bigint").alias("wins"),
        F.count_if(F.col("_total") < 0).cast("bigint").alias("losses"),
        F.count_if(F.col("_total") == 0).cast("bigint").alias("draws"))
    return table.orderBy(F.desc("wins"), F.asc("player"))


def round_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return rounds(spark, root).select("match_id", "step",
                                      round_outcome(F.col("left_move"), F.col("right_move")).alias("score"))


def tournament_standings_job(spark: SparkSession, root: str) -> DataFrame:
    return standings(rounds(spark, root))


def previous_action_features_job(spark: SparkSession, root: str) -> DataFrame:
    return sequences.previous_action_features(whole_matches(spark, root))


def running_mode_features_job(spark: SparkSession, root: str) -> DataFrame:
    return sequences.running_mode_features(whole_matches(spark, root))
