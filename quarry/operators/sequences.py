"""History features over per-match step sequences.

Windows are partitioned by match, whose length is fixed by the game (a few hundred steps), so
every window partition is small no matter how many matches are logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.games import counter_move, round_outcome


def dedupe_steps(rounds: DataFrame) -> DataFrame:
    """One row per (match_id, step); repeated rows are copies."""
    return rounds.dropDuplicates(["match_id", "step"])


def previous_action_features(rounds: DataFrame) -> DataFrame:
    """Per step, from the left seat: the opponent's move at step - 1, its counter, whether step - 1
    was won, and the reply (own previous move + 2 after a win, else the counter)."""
    w = Window.partitionBy("match_id").orderBy("step")
    prev = F.lag(F.struct("step", "left_move", "right_move"), 1).over(w)
    steps = rounds.select("match_id", "step", "left_move", "right_move", prev.alias("_prev"))
    adjacent = F.col("_prev.step") == F.col("step") - 1
    opp_last = F.when(adjacent, F.col("_prev.right_move"))
    own_last = F.when(adjacent, F.col("_prev.left_move"))
    score_last = round_outcome(own_last, opp_last)
    won_last = F.when(score_last.isNotNull(), F.when(score_last == 1, 1).otherwise(0))
    counter_last = counter_move(opp_last)
    reply = F.when(won_last == 1, F.pmod(own_last + 2, F.lit(3))).otherwise(counter_last)
    return steps.select(
        "match_id", "step", opp_last.cast("int").alias("opp_last"), counter_last.alias("counter_last"),
        won_last.cast("int").alias("won_last"), reply.cast("int").alias("reply"))


def running_mode_features(rounds: DataFrame) -> DataFrame:
    """Per step: the opponent's most frequent move over earlier steps (ties: the value seen first)
    and its counter.

    Each row carries its move's running count and the step where that move first appeared; the
    mode of a prefix is the maximum of (count, -first step) over the prefix's rows."""
    by_value = Window.partitionBy("match_id", "right_move").orderBy("step")
    counted = rounds.withColumn("_cnt", F.count(F.lit(1)).over(by_value.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_first", F.min("step").over(Window.partitionBy("match_id", "right_move")))
    key = F.when(F.col("right_move").isNotNull(),
                 F.struct(F.col("_cnt").alias("c"), (-F.col("_first")).alias("f"), F.col("right_move").alias("v")))
    earlier = Window.partitionBy("match_id").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    best = counted.withColumn("_best", F.max(key).over(earlier))
    mode = F.col("_best.v")
    return best.select("match_id", "step", mode.cast("int").alias("opp_mode"), counter_move(mode).alias("counter_mode"))
