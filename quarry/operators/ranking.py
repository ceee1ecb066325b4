"""Exact ranks, stratified splits, folds and ROC-AUC without a single-task window.

A window ordered over a whole class (or a whole table) puts every row of it into one task.
Here rows are range-partitioned on the order key instead; each partition ranks its own rows
and adds the number of rows of the same class in all earlier partitions. That offset table has
one row per (partition, class), so it stays small however large the input grows. The
range-partitioned frame is checkpointed to the shared checkpoint folder so that partition
boundaries stay fixed between the counting and the ranking pass and after executor loss.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import hash32


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def rank_within(df: DataFrame, by: list[str], order: list[str], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add a 0-based rank of each row within its ``by`` group in ``order``.

    Equal order keys (which should only occur for identical rows) get distinct consecutive ranks.
    """
    n = _partitions(df, partitions)
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order]) \
        .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *by).orderBy(*order)) - 1)
    counts = ranged.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.partitionBy(*by).orderBy("_pid")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_n")
    joined = local.join(offsets, _null_safe_on(local, offsets, ["_pid", *by]), "inner")
    keep = [local[c] for c in df.columns]
    return joined.select(*keep, (offsets["_offset"] + local["_local"]).cast("bigint").alias(rank_col))


def _as_fraction(x: float) -> Fraction:
    return Fraction(str(x)).limit_denominator(10 ** 9)


def stratified_quotas(df: DataFrame, by: list[str], fraction: float, within: list[str] | None = None) -> DataFrame:
    """Per class: its row count and how many of its rows go to the held-out part.

    The held-out total is exactly ceil(fraction * N); each class gets the floor or the ceiling of
    fraction * n_c, the extra rows going to the classes with the largest remainders (ties: class
    order). Integer arithmetic only, so no rounding error can move a row. With ``within``, the
    total is taken separately inside each group of those columns (a prefix of ``by``)."""
    frac = _as_fraction(fraction)
    num, den = frac.numerator, frac.denominator
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    # Windows below run over the class-count table: one row per class.
    whole = Window.partitionBy(*(within or []))
    counts = (counts
              .withColumn("_base", F.expr(f"(_n * {num}) div {den}").cast("bigint"))
              .withColumn("_rem", F.pmod(F.col("_n") * num, F.lit(den)))
              .withColumn("_total", F.sum("_n").over(whole))
              .withColumn("_target", F.expr(f"(_total * {num} + {den - 1}) div {den}").cast("bigint"))
              .withColumn("_extra", F.col("_target") - F.sum("_base").over(whole))
              .withColumn("_order", F.row_number().over(whole.orderBy(F.desc("_rem"), *[F.asc(c) for c in by])) - 1))
    quota = F.col("_base") + F.when((F.col("_order") < F.col("_extra")) & (F.col("_rem") > 0), 1).otherwise(0)
    return counts.select(*by, F.col("_n").alias("class_rows"), quota.cast("bigint").alias("quota"))


def stratified_split(df: DataFrame, by: list[str], key: str, fraction: float, seed: int,
                     part_col: str = "split", held_out: str = "validation", kept: str = "train",
                     within: list[str] | None = None) -> DataFrame:
    """Class-stratified holdout whose choice depends only on ``seed`` and each row's ``key``.

    Within a class, rows are ordered by a seeded hash of the key and the first ``quota`` rows are
    held out, so reruns and repartitioning give the same split."""
    hashed = df.withColumn("_h", hash32(F.col(key), seed))
    ranked = rank_within(hashed, by, ["_h", key], "_rank")
    quotas = stratified_quotas(df, by, fraction, within)
    joined = ranked.join(quotas, _null_safe_on(ranked, quotas, by), "inner")
    part = F.when(ranked["_rank"] < quotas["quota"], F.lit(held_out)).otherwise(F.lit(kept))
    return joined.select(*[ranked[c] for c in df.columns], part.alias(part_col))


def stratified_folds(df: DataFrame, label: str, order: list[str], k: int = 2, fold_col: str = "fold") -> DataFrame:
    """Unshuffled class-stratified k folds: within each class the rows, in ``order``, form k
    contiguous blocks. Block sizes follow a round-robin deal of the class-sorted rows to the
    folds, so fold i receives the positions p of the class with p mod k == i."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    # One row per class, so the ordered window is tiny.
    counts = counts.withColumn(
        "_start", F.coalesce(F.sum("_n").over(Window.partitionBy().orderBy(label)
                                              .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # fold i gets #{p in [start, start + n) : p mod k == i}; bounds are cumulative block ends.
    ends = []
    running = F.lit(0).cast("bigint")
    for i in range(k):
        size = (F.floor((F.col("_start") + F.col("_n") - 1 - i) / k) - F.floor((F.col("_start") - 1 - i) / k)).cast("bigint")
        running = running + size
        ends.append(running.alias(f"_end{i}"))
    bounds = counts.select(label, *ends)
    ranked = rank_within(df, [label], order, "_rank")
    joined = ranked.join(bounds, _null_safe_on(ranked, bounds, [label]), "inner")
    fold = F.lit(k)
    for i in reversed(range(k)):
        fold = F.when(ranked["_rank"] < bounds[f"_end{i}"], F.lit(i + 1)).otherwise(fold)
    return joined.select(*[ranked[c] for c in df.columns], fold.cast("int").alias(fold_col))


def roc_auc(df: DataFrame, label: str, score: str, partitions: int | None = None) -> DataFrame:
    """One row: area under the ROC curve of ``score`` for the 0/1 ``label``; tied scores count
    one half; NULL when a class is empty. Rows with a null label or score are ignored.

    Scores are first grouped (one row per distinct score), then each score needs the number of
    negatives below it: a prefix sum over range-partitioned scores with per-partition offsets."""
    by_score = (df.where(F.col(label).isNotNull() & F.col(score).isNotNull())
                .groupBy(F.col(score).cast("double").alias("_s"))
                .agg(F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")))
    n = _partitions(df, partitions)
    ranged = by_score.repartitionByRange(n, "_s").withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    local = ranged.withColumn(
        "_neg_before_local",
        F.coalesce(F.sum("_neg").over(Window.partitionBy("_pid").orderBy("_s")
                                      .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per range partition.
    per_part = ranged.groupBy("_pid").agg(F.sum("_neg").alias("_pn"))
    offsets = per_part.withColumn(
        "_off", F.coalesce(F.sum("_pn").over(Window.partitionBy().orderBy("_pid")
                                             .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_pn")
    scored = local.join(offsets, "_pid")
    wins = F.col("_pos") * (F.col("_off") + F.col("_neg_before_local") + F.col("_neg") * 0.5)
    total = scored.agg(F.sum(wins.cast("double")).alias("_w"), F.sum("_pos").alias("_p"), F.sum("_neg").alias("_q"))
    return total.select(F.when((F.col("_p") > 0) & (F.col("_q") > 0),
                               F.col("_w") / (F.col("_p").cast("double") * F.col("_q"))).cast("double").alias("auc"))
