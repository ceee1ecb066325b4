"""Imputation, category collapsing and outlier rules, each split into a fit step that learns a
small statistics table and an apply step that joins it back.

Statistics tables have one row per category (brand, device category, donor pair, kept value),
so joining them back lets adaptive execution broadcast them when their measured size is under
the broadcast threshold and fall back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.functions.hashing import uniform
from quarry.functions.sessions import round_half_even
from quarry.operators.profiling import group_mode, top_values

HOT_DECK_BUCKETS = 1024


def fit_group_modes(df: DataFrame, key: str, column: str) -> DataFrame:
    """(key, mode of column) where both are known; alphabetically first on ties."""
    return group_mode(df, key, column).select(key, F.col(column).alias("_mode"))


def fill_by_group_mode(df: DataFrame, modes: DataFrame, key: str, column: str) -> DataFrame:
    """A null ``column`` takes the mode of its ``key``; known values never change."""
    m = modes.select(F.col(key).alias("_mkey"), "_mode")
    joined = df.join(m, df[key] == m["_mkey"], "left")
    return joined.select(*[F.coalesce(df[c], m["_mode"]).alias(c) if c == column else df[c] for c in df.columns])


def fit_donor_ranges(df: DataFrame, cols: list[str]) -> DataFrame:
    """Donor pairs (rows with every ``cols`` value known) with cumulative ranges [lo, hi) over
    their row counts, in a fixed value order, plus the total donor count."""
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    pairs = df.where(complete).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    # One row per distinct donor pair (a bounded category domain), so a single ordered window is cheap.
    ordered = Window.partitionBy().orderBy(*cols)
    return (pairs
            .withColumn("_hi", F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_lo", F.col("_hi") - F.col("_n"))
            .withColumn("_total", F.sum("_n").over(Window.partitionBy()))
            .select(*cols, "_lo", "_hi", "_total"))


def hot_deck_fill(df: DataFrame, ranges: DataFrame, cols: list[str], key: str, seed: int = 42,
                  flag: str = "imputed") -> DataFrame:
    """Rows missing any of ``cols`` take all of them from one donor pair, drawn with replacement
    with probability proportional to the pair's donor rows. The draw is a function of ``key`` and
    ``seed`` only. Without donors the values stay null.

    The draw position is matched to a donor range by an equi-join on position buckets (each
    range is listed under every bucket it overlaps) plus a range filter, never a nested loop."""
    total = ranges.agg(F.max("_total")).scalar()
    width = F.greatest(F.ceil(total / HOT_DECK_BUCKETS), F.lit(1))
    incomplete = F.lit(False)
    for c in cols:
        incomplete = incomplete | F.col(c).isNull()
    # Complete rows match no bucket. Spread over many, they don't meet in one task if the join shuffles.
    complete = -1 - F.pmod(F.xxhash64(key), F.lit(HOT_DECK_BUCKETS))
    pos = F.floor(uniform(F.col(key), seed) * total).cast("bigint")
    rows = df.withColumn("_need", incomplete).withColumn("_pos", F.when(F.col("_need"), pos)) \
        .withColumn("_bucket", F.coalesce(F.floor(F.col("_pos") / width).cast("bigint"), complete))
    listed = ranges.select(
        *[F.col(c).alias(f"_d_{c}") for c in cols], "_lo", "_hi",
        F.explode(F.sequence(F.floor(F.col("_lo") / width).cast("bigint"),
                             F.floor((F.col("_hi") - 1) / width).cast("bigint"))).alias("_dbucket"))
    cond = (rows["_bucket"] == listed["_dbucket"]) & (rows["_pos"] >= listed["_lo"]) & (rows["_pos"] < listed["_hi"])
    joined = rows.join(listed, cond, "left")
    filled = joined["_lo"].isNotNull()
    out = []
    for c in df.columns:
        out.append(F.when(filled, F.col(f"_d_{c}")).otherwise(rows[c]).alias(c) if c in cols else rows[c])
    return joined.select(*out, filled.alias(flag))


def fit_group_means(df: DataFrame, key: str, value: Column) -> DataFrame:
    """(key, mean of the non-null values) per key."""
    return df.groupBy(key).agg(F.avg(value).alias("_mean"))


def ratio_to_group_mean(df: DataFrame, means: DataFrame, key: str, value: Column, out: str) -> DataFrame:
    """value / mean of its key, half-even to 2 decimals; 1 when undefined."""
    m = means.select(F.col(key).alias("_mkey"), "_mean")
    joined = df.join(m, df[key] == m["_mkey"], "left")
    ratio = F.when(value.isNull() | m["_mean"].isNull() | (m["_mean"] == 0), F.lit(1.0)) \
        .otherwise(round_half_even(value / m["_mean"]))
    return joined.select(*[df[c] for c in df.columns], ratio.cast("double").alias(out))


def fit_top_values(df: DataFrame, keep: dict[str, int]) -> DataFrame:
    """(column_name, value) of the ``k`` most frequent values of each column."""
    parts = [top_values(df, c, k).select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
             for c, k in keep.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def collapse_rare(df: DataFrame, tops: DataFrame, columns: list[str], other: str = "Other") -> DataFrame:
    """Values outside the kept set of their column, and null, become ``other``. The kept set has
    at most k rows per column, a proven bound, so it is broadcast."""
    out = df
    for c in columns:
        kept = F.broadcast(tops.where(F.col("column_name") == c).select(F.col("value").alias(f"_keep_{c}")))
        out = out.join(kept, out[c] == kept[f"_keep_{c}"], "left")
        out = out.withColumn(c, F.coalesce(F.col(f"_keep_{c}"), F.lit(other))).drop(f"_keep_{c}")
    return out


def fill_with_median(df: DataFrame, column: str, flag: str | None = None) -> DataFrame:
    """Null ``column`` takes the exact median of its known values (mean of the two middle ones)."""
    median = df.agg(F.median(F.col(column)).cast("double")).scalar()
    filled = {column: F.coalesce(F.col(column).cast("double"), median)}
    if flag:
        filled[flag] = F.col(column).isNull() & median.isNotNull()
    return df.withColumns(filled)


def log_zscore_stats(df: DataFrame, column: str, left: float = 3.0, right: float = 4.0) -> DataFrame:
    """One row: mean, sample deviation and skewness of ln(column) over positive values, and the
    bounds mean - left * sd and mean + right * sd."""
    logs = df.where(F.col(column) > 0).select(F.ln(F.col(column).cast("double")).alias("_l"))
    stats = logs.agg(F.avg("_l").alias("mean"), F.stddev_samp("_l").alias("sd"), F.skewness("_l").alias("skewness"),
                     F.count(F.lit(1)).alias("n"))
    return stats.select("mean", "sd", "skewness", "n",
                        (F.col("mean") - left * F.col("sd")).alias("lower"),
                        (F.col("mean") + right * F.col("sd")).alias("upper"))


def log_zscore_outside(df: DataFrame, column: str, stats: DataFrame) -> Column:
    """True when ln(column) lies outside the bounds of ``stats``; NULL when the value is unusable."""
    lower = stats.select("lower").scalar()
    upper = stats.select("upper").scalar()
    value = F.when(F.col(column) > 0, F.ln(F.col(column).cast("double")))
    return (value < lower) | (value > upper)
