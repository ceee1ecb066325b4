"""Column profiles computed as single aggregations (never one job per column)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _unpivot(df: DataFrame, columns: list[str], value_type: str = "string",
             keep: list[str] | None = None) -> DataFrame:
    """Long form (column_name, value) of ``columns``, values cast to ``value_type``."""
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in columns
    ])
    return df.select(*(keep or []), F.inline(cells))


def _exact_half_even_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half to even to 2 decimals, decided on the exact ratio."""
    scaled = part.cast("decimal(38,0)") * F.lit(10000)
    whole_d = whole.cast("decimal(38,0)")
    q = F.floor(scaled / whole_d)
    r = scaled - q * whole_d
    up = (r * 2 > whole_d) | ((r * 2 == whole_d) & (F.pmod(q, F.lit(2)) == 1))
    return F.when(whole > 0, ((q + F.when(up, 1).otherwise(0)) / F.lit(100.0)).cast("double"))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: SQL type name, non-null count and percentage of nulls (2 decimals, half even)."""
    columns = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(columns)])
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null"))
        for i, c in enumerate(columns)
    ])
    long = agg.select("_rows", F.inline(cells))
    return long.select(
        "column_name", "data_type", F.col("non_null").cast("bigint").alias("non_null"),
        _exact_half_even_pct(F.col("_rows") - F.col("non_null"), F.col("_rows")).alias("null_pct"),
    )


def distinct_profile(df: DataFrame) -> DataFrame:
    """Exact number of distinct non-null values per column."""
    columns = df.columns
    agg = df.agg(*[F.count_distinct(F.col(c)).alias(f"_d{i}") for i, c in enumerate(columns)])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("bigint").alias("distinct_values"))
                      for i, c in enumerate(columns)])
    return agg.select(F.inline(cells))


def approx_distinct_profile(df: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimates for every column in one pass.

    Values are unpivoted to (column, text) and sketched per column, so one aggregate with a
    single sketch buffer serves all columns; partial aggregation ships one sketch per column and
    partition, never the values. Text forms compare exactly as the typed values do."""
    cells = _unpivot(df, df.columns).where(F.col("value").isNotNull())
    sketches = cells.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(sketches, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("bigint").alias("approx_distinct"))


def describe_text(df: DataFrame) -> DataFrame:
    """Per text column: count, unique, top (most frequent, smallest on ties) and freq."""
    columns = df.columns
    counts = df.agg(*[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(columns)])
    counts = counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("count"))
        for i, c in enumerate(columns)
    ])))
    values = _unpivot(df, columns).where(F.col("value").isNotNull())
    freq = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    tops = freq.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("unique"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value"))).alias("best"),
    )
    return counts.join(tops, "column_name", "left").select(
        "column_name", "count",
        F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
        F.col("best.value").alias("top"),
        (-F.col("best.neg_n")).cast("bigint").alias("freq"),
    )


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """The k most frequent non-null values of ``column`` (count ties: smaller value first).

    Runs as a distributed top-k (per-partition top-k, then a k-row merge)."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc(column)).limit(k))


def top_buckets(df: DataFrame, columns: list[str], k: int = 10, missing: str = "NaN",
                other: str = "Other") -> DataFrame:
    """Per column, the k most frequent values keep their name and the rest merge into ``other``;
    rows and distinct original values per bucket. NULL becomes ``missing`` first."""
    values = _unpivot(df, columns).withColumn("value", F.coalesce(F.col("value"), F.lit(missing)))
    freq = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value")))
    # rank <= k lets the optimizer keep only k rows per column and partition before the shuffle.
    top = freq.withColumn("_rank", rank).where(F.col("_rank") <= k) \
        .select(F.col("column_name").alias("_tcol"), F.col("value").alias("_top"))
    tagged = freq.join(F.broadcast(top), (F.col("column_name") == F.col("_tcol")) & (F.col("value") == F.col("_top")), "left") \
        .select("column_name", "value", "n", F.coalesce(F.col("_top"), F.lit(other)).alias("bucket"))
    return tagged.groupBy("column_name", "bucket").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("originals"))


def value_counts(df: DataFrame, dims: dict[str, Column]) -> DataFrame:
    """Rows per (dimension, value) for several derived integer dimensions in one pass."""
    cells = F.array(*[F.struct(F.lit(name).alias("dimension"), expr.cast("int").alias("value"))
                      for name, expr in dims.items()])
    long = df.select(F.inline(cells)).where(F.col("value").isNotNull())
    return long.groupBy("dimension", "value").agg(F.count(F.lit(1)).cast("bigint").alias("visits"))


def mode_with_count(df: DataFrame, column: str, mode_name: str = "mode") -> DataFrame:
    """One row: the most frequent non-null value (smallest on ties) and its count; NULL and 0
    when there is no value."""
    freq = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    best = freq.agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col(column).alias("v"))).alias("b"))
    return best.select(F.col("b.v").alias(mode_name),
                       F.coalesce(-F.col("b.neg_n"), F.lit(0)).cast("bigint").alias("rows"))


def group_mode(df: DataFrame, key: str, column: str) -> DataFrame:
    """Per ``key``: the most frequent non-null ``column`` value (alphabetically first on ties) and
    its row count. Partial aggregation keeps a hot key from landing whole in one task."""
    pairs = df.where(F.col(key).isNotNull() & F.col(column).isNotNull()) \
        .groupBy(key, column).agg(F.count(F.lit(1)).alias("n"))
    best = pairs.groupBy(key).agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col(column).alias("v"))).alias("b"))
    return best.select(key, F.col("b.v").alias(column), (-F.col("b.neg_n")).cast("bigint").alias("rows"))


def equal_width_histogram(values: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width bins from min to max: [lo + i w, lo + (i + 1) w), the last bin closed.
    A constant column uses lo - 0.5 to hi + 0.5. Empty bins are reported with 0 rows."""
    x = F.col(column).cast("double")
    data = values.select(x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    stats = data.agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"))
    stats = stats.where(F.col("lo0").isNotNull()).select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    edges = stats.select("lo", "hi", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    edges = edges.select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
    )
    lo, w = stats.select("lo").scalar(), stats.select("w").scalar()
    guess = F.least(F.greatest(F.floor((F.col("x") - lo) / w), F.lit(0)), F.lit(bins - 1)).cast("int")

    def lower_of(b: Column) -> Column:
        return lo + b * w

    fixed = (F.when((guess > 0) & (F.col("x") < lower_of(guess)), guess - 1)
             .when((guess < bins - 1) & (F.col("x") >= lower_of(guess + 1)), guess + 1)
             .otherwise(guess))
    counts = data.select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    return edges.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per numeric column: count, mean, sample standard deviation, min, exact quartiles (linear
    interpolation) and max, all in one aggregation."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"_n{i}"), F.avg(x).alias(f"_m{i}"), F.stddev_samp(x).alias(f"_s{i}"),
                 F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}"),
                 F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"_q{i}")]
    stats = df.agg(*aggs)
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("count"),
                 F.col(f"_m{i}").alias("mean"), F.col(f"_s{i}").alias("std"), F.col(f"_lo{i}").alias("min"),
                 F.col(f"_q{i}")[0].alias("q25"), F.col(f"_q{i}")[1].alias("q50"), F.col(f"_q{i}")[2].alias("q75"),
                 F.col(f"_hi{i}").alias("max"))
        for i, c in enumerate(columns)])
    return stats.select(F.inline(cells))
