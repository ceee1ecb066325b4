"""Web-session jobs: conversion labels from hits, device and geography repairs, model features,
profiles of the raw visit table, and input checks.

Sessions are one row per visit; hits are the largest table (many rows per session, one crawler
session holding about a tenth of them). Every hit-side job filters and pre-aggregates hits to
one row per session before joining, so the crawler's rows are combined map-side and never
travel to one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import sessions as sf
from quarry.operators import cleaning, profiling, quality
from quarry.session import stored, work_dir
from quarry.sources.csv import write_csv
from quarry.sources.tables import read_table

SEED = 42

# Columns a raw sessions batch must have to be scored.
REQUIRED_COLUMNS = [
    "session_id", "visit_date", "visit_time", "visit_number", "utm_source", "utm_medium", "utm_campaign",
    "utm_adcontent", "device_category", "device_os", "device_brand", "device_model",
    "device_screen_resolution", "device_browser", "geo_country", "geo_city",
]

# Categorical columns profiled by their most frequent values.
CATEGORICAL_COLUMNS = [
    "utm_source", "utm_medium", "utm_campaign", "utm_adcontent", "utm_keyword", "device_category", "device_os",
    "device_brand", "device_model", "device_screen_resolution", "device_browser", "geo_country", "geo_city",
]

# How many of the most frequent values each device column keeps in the model features.
DEVICE_TOP_K = {"device_os": 5, "device_brand": 6, "device_browser": 5}

FEATURE_COLUMNS = [
    "session_id", "client_id", "visit_number", "utm_source", "utm_medium", "utm_campaign", "utm_adcontent",
    "utm_keyword", "device_os", "device_brand", "device_browser", "geo_country", "geo_city",
    "screen_area_coeff", "is_mobile", "visit_month", "visit_hour", "visit_weekday",
]
FEATURE_SCHEMA = (
    "session_id STRING, client_id STRING, visit_number INT, utm_source STRING, utm_medium STRING, "
    "utm_campaign STRING, utm_adcontent STRING, utm_keyword STRING, device_os STRING, device_brand STRING, "
    "device_browser STRING, geo_country STRING, geo_city STRING, screen_area_coeff DOUBLE, is_mobile INT, "
    "visit_month INT, visit_hour INT, visit_weekday INT"
)
HIT_LABEL_COLUMNS = ["session_id", "event_category", "event_action"]


# ---------------------------------------------------------------- inputs

def sessions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sessions")


def hits(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "hits", columns)


# ---------------------------------------------------------------- labels

def target_hits(hits_df: DataFrame) -> DataFrame:
    """Hits whose action is exactly one of the conversion actions. A plain IN (NULL never passes
    a WHERE) so the predicate is pushed into the Parquet scan."""
    return hits_df.where(F.col("event_action").isin(list(sf.TARGET_ACTIONS)))


def converted_sessions(hits_df: DataFrame) -> DataFrame:
    """Distinct session ids with at least one target hit (aggregated map-side first)."""
    return target_hits(hits_df).select("session_id").where(F.col("session_id").isNotNull()).distinct()


def attach_target(df: DataFrame, converted: DataFrame) -> DataFrame:
    """``target`` 1 when the row's session converted, else 0; the row count never changes
    because ``converted`` holds each session once."""
    c = converted.select(F.col("session_id").alias("_cid"), F.lit(1).alias("_t"))
    joined = df.join(c, df["session_id"] == c["_cid"], "left")
    return joined.select(*[df[x] for x in df.columns], F.coalesce(F.col("_t"), F.lit(0)).cast("int").alias("target"))


def label_sessions(sessions_df: DataFrame, hits_df: DataFrame) -> DataFrame:
    return attach_target(sessions_df, converted_sessions(hits_df))


# ---------------------------------------------------------------- single repairs

def with_desktop_brand(df: DataFrame) -> DataFrame:
    return df.withColumn("device_brand", sf.desktop_brand(F.col("device_category"), F.col("device_brand")))


def with_screen(df: DataFrame) -> DataFrame:
    w, h, a = sf.screen_dims(F.col("device_screen_resolution"))
    return df.withColumns({"screen_width": w, "screen_height": h, "screen_area": a})


def screen_area(df: DataFrame):
    return sf.screen_dims(F.col("device_screen_resolution"))[2]


# ---------------------------------------------------------------- feature preparation

RATE_COLUMNS = ["utm_source", "utm_medium", "utm_campaign", "utm_adcontent", "utm_keyword", "device_category", "device_os",
                "device_brand", "device_browser", "geo_country", "geo_city"]


@dataclass
class SessionStats:
    """Statistics learned from a sessions batch, reusable for scoring another batch."""

    os_modes: DataFrame      # device_brand, _mode
    donors: DataFrame        # device_os, device_brand, _lo, _hi, _total
    area_means: DataFrame    # device_category, _mean
    top_values: DataFrame    # column_name, value

    def save(self, path: str) -> None:
        for name in ("os_modes", "donors", "area_means", "top_values"):
            getattr(self, name).coalesce(1).write.mode("overwrite").parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SessionStats":
        return cls(*[spark.read.parquet(f"{path}/{name}") for name in ("os_modes", "donors", "area_means", "top_values")])


def _repair_devices(raw: DataFrame, stats: SessionStats) -> DataFrame:
    step1 = with_desktop_brand(raw)
    step2 = cleaning.fill_by_group_mode(step1, stats.os_modes, "device_brand", "device_os")
    return cleaning.hot_deck_fill(step2, stats.donors, ["device_os", "device_brand"], "session_id", SEED)


def _fixed(df: DataFrame) -> DataFrame:
    """Write a small fitted table once, so that later uses read it instead of the sessions, and joins
    are planned by its real size."""
    return stored(df, "session-statistics")


def fit_session_stats(raw: DataFrame) -> SessionStats:
    """Learn every statistic the feature preparation needs from ``raw``, each in the order the
    preparation applies them (modes on desktop-repaired brands, donors after the mode fill, top
    values after the hot-deck fill)."""
    step1 = with_desktop_brand(raw)
    os_modes = _fixed(cleaning.fit_group_modes(step1, "device_brand", "device_os"))
    step2 = cleaning.fill_by_group_mode(step1, os_modes, "device_brand", "device_os")
    donors = _fixed(cleaning.fit_donor_ranges(step2, ["device_os", "device_brand"]))
    step3 = cleaning.hot_deck_fill(step2, donors, ["device_os", "device_brand"], "session_id", SEED)
    area_means = _fixed(cleaning.fit_group_means(raw, "device_category", screen_area(raw)))
    tops = _fixed(cleaning.fit_top_values(step3, DEVICE_TOP_K))
    return SessionStats(os_modes, donors, area_means, tops)


def prepare_sessions(raw: DataFrame, stats: SessionStats | None = None) -> DataFrame:
    """Model features of every raw session row; with ``stats=None`` they are fitted on ``raw``."""
    quality.require_columns(raw, REQUIRED_COLUMNS)
    if stats is None:
        stats = fit_session_stats(raw)
    repaired = _repair_devices(raw, stats)
    df = cleaning.ratio_to_group_mean(repaired, stats.area_means, "device_category", screen_area(repaired),
                                      "screen_area_coeff")
    df = df.withColumns({
        "geo_country": sf.country_group(F.col("geo_country")),
        "geo_city": sf.city_group(F.col("geo_city")),
        "is_mobile": sf.is_mobile(F.col("device_category")),
        "visit_month": sf.visit_month(F.col("visit_date")),
        "visit_hour": sf.visit_hour(F.col("visit_time")),
        "visit_weekday": sf.visit_weekday(F.col("visit_date")),
    })
    df = cleaning.collapse_rare(df, stats.top_values, list(DEVICE_TOP_K))
    if "client_id" not in df.columns:
        df = df.withColumn("client_id", F.lit(None).cast("string"))
    if "utm_keyword" not in df.columns:
        df = df.withColumn("utm_keyword", F.lit(None).cast("string"))
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name in FEATURE_COLUMNS]
    return df.select(*FEATURE_COLUMNS).fillna("NaN", subset=strings)


def build_training_table(sessions_df: DataFrame, hits_df: DataFrame, stats: SessionStats | None = None) -> DataFrame:
    """Prepared features plus the 0/1 conversion target."""
    return attach_target(prepare_sessions(sessions_df, stats), converted_sessions(hits_df))


# ---------------------------------------------------------------- jobs

def label_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """Every session row with a 0/1 conversion target; row count unchanged."""
    return label_sessions(sessions(spark, root), hits(spark, root, HIT_LABEL_COLUMNS))


def target_event_hits_job(spark: SparkSession, root: str) -> DataFrame:
    """All hits whose action is one of the conversion actions."""
    return target_hits(hits(spark, root))


def session_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Model features, statistics fitted on the same sessions."""
    return prepare_sessions(sessions(spark, root))


def training_table(spark: SparkSession, root: str) -> DataFrame:
    """The labelled training table, computed (not written)."""
    raw = sessions(spark, root)
    quality.require_columns(raw, REQUIRED_COLUMNS)
    return build_training_table(raw, hits(spark, root, HIT_LABEL_COLUMNS))


def session_training_table_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the labelled training table, write it as CSV with a header, and return the table."""
    table = stored(training_table(spark, root), "session-training-table")
    write_csv(table, out or work_dir(spark, "session_training_table"))
    return table


def conversion_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, conversions and their ratio for every value of each source, device and place column.

    Values are counted in the tasks that read them, so a value that most sessions share costs no more."""
    visits = label_sessions_job(spark, root).dropDuplicates(["session_id"])
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.coalesce(c, F.lit("NaN")).alias("value")) for c in RATE_COLUMNS))
    return (visits.select("target", F.inline(cells)).groupBy("column_name", "value")
            .agg(F.count("*").alias("sessions"), F.sum("target").cast("bigint").alias("conversions"))
            .withColumn("rate", F.col("conversions") / F.col("sessions")))


def desktop_brand_overwrite_job(spark: SparkSession, root: str) -> DataFrame:
    df = with_desktop_brand(sessions(spark, root))
    return df.select("session_id", "device_category", "device_brand")


def os_mode_by_brand_job(spark: SparkSession, root: str) -> DataFrame:
    return profiling.group_mode(sessions(spark, root), "device_brand", "device_os")


def os_fill_by_brand_mode_job(spark: SparkSession, root: str) -> DataFrame:
    step1 = with_desktop_brand(sessions(spark, root))
    modes = _fixed(cleaning.fit_group_modes(step1, "device_brand", "device_os"))
    return cleaning.fill_by_group_mode(step1, modes, "device_brand", "device_os") \
        .select("session_id", "device_brand", "device_os")


def device_hot_deck_fill_job(spark: SparkSession, root: str) -> DataFrame:
    step1 = with_desktop_brand(sessions(spark, root))
    modes = _fixed(cleaning.fit_group_modes(step1, "device_brand", "device_os"))
    step2 = cleaning.fill_by_group_mode(step1, modes, "device_brand", "device_os")
    donors = _fixed(cleaning.fit_donor_ranges(step2, ["device_os", "device_brand"]))
    filled = cleaning.hot_deck_fill(step2, donors, ["device_os", "device_brand"], "session_id", SEED)
    return filled.select("session_id", "device_os", "device_brand", "imputed")


def screen_resolution_parse_job(spark: SparkSession, root: str) -> DataFrame:
    return with_screen(sessions(spark, root)).select("session_id", "screen_width", "screen_height", "screen_area")


def screen_area_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    raw = sessions(spark, root)
    # One row per device category. Read back from files, it is known to be small and is broadcast,
    # where a join by shuffle would send every session to the task of its (very uneven) category.
    means = _fixed(cleaning.fit_group_means(raw, "device_category", screen_area(raw)))
    out = cleaning.ratio_to_group_mean(raw, means, "device_category", screen_area(raw), "screen_area_coeff")
    return out.select("session_id", "device_category", "screen_area_coeff")


def country_group_job(spark: SparkSession, root: str) -> DataFrame:
    return sessions(spark, root).select("session_id", "geo_country",
                                        sf.country_group(F.col("geo_country")).alias("country_group"))


def city_group_job(spark: SparkSession, root: str) -> DataFrame:
    return sessions(spark, root).select("session_id", "geo_city", sf.city_group(F.col("geo_city")).alias("city_group"))


def is_mobile_flag_job(spark: SparkSession, root: str) -> DataFrame:
    return sessions(spark, root).select("session_id", "device_category",
                                        sf.is_mobile(F.col("device_category")).alias("is_mobile"))


def collapse_rare_devices_job(spark: SparkSession, root: str) -> DataFrame:
    raw = sessions(spark, root)
    tops = _fixed(cleaning.fit_top_values(raw, DEVICE_TOP_K))
    return cleaning.collapse_rare(raw, tops, list(DEVICE_TOP_K)).select("session_id", *DEVICE_TOP_K)


def visit_calendar_parts_job(spark: SparkSession, root: str) -> DataFrame:
    return sessions(spark, root).select(
        "session_id", sf.visit_month(F.col("visit_date")).alias("visit_month"),
        sf.visit_hour(F.col("visit_time")).alias("visit_hour"),
        sf.visit_weekday(F.col("visit_date")).alias("visit_weekday"))


def visit_calendar_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return profiling.value_counts(sessions(spark, root), {
        "month": sf.visit_month(F.col("visit_date")),
        "weekday": sf.visit_weekday(F.col("visit_date")),
        "hour": sf.visit_hour(F.col("visit_time")),
    })


def session_foreign_key_check_job(spark: SparkSession, root: str) -> DataFrame:
    out = quality.foreign_key_violations(hits(spark, root, ["session_id"]), "session_id",
                                         sessions(spark, root), "session_id", "session")
    return out.select(F.col("key_value").alias("session_id"), F.col("child_rows").alias("hits"))


def required_columns_report_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.required_columns_report(sessions(spark, root), REQUIRED_COLUMNS)


def session_null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return profiling.null_profile(sessions(spark, root))


def session_distinct_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return profiling.distinct_profile(sessions(spark, root))


def session_distinct_profile_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return profiling.approx_distinct_profile(sessions(spark, root), "sessions").unionByName(
        profiling.approx_distinct_profile(hits(spark, root), "hits"))


def session_top_values_job(spark: SparkSession, root: str) -> DataFrame:
    return profiling.top_buckets(sessions(spark, root), CATEGORICAL_COLUMNS, 10)


def event_pair_counts_job(spark: SparkSession, root: str) -> DataFrame:
    h = hits(spark, root, ["event_category", "event_action"])
    return (h.where(F.col("event_category").isNotNull() & F.col("event_action").isNotNull())
            .groupBy("event_category", "event_action").agg(F.count(F.lit(1)).cast("bigint").alias("hits")))
