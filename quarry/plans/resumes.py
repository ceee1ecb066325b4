"""Résumé jobs: free text to typed columns, salary conversion to roubles at the rate of the update
date, cleaning, and salary / age / experience statistics.

The rates table is daily per currency, so it grows with time, not with the résumé volume; it is
de-duplicated per (currency, date) and joined with a plain equi-join that adaptive execution
turns into a broadcast while its measured size stays under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import resumes as rf
from quarry.models import salaries
from quarry.operators import cleaning, enrich, profiling
from quarry.operators.ranking import stratified_split
from quarry.session import stored, work_dir
from quarry.sources.tables import SCHEMAS, read_table

RESUME_COLUMNS = ["gender_age_raw", "salary_raw", "desired_position", "location_raw", "employment", "schedule",
                  "experience_raw", "last_employer", "last_position", "education_raw", "updated_raw", "car"]
FLAG_COLUMNS = list(rf.EMPLOYMENT_FLAGS) + list(rf.SCHEDULE_FLAGS)
CLEAN_COLUMNS = ["education", "gender", "age", "experience_months", "city", "ready_to_relocate", "ready_for_trips",
                 *FLAG_COLUMNS, "salary_rub", "updated_on", "desired_position", "last_employer", "last_position", "car"]
SALARY_CAP = 1_000_000
SALARY_FLOOR = 1_000
EDUCATION_PIVOT = {"higher": "высшее", "incomplete_higher": "неоконченное высшее",
                   "secondary_special": "среднее специальное", "secondary": "среднее"}


def resumes(spark: SparkSession, root: str) -> DataFrame:
    """Résumés with every column read as text."""
    return read_table(spark, root, "resumes").select(*[F.col(c).cast("string") for c in RESUME_COLUMNS])


def rates(spark: SparkSession, root: str) -> DataFrame:
    """Daily rates, one row per (currency, date), the day-first ``dd/MM/yy`` date parsed."""
    raw = read_table(spark, root, "exchange_rates")
    return enrich.dedupe_rates(raw, F.try_to_date(F.col("date"), "dd/MM/yy"))


def parse_columns(df: DataFrame) -> DataFrame:
    """Adds every parsed column next to the raw text."""
    ga, loc = F.col("gender_age_raw"), F.col("location_raw")
    return df.withColumns({
        "education": rf.education_level(F.col("education_raw")),
        "gender": rf.gender(ga),
        "age": rf.age(ga),
        "experience_months": rf.experience_months(F.col("experience_raw")),
        "city": rf.resume_city(loc),
        "ready_to_relocate": rf.ready_to_relocate(loc),
        "ready_for_trips": rf.ready_for_trips(loc),
        **rf.list_flags(F.col("employment"), rf.EMPLOYMENT_FLAGS),
        **rf.list_flags(F.col("schedule"), rf.SCHEDULE_FLAGS),
        "amount": rf.salary_amount(F.col("salary_raw")),
        "currency": rf.salary_currency(F.col("salary_raw")),
        "updated_on": F.try_to_date(F.col("updated_raw"), "dd.MM.yyyy HH:mm"),
    })


def with_salary(parsed: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Adds salary_rub and rate_missing from the rate of the update date."""
    return enrich.convert_currency(parsed, rates_df, F.col("amount"), "currency", "updated_on")


def parsed_resumes(spark: SparkSession, root: str) -> DataFrame:
    return with_salary(parse_columns(resumes(spark, root)), rates(spark, root))


def clean_resumes(parsed: DataFrame, left: float = 3.0, right: float = 4.0) -> DataFrame:
    """Deduplicate, drop rows without employer or position, fill experience with the median,
    drop salary outliers, experience longer than age, and improbable log ages. Rows whose
    compared value is null are kept at every step."""
    df = parsed.select(*CLEAN_COLUMNS).dropDuplicates()
    # The median and the log-age statistics are scalar subqueries over these rows; materialising
    # them once keeps each statistic from re-running the parse, rate join and deduplication.
    df = df.dropna(subset=["last_employer", "last_position"]).checkpoint(eager=True)
    df = cleaning.fill_with_median(df, "experience_months")
    df = df.where(~F.coalesce((F.col("salary_rub") < SALARY_FLOOR) | (F.col("salary_rub") > SALARY_CAP), F.lit(False)))
    df = df.where(~F.coalesce(F.col("experience_months") / 12 > F.col("age"), F.lit(False)))
    stats = cleaning.log_zscore_stats(df, "age", left, right)
    return df.where(~F.coalesce(cleaning.log_zscore_outside(df, "age", stats), F.lit(False)))


# ---------------------------------------------------------------- jobs

def resume_cleaning_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The cleaned résumé table, written as Parquet and returned from the written files."""
    out = out or work_dir(spark, "resume_cleaning")
    clean_resumes(parsed_resumes(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def education_level_job(spark: SparkSession, root: str) -> DataFrame:
    return resumes(spark, root).select("education_raw", rf.education_level(F.col("education_raw")).alias("education"))


def gender_age_job(spark: SparkSession, root: str) -> DataFrame:
    ga = F.col("gender_age_raw")
    return resumes(spark, root).select("gender_age_raw", rf.gender(ga).alias("gender"), rf.age(ga).alias("age"))


def experience_months_job(spark: SparkSession, root: str) -> DataFrame:
    return resumes(spark, root).select("experience_raw", rf.experience_months(F.col("experience_raw")).alias("experience_months"))


def resume_city_job(spark: SparkSession, root: str) -> DataFrame:
    return resumes(spark, root).select("location_raw", rf.resume_city(F.col("location_raw")).alias("city"))


def relocation_and_trips_job(spark: SparkSession, root: str) -> DataFrame:
    loc = F.col("location_raw")
    return resumes(spark, root).select("location_raw", rf.ready_to_relocate(loc).alias("ready_to_relocate"),
                                       rf.ready_for_trips(loc).alias("ready_for_trips"))


def salary_parse_job(spark: SparkSession, root: str) -> DataFrame:
    s = F.col("salary_raw")
    return resumes(spark, root).select("salary_raw", rf.salary_amount(s).alias("amount"),
                                       rf.salary_currency(s).alias("currency"))


def salary_in_rubles_job(spark: SparkSession, root: str) -> DataFrame:
    return parsed_resumes(spark, root).select("salary_raw", "updated_raw", "currency", "updated_on", "salary_rub",
                                              "rate_missing")


def employment_schedule_flags_job(spark: SparkSession, root: str) -> DataFrame:
    df = resumes(spark, root)
    flags = {**rf.list_flags(F.col("employment"), rf.EMPLOYMENT_FLAGS), **rf.list_flags(F.col("schedule"), rf.SCHEDULE_FLAGS)}
    return df.select("employment", "schedule", *[expr.alias(name) for name, expr in flags.items()])


def resume_duplicates_removed_job(spark: SparkSession, root: str) -> DataFrame:
    return resumes(spark, root).dropDuplicates()


def drop_missing_employer_job(spark: SparkSession, root: str) -> DataFrame:
    return resumes(spark, root).dropna(subset=["last_employer", "last_position"])


def salary_range_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    df = parsed_resumes(spark, root)
    return df.where((F.col("salary_rub") < SALARY_FLOOR) | (F.col("salary_rub") > SALARY_CAP)).select("salary_raw", "salary_rub")


def experience_age_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    df = resumes(spark, root).select(
        "gender_age_raw", rf.age(F.col("gender_age_raw")).alias("age"),
        rf.experience_months(F.col("experience_raw")).alias("experience_months"))
    return df.where(F.col("experience_months") / 12 >= F.col("age"))


def age_log_zscore_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    df = resumes(spark, root).select("gender_age_raw", rf.age(F.col("gender_age_raw")).alias("age"))
    stats = cleaning.log_zscore_stats(df, "age")
    outside = cleaning.log_zscore_outside(df, "age", stats)
    return df.where(F.coalesce(outside, F.lit(False))).select(
        "gender_age_raw", "age", F.ln(F.col("age").cast("double")).alias("log_age"))


def age_log_zscore_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    """The bounds and the skewness of log age that the outlier rule uses."""
    df = resumes(spark, root).select(rf.age(F.col("gender_age_raw")).alias("age"))
    return cleaning.log_zscore_stats(df, "age")


def resume_describe_job(spark: SparkSession, root: str) -> DataFrame:
    return profiling.describe_text(resumes(spark, root))


def age_mode_job(spark: SparkSession, root: str) -> DataFrame:
    df = resumes(spark, root).select(rf.age(F.col("gender_age_raw")).alias("age"))
    return profiling.mode_with_count(df, "age", "age_mode")


def salary_summary_job(spark: SparkSession, root: str) -> DataFrame:
    df = parsed_resumes(spark, root)
    stats = df.agg(
        F.median("salary_rub").cast("double").alias("median_salary"),
        F.max("salary_rub").alias("max_salary"),
        F.count_if(F.col("salary_rub") > SALARY_CAP).alias("above_million"),
        F.max("experience_months").alias("max_experience_months"))
    return stats.select(
        "median_salary", F.rint(F.col("median_salary") / 1000).cast("bigint").alias("median_thousands"),
        "max_salary", F.col("above_million").cast("bigint"), F.col("max_experience_months").cast("int"))


def age_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    df = resumes(spark, root).select(rf.age(F.col("gender_age_raw")).alias("age"))
    return profiling.equal_width_histogram(df, "age", 10)


def _median_by(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.median("salary_rub").cast("double").alias("median_salary"),
                                 F.count(F.lit(1)).cast("bigint").alias("rows"))


def median_salary_by_education_job(spark: SparkSession, root: str) -> DataFrame:
    df = parsed_resumes(spark, root).where((F.col("salary_rub") < SALARY_CAP) & F.col("education").isNotNull())
    return _median_by(df, ["education"])


def median_salary_by_relocation_trips_job(spark: SparkSession, root: str) -> DataFrame:
    df = parsed_resumes(spark, root).dropna(subset=["salary_rub", "ready_to_relocate", "ready_for_trips"])
    return _median_by(df, ["ready_to_relocate", "ready_for_trips"])


def _box(df: DataFrame, by: str, value: str) -> DataFrame:
    """Box-plot statistics of the non-null values in each group.

    Equal values are counted first, so the rest works on one row per group and value. The whiskers end at
    the last values within 1.5 times the range between the quartiles."""
    counts = stored(df.where(F.col(value).isNotNull()).groupBy(by, F.col(value).cast("double").alias("x")).agg(F.count("*").alias("n")), "value-counts")
    quartiles = F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n"))
    boxes = counts.groupBy(F.col(by).alias("_by")).agg(quartiles.alias("q"), F.min("x").alias("min"), F.max("x").alias("max"), F.sum("n").alias("rows"))
    reach = 1.5 * (F.col("q")[2] - F.col("q")[0])
    inside = F.col("x").between(F.col("q")[0] - reach, F.col("q")[2] + reach)
    return (counts.join(boxes, F.col(by).eqNullSafe(F.col("_by"))).groupBy(by, "q", "min", "max", "rows")
            .agg(F.min(F.when(F.col("x") >= F.col("q")[0] - reach, F.col("x"))).alias("lower_whisker"),
                 F.max(F.when(F.col("x") <= F.col("q")[2] + reach, F.col("x"))).alias("upper_whisker"), F.sum(F.when(inside, 0).otherwise(F.col("n"))).alias("outliers"))
            .select(by, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "min", "max", "lower_whisker", "upper_whisker",
                    F.col("outliers").cast("bigint"), F.col("rows").cast("bigint")))


def salary_box_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    return _box(parsed_resumes(spark, root).where(F.col("salary_rub") < SALARY_CAP), "city", "salary_rub")


def resume_box_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of age, experience and salary over all résumés, one row for each."""
    names = ["age", "experience_months", "salary_rub"]
    cells = F.array(*(F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("value")) for c in names))
    boxes = _box(parsed_resumes(spark, root).select(F.inline(cells)), "variable", "value")
    return spark.createDataFrame([(c,) for c in names], "variable string").join(boxes, "variable", "left").fillna(0, subset=["rows", "outliers"])


def salary_pivot_age_education_job(spark: SparkSession, root: str) -> DataFrame:
    df = parsed_resumes(spark, root).dropna(subset=["age", "education", "salary_rub"])
    pivot = df.groupBy("age").pivot("education", list(EDUCATION_PIVOT.values())).agg(F.median("salary_rub"))
    return pivot.select("age", *[F.col(f"`{level}`").cast("double").alias(name) for name, level in EDUCATION_PIVOT.items()]) \
        .orderBy("age")


def salary_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    df = parsed_resumes(spark, root).dropna(subset=["city", "salary_rub"])
    q = df.groupBy("city").agg(
        F.percentile_approx("salary_rub", [0.25, 0.5, 0.75], 10000).alias("_q"), F.count(F.lit(1)).alias("rows"))
    return q.select("city", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
                    F.col("rows").cast("bigint"))


def experience_median_fill_job(spark: SparkSession, root: str) -> DataFrame:
    df = resumes(spark, root).dropna(subset=["last_employer", "last_position"]) \
        .select("experience_raw", rf.experience_months(F.col("experience_raw")).alias("experience_months"))
    return cleaning.fill_with_median(df, "experience_months", flag="filled")


def resume_numeric_describe_job(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, deviation, min, quartiles and max of age, experience and rouble salary."""
    return profiling.describe_numeric(parsed_resumes(spark, root), ["age", "experience_months", "salary_rub"])


def salary_holdout(cleaned: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Résumés with a salary, and ``split``: exactly ceil(``fraction`` N) are for validation, by seed and values alone."""
    known = cleaned.where("salary_rub is not null")
    keyed = known.withColumns({"_values": F.sha2(F.to_json(F.struct(*known.columns)), 256), "_all": F.lit(0)})
    return stratified_split(keyed, ["_all"], "_values", fraction, seed).drop("_values", "_all")


def predict_salaries(cleaned: DataFrame, model_dir: str) -> DataFrame:
    """(salary_rub, predicted_rub) of held-out résumés, learned from the others.

    The model is saved under ``model_dir``, with its mean absolute error and that of the held-out median in ``quality``."""
    split = stored(salary_holdout(cleaned), "resumes-with-salary")
    model = salaries.fit_salaries(split.where("split = 'train'").drop("split"))
    model.write().overwrite().save(f"{model_dir}/pipeline")
    found = stored(salaries.with_predicted_salary(model, split.where("split = 'validation'")).select("salary_rub", "predicted_rub"), "predicted-salaries")
    median = found.agg(F.percentile("salary_rub", 0.5)).scalar()
    found.agg(F.avg(F.abs(F.col("salary_rub") - F.col("predicted_rub"))).alias("mean_error"),
              F.avg(F.abs(F.col("salary_rub") - median)).alias("mean_error_of_median")).write.mode("overwrite").parquet(f"{model_dir}/quality")
    return found


def resume_salary_model_job(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """The desired salary of held-out résumés, predicted from their other cleaned columns."""
    return predict_salaries(clean_resumes(parsed_resumes(spark, root)), model_dir or work_dir(spark, "salary_model"))
