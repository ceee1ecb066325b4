"""Learning-log jobs: question parts, lecture history, accuracy per part, correlations.

The log is the large table (one row per answered question or watched lecture, one heavy user
holding a few percent of it). Questions and lectures are fixed dimension tables; they are
joined with plain equi-joins that the planner broadcasts because their scans are far below the
broadcast threshold. The lecture history is reduced to distinct (user, part) pairs before it is
joined back, so the join carries at most seven rows per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models import answers
from quarry.operators import enrich, profiling
from quarry.operators.history import time_slices, with_earlier_totals
from quarry.session import stored, work_dir
from quarry.sources.tables import read_table


def interactions(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "interactions", columns)


def questions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "questions", ["question_id", "part"])


def lectures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lectures", ["lecture_id", "part"])


def enrich_log(log: DataFrame, questions_df: DataFrame, lectures_df: DataFrame) -> DataFrame:
    """Every log row with ``part`` and ``watched_lecture``."""
    with_parts = enrich.question_parts(log, questions_df)
    return enrich.watched_lecture_flag(with_parts, enrich.user_lecture_parts(log, lectures_df))


def known_question_rows(log: DataFrame, questions_df: DataFrame) -> DataFrame:
    """Question rows whose content id is a known question, one row per row_id, with ``part``."""
    return enrich.question_parts(log.dropDuplicates(["row_id"]), questions_df) \
        .where((F.col("content_type_id") == 0) & F.col("part").isNotNull())


def part_accuracy(log: DataFrame, questions_df: DataFrame, digits: int | None = 2) -> DataFrame:
    rows = known_question_rows(log, questions_df)
    out = rows.groupBy("part").agg(F.count(F.lit(1)).cast("bigint").alias("answered"),
                                   F.count_if(F.col("answered_correctly") == 1).cast("bigint").alias("correct"))
    ratio = F.col("correct") / F.col("answered")
    if digits is not None:
        scale = float(10 ** digits)
        ratio = F.rint(ratio * scale) / scale
    return out.withColumn("accuracy", ratio.cast("double"))


def answer_history(log: DataFrame, questions_df: DataFrame, lectures_df: DataFrame) -> DataFrame:
    """Every answered question, once for each row_id, with what its user had done at strictly earlier times.

    Adds part, earlier_answers and earlier_correct, the same within the question's part (part_answers,
    part_correct), and watched_before: 1 if a lecture of that part was watched earlier, else 0. The last
    three are null for unknown questions."""
    parts = enrich.question_parts(log.dropDuplicates(["row_id"]), questions_df)
    lecture = lectures_df.select(F.col("lecture_id").alias("_lid"), F.col("part").alias("_lpart"))
    is_question = F.col("content_type_id") == 0
    events = parts.join(lecture, ~is_question & (F.col("content_id") == F.col("_lid")), "left").select(
        *log.columns, F.when(is_question, F.col("part")).otherwise(F.col("_lpart")).alias("part"))
    asked, correct = is_question.cast("int"), (is_question & (F.col("answered_correctly") == 1)).cast("int")
    slices = time_slices(events, "user_id", "timestamp")
    by_user = with_earlier_totals(slices, ["user_id"], "timestamp", {"earlier_answers": asked, "earlier_correct": correct})
    by_part = with_earlier_totals(by_user, ["user_id", "part"], "timestamp",
                                  {"part_answers": asked, "part_correct": correct, "watched_before": (~is_question).cast("int")})
    known = F.col("part").isNotNull()
    return by_part.where(is_question).drop("_slice").withColumns({
        "part_answers": F.when(known, F.col("part_answers")), "part_correct": F.when(known, F.col("part_correct")),
        "watched_before": F.when(known, (F.col("watched_before") > 0).cast("int"))})


# ---------------------------------------------------------------- jobs

def learning_log_enrichment_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Enrich the whole log, write it as a Parquet table and return the written table."""
    out = out or work_dir(spark, "learning_log_enriched")
    enrich_log(interactions(spark, root), questions(spark, root), lectures(spark, root)) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def question_part_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    log = interactions(spark, root, ["row_id", "content_id", "content_type_id"])
    return enrich.question_parts(log, questions(spark, root))


def watched_lecture_flag_job(spark: SparkSession, root: str) -> DataFrame:
    log = interactions(spark, root, ["row_id", "user_id", "content_id", "content_type_id"])
    return enrich_log(log, questions(spark, root), lectures(spark, root)) \
        .select("row_id", "user_id", "part", "watched_lecture")


def lecture_parts_per_user_job(spark: SparkSession, root: str) -> DataFrame:
    log = interactions(spark, root, ["user_id", "content_id", "content_type_id"])
    users = log.select("user_id").distinct()
    sets = enrich.user_lecture_parts(log, lectures(spark, root)) \
        .groupBy(F.col("user_id").alias("_uid")).agg(F.sort_array(F.collect_set("part")).alias("_parts"))
    joined = users.join(sets, users["user_id"] == sets["_uid"], "left")
    return joined.select("user_id", F.coalesce(F.col("_parts"), F.array().cast("array<int>")).alias("lecture_parts"))


def part_accuracy_job(spark: SparkSession, root: str) -> DataFrame:
    log = interactions(spark, root, ["row_id", "content_id", "content_type_id", "answered_correctly"])
    return part_accuracy(log, questions(spark, root))


def correctness_correlations_job(spark: SparkSession, root: str) -> DataFrame:
    cols = ["row_id", "user_id", "content_id", "content_type_id", "answered_correctly", "prior_question_elapsed_time"]
    log = interactions(spark, root, cols)
    enriched = enrich_log(log.dropDuplicates(["row_id"]), questions(spark, root), lectures(spark, root))
    rows = enriched.where((F.col("content_type_id") == 0) & F.col("part").isNotNull())
    y = F.col("answered_correctly").cast("double")
    aggs = []
    features = ["part", "prior_question_elapsed_time", "watched_lecture"]
    for i, name in enumerate(features):
        x = F.col(name).cast("double")
        both = x.isNotNull() & y.isNotNull()
        aggs += [F.corr(F.when(both, x), F.when(both, y)).alias(f"_r{i}"), F.count_if(both).alias(f"_n{i}"),
                 F.var_samp(F.when(both, x)).alias(f"_vx{i}"), F.var_samp(F.when(both, y)).alias(f"_vy{i}")]
    stats = rows.agg(*aggs)
    cells = F.array(*[
        F.struct(F.lit(name).alias("feature"),
                 F.when((F.col(f"_n{i}") >= 2) & (F.col(f"_vx{i}") > 0) & (F.col(f"_vy{i}") > 0),
                        F.col(f"_r{i}")).cast("double").alias("pearson"),
                 F.col(f"_n{i}").cast("bigint").alias("pairs"))
        for i, name in enumerate(features)])
    return stats.select(F.inline(cells))


def question_part_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    log = interactions(spark, root, ["row_id", "content_id", "content_type_id"])
    return profiling.equal_width_histogram(known_question_rows(log, questions(spark, root)), "part", 14)


def answer_history_features_job(spark: SparkSession, root: str) -> DataFrame:
    """What each user had answered and watched before every question, so that a model learns nothing from the future."""
    log = interactions(spark, root, ["row_id", "timestamp", "user_id", "content_id", "content_type_id", "answered_correctly"])
    return answer_history(log, questions(spark, root), lectures(spark, root)).select(
        "row_id", "user_id", "part", "earlier_answers", "earlier_correct", "part_answers", "part_correct", "watched_before")


def answer_correctness_model_job(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """The chance of a correct answer for the last fifth of each user's answers, learned from the others.

    The model is saved under ``model_dir``, with the held-out ROC-AUC beside it in ``quality``."""
    model_dir = model_dir or work_dir(spark, "answer_model")
    history = answer_history(interactions(spark, root), questions(spark, root), lectures(spark, root))
    rows = stored(answers.last_answers(history), "answers-with-history")
    model = answers.fit_answers(rows.where("not held_out"))
    model.save(model_dir)
    scored = stored(model.probability(rows.where("held_out")), "scored-answers")
    answers.held_out_auc(scored).write.mode("overwrite").parquet(f"{model_dir}/quality")
    return scored.select("row_id", "user_id", "probability")
