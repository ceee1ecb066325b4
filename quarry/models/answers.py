"""The chance that a user answers a question correctly, from what was known before the answer.

How hard a question is comes from the training answers to it, and how good a user is from their own earlier
answers. A training row must not see its own answer in its question's difficulty, or the model would learn to
read it there. So training rows are dealt to folds, and each sees the answers of the other folds alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import hash32
from quarry.operators.ranking import roc_auc
from quarry.session import stored

FOLDS = 5
SEED = 42
#: Answers at the overall rate that are added to those of a question and to those of a user.
QUESTION_PRIOR, USER_PRIOR = 5.0, 5.0
FEATURES = ["question", "user", "user_in_part", "answers", "watched", "elapsed", "explained", "unexplained"]


def last_answers(rows: DataFrame, share: int = 5) -> DataFrame:
    """Adds ``held_out``: whether an answer is among the last floor(k / ``share``) of its user's k.

    Answers count by timestamp, then row_id. ``earlier_answers`` tells how many have a smaller timestamp, so only
    answers of the same moment need ordering.
    """
    sizes = stored(rows.groupBy(F.col("user_id").alias("_user")).agg(F.count("*").alias("_answers")), "answers-per-user")
    place = F.col("earlier_answers") + F.row_number().over(Window.partitionBy("user_id", "timestamp").orderBy("row_id"))
    joined = rows.withColumn("_place", place).join(sizes, F.col("user_id") == F.col("_user"))
    return joined.select(*rows.columns, (F.col("_place") > F.col("_answers") - F.floor(F.col("_answers") / share)).alias("held_out"))


def log_odds(correct: Column, answers: Column, rate: Column, prior: float) -> Column:
    """Log-odds of a share of correct answers, drawn towards the overall rate when there are few."""
    share = (correct + rate * prior) / (answers + prior)
    return F.log(share / (1 - share))


@dataclass
class AnswerModel:
    """A fitted model: the answers to each question (question_id, answers, correct), the overall rate, and weights."""

    questions: DataFrame
    rate: float
    weights: LogisticRegressionModel

    def probability(self, rows: DataFrame) -> DataFrame:
        """The rows with ``probability``; questions that were never answered count as average ones."""
        known = self.questions.select(F.col("question_id").alias("_question"), F.col("answers").alias("_answers"), F.col("correct").alias("_correct"))
        joined = rows.join(known, F.col("content_id") == F.col("_question"), "left")
        scored = self.weights.transform(_vectors(joined, self.rate, F.coalesce("_correct", F.lit(0)), F.coalesce("_answers", F.lit(0))))
        # Sums over partitions may differ in their last digits from run to run.
        return scored.select(*rows.columns, F.round(vector_to_array("probability")[1], 6).alias("probability"))

    def save(self, path: str) -> None:
        self.questions.withColumn("rate", F.lit(self.rate)).write.mode("overwrite").parquet(f"{path}/questions")
        self.weights.write().overwrite().save(f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AnswerModel:
        questions = spark.read.parquet(f"{path}/questions")
        return cls(questions.drop("rate"), questions.select("rate").first()[0], LogisticRegressionModel.load(f"{path}/weights"))


def _vectors(rows: DataFrame, rate: float, correct: Column, answers: Column) -> DataFrame:
    overall, zero = F.lit(rate), F.lit(0)
    explained = F.col("prior_question_had_explanation")
    values = {
        "question": log_odds(correct, answers, overall, QUESTION_PRIOR),
        "user": log_odds(F.col("earlier_correct"), F.col("earlier_answers"), overall, USER_PRIOR),
        "user_in_part": log_odds(F.coalesce("part_correct", zero), F.coalesce("part_answers", zero), overall, USER_PRIOR),
        "answers": F.log1p("earlier_answers"),
        "watched": F.coalesce("watched_before", zero).cast("double"),
        "elapsed": F.log1p(F.greatest(F.coalesce(F.col("prior_question_elapsed_time").cast("double"), F.lit(0.0)), F.lit(0.0)) / 1000),
        "explained": F.coalesce(explained, F.lit(False)).cast("double"),
        "unexplained": F.coalesce(~explained, F.lit(False)).cast("double"),
    }
    named = rows.withColumns({f"_f_{name}": values[name] for name in FEATURES})
    return VectorAssembler(inputCols=[f"_f_{x}" for x in FEATURES], outputCol="_features").transform(named)


def fit_answers(training: DataFrame) -> AnswerModel:
    """Learn from answered questions with their history, as ``plans.learning.answer_history`` returns them."""
    rows = training.withColumn("_fold", hash32(F.col("row_id"), SEED) % FOLDS)
    right = F.count_if(F.col("answered_correctly") == 1)
    by_fold = stored(rows.groupBy(F.col("content_id").alias("question_id"), F.col("_fold").alias("_own")).agg(F.count("*").alias("answers"), right.alias("correct")), "answers-by-fold")
    questions = stored(by_fold.groupBy("question_id").agg(F.sum("answers").alias("answers"), F.sum("correct").alias("correct")), "answers-by-question")
    total = questions.agg(F.sum("answers"), F.sum("correct")).first()
    if not total[0]:
        raise ValueError("there are no answers to learn from")
    rate = (total[1] + 1) / (total[0] + 2)
    others = stored(by_fold.join(questions.toDF("_question", "_answers", "_correct"), F.col("question_id") == F.col("_question"))
                    .select("_question", "_own", (F.col("_answers") - F.col("answers")).alias("_answers"), (F.col("_correct") - F.col("correct")).alias("_correct")), "answers-of-other-folds")
    joined = rows.join(others, (F.col("content_id") == F.col("_question")) & (F.col("_fold") == F.col("_own")))
    vectors = _vectors(joined, rate, F.col("_correct"), F.col("_answers")).select("_features", (F.col("answered_correctly") == 1).cast("double").alias("_label"))
    weights = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=1e-4, maxIter=50).fit(stored(vectors, "answer-vectors"))
    return AnswerModel(questions, rate, weights)


def held_out_auc(scored: DataFrame) -> DataFrame:
    """One row with the ROC-AUC of ``probability`` against correct answers."""
    return roc_auc(scored.withColumn("_label", (F.col("answered_correctly") == 1).cast("int")), "_label", "probability")
