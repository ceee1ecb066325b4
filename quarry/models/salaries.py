"""The salary that a résumé asks for, from its other columns.

The model is linear in the logarithm of the salary and fitted with the Huber loss, so a few extreme wishes weigh
little and a prediction is near the median of similar résumés. Texts are hashed word by word and categories as they
are. Values that were never seen, and nulls, thus need no table: they land on weights that are shared or zero.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

SALARY = "salary_rub"
#: Columns whose words count; other texts are categories.
WORDS = ("desired_position", "last_position")
SIZE = 1 << 9
REGULARISATION = 0.6


def words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")


def prepared(rows: DataFrame) -> DataFrame:
    """Words of texts; numbers as tens of units, with a category for their range; categories with their column's name in front."""
    added = {}
    for field in rows.schema:
        column = F.col(field.name)
        if field.name == SALARY:
            continue
        if field.name in WORDS:
            added[f"_words_{field.name}"] = words(column)
        elif isinstance(field.dataType, NumericType):
            number = column.cast("double")
            added[f"_number_{field.name}"] = F.coalesce(F.log1p(F.abs(number)), F.lit(0.0))
            added[f"_text_{field.name}"] = F.coalesce(F.floor(F.log2(F.abs(number) + 1) * 2).cast("string"), F.lit(""))
        elif isinstance(field.dataType, BooleanType) or field.dataType.typeName() == "string":
            added[f"_text_{field.name}"] = F.coalesce(column.cast("string"), F.lit(""))
    return rows.withColumns(added)


def fit_salaries(rows: DataFrame) -> PipelineModel:
    """Learn from cleaned résumés with a salary above 0."""
    known = prepared(rows.where(F.col(SALARY) > 0)).withColumn("_log_salary", F.log(SALARY))
    hashed = [x for x in known.columns if x.startswith(("_text_", "_number_"))]
    texts = [x for x in known.columns if x.startswith("_words_")]
    return Pipeline(stages=[
        FeatureHasher(inputCols=hashed, outputCol="_hashed", numFeatures=SIZE),
        *(HashingTF(inputCol=x, outputCol=f"{x}_hashed", numFeatures=SIZE, binary=True) for x in texts),
        VectorAssembler(inputCols=["_hashed", *(f"{x}_hashed" for x in texts)], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="_log_salary", predictionCol="_predicted_log", loss="huber", regParam=REGULARISATION, maxIter=100),
    ]).fit(known)


def with_predicted_salary(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The rows with ``predicted_rub``, always above 0."""
    # Sums over partitions may differ in their last digits from run to run.
    return model.transform(prepared(rows)).select(*rows.columns, F.greatest(F.round(F.exp("_predicted_log"), 2), F.lit(0.01)).alias("predicted_rub"))
