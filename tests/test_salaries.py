"""The salary model on résumés in their thousands: near the median of similar ones, and better where columns matter."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quarry.models import salaries
from quarry.plans import resumes
from quarry.session import stored


@pytest.fixture(scope="module")
def parsed(spark):
    return stored(resumes.parsed_resumes(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")), "test-resumes")


def errors(spark, folder):
    return spark.read.parquet(f"{folder}/quality").first()


def test_salary_errors(spark, parsed, tmp_path):
    known = resumes.clean_resumes(parsed).where("salary_rub is not null").count()
    found = resumes.predict_salaries(resumes.clean_resumes(parsed), str(tmp_path / "plain"))
    assert known >= 2000 and found.count() == -(-known // 5)
    assert found.where("predicted_rub is null or predicted_rub <= 0").count() == 0
    assert errors(spark, tmp_path / "plain").mean_error <= 1.1 * errors(spark, tmp_path / "plain").mean_error_of_median

    paid = F.when(F.col("education") == "высшее", F.col("salary_rub") * 5).otherwise(F.col("salary_rub"))
    resumes.predict_salaries(resumes.clean_resumes(parsed.withColumn("salary_rub", paid)), str(tmp_path / "paid"))
    assert errors(spark, tmp_path / "paid").mean_error < 0.8 * errors(spark, tmp_path / "paid").mean_error_of_median

    model = PipelineModel.load(str(tmp_path / "plain" / "pipeline"))
    some = resumes.clean_resumes(parsed).limit(5)
    empty = some.select(*(F.lit(None).cast(x.dataType).alias(x.name) for x in some.schema))
    new = some.withColumns({"city": F.lit("Атлантида"), "desired_position": F.lit("смотритель маяка")})
    assert all(r.predicted_rub > 0 for df in (empty, new) for r in salaries.with_predicted_salary(model, df).collect())
