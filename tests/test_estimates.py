"""Estimates against exact values, and draws that tell every image apart."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import profiling
from quarry.plans import resumes, sessions


def test_log_age_bounds(spark, small_root):
    ages = resumes.gender_age_job(spark, small_root).select("age").toPandas()["age"].dropna().to_numpy(float)
    logs = np.log(ages[ages > 0])
    mean, sd = logs.mean(), logs.std(ddof=1)
    found = resumes.age_log_zscore_bounds_job(spark, small_root).first()
    assert (found["mean"], found.sd, found.lower, found.upper) == pytest.approx((mean, sd, mean - 3 * sd, mean + 4 * sd))
    assert found.skewness == pytest.approx(((logs - mean) ** 3).mean() / logs.std() ** 3)
    assert found.n == len(logs)


def test_salary_quantiles_lie_at_their_ranks(spark, small_root):
    table = resumes.parsed_resumes(spark, small_root).select("city", "salary_rub").dropna().toPandas()
    exact = {city: np.sort(x.to_numpy(float)) for city, x in table.groupby("city")["salary_rub"]}
    found = resumes.salary_quantiles_approx_job(spark, small_root).collect()
    assert {r.city: r["rows"] for r in found} == {city: len(x) for city, x in exact.items()}
    for r in found:
        salaries = exact[r.city]
        for share, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            below, up_to = np.searchsorted(salaries, value, "left"), np.searchsorted(salaries, value, "right")
            slack = 1 + len(salaries) / 1000
            assert below - slack <= share * len(salaries) <= up_to + slack


def test_approximate_distinct_counts(spark, small_root):
    found = {(r.table_name, r.column_name): r.approx_distinct for r in sessions.session_distinct_profile_approx_job(spark, small_root).collect()}
    for name, table in (("sessions", sessions.sessions(spark, small_root)), ("hits", sessions.hits(spark, small_root))):
        for r in profiling.distinct_profile(table).collect():
            assert found.pop((name, r.column_name)) == pytest.approx(r.distinct_values, rel=0.05), r.column_name
    assert not found
