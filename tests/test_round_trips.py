"""Tables that are written and read again, box statistics, and the boosted model's number of trees."""

from __future__ import annotations

import numpy as np
import pytest
from quarry.plans import  resumes, sessions, sessions_sql
from quarry.streaming.tables import VersionedTable
from tests.compare import assert_same_rows


def test_unreadable_commit_log_is_an_error(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), "id int")
    assert table.latest_version() is None
    table.write_version(spark.createDataFrame([(1,)], "id int"), 0)
    for part in (tmp_path / "t" / "_commits").glob("*part-*"):
        part.write_bytes(b"not a table")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.previous(1)
    assert table.read(0).count() == 1


def test_conversion_rates(spark, root, duck_cache):
    assert_same_rows(sessions.conversion_rates_job(spark, root).collect(), duck_cache(root).execute(sessions_sql.CONVERSION_RATES).fetchall())


def test_box_stats_over_all_resumes(spark, small_root):
    table = resumes.parsed_resumes(spark, small_root).select("age", "experience_months", "salary_rub").toPandas()
    found = {r.variable: r for r in resumes.resume_box_stats_job(spark, small_root).collect()}
    for name in table.columns:
        x = table[name].dropna().to_numpy(float)
        q1, median, q3 = np.quantile(x, [0.25, 0.5, 0.75])
        inside = (x >= q1 - 1.5 * (q3 - q1)) & (x <= q3 + 1.5 * (q3 - q1))
        want = [q1, median, q3, x.min(), x.max(), x[inside].min(), x[inside].max(), (~inside).sum(), len(x)]
        assert list(found[name])[1:] == pytest.approx(want)
