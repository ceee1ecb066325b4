"""Web-session jobs against independent DuckDB SQL, on the regular and the irregular tables."""

from __future__ import annotations

import pytest

from quarry.plans import sessions as S
from quarry.plans import sessions_sql as Q
from tests.compare import assert_same_rows

CASES = [
    (S.label_sessions_job, Q.LABELLED_SESSIONS),
    (S.target_event_hits_job, Q.TARGET_HITS),
    (S.desktop_brand_overwrite_job, Q.DESKTOP_BRANDS),
    (S.os_mode_by_brand_job, Q.OS_MODE_PER_BRAND),
    (S.os_fill_by_brand_mode_job, Q.OS_FILLED_BY_BRAND_MODE),
    (S.screen_resolution_parse_job, Q.SCREEN_DIMENSIONS),
    (S.screen_area_ratio_job, Q.SCREEN_AREA_RATIO),
    (S.country_group_job, Q.COUNTRY_GROUPS),
    (S.city_group_job, Q.CITY_GROUPS),
    (S.is_mobile_flag_job, Q.MOBILE_FLAGS),
    (S.collapse_rare_devices_job, Q.RARE_DEVICES_COLLAPSED),
    (S.visit_calendar_parts_job, Q.VISIT_CALENDAR_PARTS),
    (S.visit_calendar_counts_job, Q.VISIT_CALENDAR_COUNTS),
    (S.session_foreign_key_check_job, Q.UNKNOWN_HIT_SESSIONS),
    (S.session_distinct_profile_job, Q.DISTINCT_VALUES_PER_COLUMN),
    (S.session_top_values_job, Q.TOP_VALUE_BUCKETS),
    (S.event_pair_counts_job, Q.EVENT_PAIR_COUNTS),
    (S.required_columns_report_job, Q.REQUIRED_COLUMNS_REPORT),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck_cache, job, sql):
    assert_same_rows(job(spark, root).collect(), duck_cache(root).sql(sql).fetchall())


def test_null_profile(spark, root, duck_cache):
    got = S.session_null_profile_job(spark, root)
    assert [f.name for f in got.schema.fields] == ["column_name", "data_type", "non_null", "null_pct"]
    rows = got.collect()
    assert {r.data_type for r in rows} >= {"string", "int", "date"}
    assert_same_rows([(r.column_name, r.non_null, r.null_pct) for r in rows], duck_cache(root).sql(Q.NULL_PROFILE).fetchall())
