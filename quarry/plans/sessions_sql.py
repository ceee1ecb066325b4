"""Independent DuckDB statements of the results of the web-session jobs whose result SQL states exactly.

Each constant reads the raw tables as views named ``sessions`` and ``hits``; tests run them
next to the Spark jobs and compare the two results as multisets.
"""

from quarry.functions.sessions import CAPITAL_CITIES, LARGE_CITIES, SNG_COUNTRIES, TARGET_ACTIONS


def _in_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_TARGETS = _in_list(TARGET_ACTIONS)
_AREA = ("CASE WHEN regexp_full_match(device_screen_resolution, '[0-9]+x[0-9]+') THEN "
         "TRY_CAST(split_part(device_screen_resolution, 'x', 1) AS BIGINT) * "
         "TRY_CAST(split_part(device_screen_resolution, 'x', 2) AS BIGINT) END")

TARGET_HITS = f"SELECT * FROM hits WHERE event_action IN ({_TARGETS})"

LABELLED_SESSIONS = f"""
SELECT s.*, CASE WHEN t.sid IS NULL THEN 0 ELSE 1 END::INTEGER AS target
FROM sessions s
LEFT JOIN (SELECT DISTINCT session_id AS sid FROM hits WHERE event_action IN ({_TARGETS})) t ON s.session_id = t.sid
"""

DESKTOP_BRANDS = """
SELECT session_id, device_category,
       CASE WHEN device_category = 'desktop' THEN 'desktop' ELSE device_brand END AS device_brand
FROM sessions
"""

OS_MODE_PER_BRAND = """
SELECT device_brand, device_os, n AS rows FROM (
  SELECT device_brand, device_os, count(*) AS n,
         row_number() OVER (PARTITION BY device_brand ORDER BY count(*) DESC, device_os) AS rn
  FROM sessions WHERE device_brand IS NOT NULL AND device_os IS NOT NULL GROUP BY 1, 2) WHERE rn = 1
"""

OS_FILLED_BY_BRAND_MODE = f"""
WITH b AS ({DESKTOP_BRANDS.replace('SELECT session_id, device_category,', 'SELECT session_id, device_category, device_os,')}),
m AS (SELECT device_brand, device_os AS mode_os FROM (
  SELECT device_brand, device_os, row_number() OVER (PARTITION BY device_brand ORDER BY count(*) DESC, device_os) AS rn
  FROM b WHERE device_brand IS NOT NULL AND device_os IS NOT NULL GROUP BY 1, 2) WHERE rn = 1)
SELECT b.session_id, b.device_brand, coalesce(b.device_os, m.mode_os) AS device_os
FROM b LEFT JOIN m ON b.device_brand = m.device_brand
"""

SCREEN_DIMENSIONS = """
SELECT session_id,
  CASE WHEN regexp_full_match(device_screen_resolution, '[0-9]+x[0-9]+') THEN TRY_CAST(split_part(device_screen_resolution, 'x', 1) AS BIGINT) END AS screen_width,
  CASE WHEN regexp_full_match(device_screen_resolution, '[0-9]+x[0-9]+') THEN TRY_CAST(split_part(device_screen_resolution, 'x', 2) AS BIGINT) END AS screen_height,
""" + _AREA + """ AS screen_area
FROM sessions
"""

SCREEN_AREA_RATIO = f"""
WITH a AS (SELECT session_id, device_category, {_AREA} AS area FROM sessions),
m AS (SELECT device_category, avg(area) AS mean FROM a GROUP BY 1)
SELECT a.session_id, a.device_category,
  CASE WHEN a.area IS NULL OR m.mean IS NULL OR m.mean = 0 THEN 1.0
       ELSE round_even(a.area / m.mean * 100, 0) / 100 END::DOUBLE AS screen_area_coeff
FROM a LEFT JOIN m ON a.device_category = m.device_category
"""

COUNTRY_GROUPS = f"""
SELECT session_id, geo_country,
  CASE WHEN geo_country = 'Russia' THEN 'Russia' WHEN geo_country IN ({_in_list(SNG_COUNTRIES)}) THEN 'SNG' ELSE 'Other' END AS country_group
FROM sessions
"""

CITY_GROUPS = f"""
SELECT session_id, geo_city,
  CASE WHEN geo_city IN ({_in_list(CAPITAL_CITIES)}) THEN geo_city WHEN geo_city IN ({_in_list(LARGE_CITIES)}) THEN 'Millonaries' ELSE 'Other' END AS city_group
FROM sessions
"""

MOBILE_FLAGS = """
SELECT session_id, device_category, CASE WHEN device_category = 'desktop' THEN 0 ELSE 1 END::INTEGER AS is_mobile FROM sessions
"""


def _top(col: str, k: int) -> str:
    return (f"(SELECT {col} AS v FROM sessions WHERE {col} IS NOT NULL GROUP BY 1 "
            f"ORDER BY count(*) DESC, {col} LIMIT {k})")


RARE_DEVICES_COLLAPSED = f"""
SELECT session_id,
  CASE WHEN device_os IN {_top('device_os', 5)} THEN device_os ELSE 'Other' END AS device_os,
  CASE WHEN device_brand IN {_top('device_brand', 6)} THEN device_brand ELSE 'Other' END AS device_brand,
  CASE WHEN device_browser IN {_top('device_browser', 5)} THEN device_browser ELSE 'Other' END AS device_browser
FROM sessions
"""

_HOUR = ("CASE WHEN regexp_full_match(visit_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
         "THEN CAST(substr(visit_time, 1, 2) AS INTEGER) END")

VISIT_CALENDAR_PARTS = f"""
SELECT session_id, month(visit_date)::INTEGER AS visit_month, {_HOUR} AS visit_hour,
       isodow(visit_date)::INTEGER AS visit_weekday
FROM sessions
"""

VISIT_CALENDAR_COUNTS = f"""
SELECT dimension, value, count(*) AS visits FROM (
  SELECT 'month' AS dimension, month(visit_date)::INTEGER AS value FROM sessions
  UNION ALL SELECT 'weekday', isodow(visit_date)::INTEGER FROM sessions
  UNION ALL SELECT 'hour', {_HOUR} FROM sessions) WHERE value IS NOT NULL GROUP BY 1, 2
"""

UNKNOWN_HIT_SESSIONS = """
SELECT session_id, count(*) AS hits FROM hits
WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM sessions WHERE session_id IS NOT NULL)
GROUP BY 1
"""

_SESSION_COLUMNS = ["session_id", "client_id", "visit_date", "visit_time", "visit_number", "utm_source", "utm_medium",
                    "utm_campaign", "utm_adcontent", "utm_keyword", "device_category", "device_os", "device_brand",
                    "device_model", "device_screen_resolution", "device_browser", "geo_country", "geo_city"]

DISTINCT_VALUES_PER_COLUMN = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM sessions" for c in _SESSION_COLUMNS)

_TOP_COLUMNS = ["utm_source", "utm_medium", "utm_campaign", "utm_adcontent", "utm_keyword", "device_category",
                "device_os", "device_brand", "device_model", "device_screen_resolution", "device_browser",
                "geo_country", "geo_city"]

TOP_VALUE_BUCKETS = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, coalesce({c}, 'NaN') AS value FROM sessions" for c in _TOP_COLUMNS) + """),
f AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM f)
SELECT column_name, CASE WHEN rk <= 10 THEN value ELSE 'Other' END AS bucket, sum(n)::BIGINT AS rows, count(*) AS originals
FROM r GROUP BY 1, 2
"""

EVENT_PAIR_COUNTS = """
SELECT event_category, event_action, count(*) AS hits FROM hits
WHERE event_category IS NOT NULL AND event_action IS NOT NULL GROUP BY 1, 2
"""

NULL_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, "
    f"round_even(100.0 * (count(*) - count({c})) / count(*), 2)::DOUBLE AS null_pct FROM sessions" for c in _SESSION_COLUMNS)

VISIT_NUMBER_AUC = f"""
WITH l AS ({LABELLED_SESSIONS}),
g AS (SELECT visit_number::DOUBLE AS s, count(*) FILTER (WHERE target = 1) AS p, count(*) FILTER (WHERE target = 0) AS n
      FROM l WHERE visit_number IS NOT NULL GROUP BY 1),
c AS (SELECT p, n, coalesce(sum(n) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM g)
SELECT CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (nb + 0.5 * n)) / (sum(p) * sum(n)) END AS auc FROM c
"""

CLASS_WEIGHTS = f"""
WITH l AS ({LABELLED_SESSIONS}),
c AS (SELECT count(*) FILTER (WHERE target = 0) AS n0, count(*) FILTER (WHERE target = 1) AS n1 FROM l)
SELECT 0 AS target, n0 AS rows, 1.0 AS weight FROM c
UNION ALL SELECT 1, n1, CASE WHEN n1 > 0 THEN n0 / n1 END FROM c
"""

UNSHUFFLED_FOLDS = f"""
WITH l AS ({LABELLED_SESSIONS}),
c AS (SELECT count(*) FILTER (WHERE target = 0) AS n0 FROM l),
r AS (SELECT session_id, target, row_number() OVER (PARTITION BY target ORDER BY session_id) - 1 AS rk,
             count(*) OVER (PARTITION BY target) AS n FROM l)
SELECT session_id, target,
       CASE WHEN rk < CASE WHEN target = 0 OR (SELECT n0 FROM c) % 2 = 0 THEN (n + 1) // 2 ELSE n // 2 END
            THEN 1 ELSE 2 END AS fold
FROM r
"""

_REQUIRED = ["session_id", "visit_date", "visit_time", "visit_number", "utm_source", "utm_medium", "utm_campaign",
             "utm_adcontent", "device_category", "device_os", "device_brand", "device_model",
             "device_screen_resolution", "device_browser", "geo_country", "geo_city"]

REQUIRED_COLUMNS_REPORT = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, TRUE AS present, count({c}) AS non_null FROM sessions" for c in _REQUIRED)

CONVERSION_RATES = """
WITH visits AS (
  SELECT DISTINCT ON (session_id) *,
    session_id IN (SELECT session_id FROM hits WHERE event_action IN ('chat established', 'mobile call', 'tap_on_phone_800',
      'tap_on_phone_495', 'click_on_phone', 'sub_submit_success', 'greenday_sub_submit_success', 'request_success',
      'sub_car_request_submit_click', 'sub_car_claim_submit_click', 'sub_callback_submit_click',
      'greenday_sub_callback_submit_click', 'sub_custom_question_submit_click', 'form_request_call_sent')) AS converted
  FROM sessions),
cells AS (
  SELECT converted, unnest(['utm_source', 'utm_medium', 'utm_campaign', 'utm_adcontent', 'utm_keyword', 'device_category',
                            'device_os', 'device_brand', 'device_browser', 'geo_country', 'geo_city']) AS column_name,
    unnest([utm_source, utm_medium, utm_campaign, utm_adcontent, utm_keyword, device_category,
            device_os, device_brand, device_browser, geo_country, geo_city]) AS value
  FROM visits)
SELECT column_name, coalesce(value, 'NaN') AS value, count(*) AS sessions, count(*) FILTER (converted) AS conversions,
  count(*) FILTER (converted) / count(*) AS rate
FROM cells GROUP BY ALL
"""
