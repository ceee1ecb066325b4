"""Independent DuckDB statements of the results of the learning-log jobs, over views ``interactions``,
``questions`` and ``lectures``; also the equal-width histogram used by the résumé age job."""


def equal_width_histogram(values_sql: str, bins: int) -> str:
    """Bins [lo + i w, lo + (i + 1) w), the last one closed, over the single column ``x`` of
    ``values_sql``; counted by brute force per bin."""
    return f"""
WITH v AS (SELECT CAST(x AS DOUBLE) AS x FROM ({values_sql}) WHERE x IS NOT NULL),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0),
b AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / {bins}) AS lower,
             CASE WHEN i = {bins - 1} THEN hi ELSE lo + (i + 1) * ((hi - lo) / {bins}) END AS upper
      FROM s, range({bins}) r(i))
SELECT bin, lower, upper,
       (SELECT count(*) FROM v WHERE v.x >= b.lower AND (v.x < b.upper OR (b.bin = {bins - 1} AND v.x <= b.upper))) AS rows
FROM b
"""


QUESTION_PARTS = """
SELECT i.row_id, i.content_id, i.content_type_id,
       CASE WHEN i.content_type_id = 1 THEN -1 ELSE q.part END AS part
FROM interactions i LEFT JOIN questions q ON i.content_type_id = 0 AND i.content_id = q.question_id
"""

_USER_PARTS = """
up AS (SELECT DISTINCT i.user_id, l.part FROM interactions i JOIN lectures l
       ON i.content_type_id = 1 AND i.content_id = l.lecture_id)
"""

WATCHED_LECTURE_FLAGS = "WITH " + _USER_PARTS + """,
p AS (SELECT i.row_id, i.user_id, i.content_type_id, CASE WHEN i.content_type_id = 1 THEN -1 ELSE q.part END AS part
      FROM interactions i LEFT JOIN questions q ON i.content_type_id = 0 AND i.content_id = q.question_id)
SELECT p.row_id, p.user_id, p.part,
       CASE WHEN p.content_type_id = 1 THEN -1 WHEN p.part IS NULL THEN NULL
            WHEN EXISTS (SELECT 1 FROM up WHERE up.user_id = p.user_id AND up.part = p.part) THEN 1 ELSE 0 END AS watched_lecture
FROM p
"""

LECTURE_PARTS_PER_USER = "WITH " + _USER_PARTS + """
SELECT u.user_id, coalesce((SELECT list_sort(list(DISTINCT part)) FROM up WHERE up.user_id = u.user_id), []::INTEGER[]) AS lecture_parts
FROM (SELECT DISTINCT user_id FROM interactions) u
"""

_KNOWN_QUESTIONS = """
d AS (SELECT DISTINCT ON (row_id) * FROM interactions),
k AS (SELECT d.*, q.part FROM d JOIN questions q ON d.content_type_id = 0 AND d.content_id = q.question_id)
"""

PART_ACCURACY = "WITH " + _KNOWN_QUESTIONS + """
SELECT part, count(*) AS answered, count(*) FILTER (WHERE answered_correctly = 1) AS correct,
       round_even(count(*) FILTER (WHERE answered_correctly = 1) / count(*), 2) AS accuracy
FROM k GROUP BY part
"""

CORRECTNESS_CORRELATIONS = "WITH " + _KNOWN_QUESTIONS + ", " + _USER_PARTS + """,
f AS (SELECT k.answered_correctly::DOUBLE AS y, k.part::DOUBLE AS part, k.prior_question_elapsed_time::DOUBLE AS elapsed,
             CASE WHEN EXISTS (SELECT 1 FROM up WHERE up.user_id = k.user_id AND up.part = k.part) THEN 1.0 ELSE 0.0 END AS watched
      FROM k)
SELECT 'part' AS feature, CASE WHEN count(part) >= 2 AND var_samp(part) > 0 AND var_samp(y) > 0 THEN corr(y, part) END AS pearson,
       count(part) AS pairs FROM f WHERE y IS NOT NULL AND part IS NOT NULL
UNION ALL
SELECT 'prior_question_elapsed_time', CASE WHEN count(*) >= 2 AND var_samp(elapsed) > 0 AND var_samp(y) > 0 THEN corr(y, elapsed) END,
       count(*) FROM f WHERE y IS NOT NULL AND elapsed IS NOT NULL
UNION ALL
SELECT 'watched_lecture', CASE WHEN count(*) >= 2 AND var_samp(watched) > 0 AND var_samp(y) > 0 THEN corr(y, watched) END,
       count(*) FROM f WHERE y IS NOT NULL AND watched IS NOT NULL
"""

QUESTION_PART_HISTOGRAM = equal_width_histogram(
    "WITH " + _KNOWN_QUESTIONS + " SELECT part AS x FROM k", 14)

ENRICHED_LOG = "WITH " + _USER_PARTS + """,
p AS (SELECT i.*, CASE WHEN i.content_type_id = 1 THEN -1 ELSE q.part END AS part
      FROM interactions i LEFT JOIN questions q ON i.content_type_id = 0 AND i.content_id = q.question_id)
SELECT p.*,
       CASE WHEN p.content_type_id = 1 THEN -1 WHEN p.part IS NULL THEN NULL
            WHEN EXISTS (SELECT 1 FROM up WHERE up.user_id = p.user_id AND up.part = p.part) THEN 1 ELSE 0 END AS watched_lecture
FROM p
"""

ANSWER_HISTORY = """
WITH once AS (SELECT DISTINCT row_id, timestamp, user_id, content_id, content_type_id, answered_correctly FROM interactions),
e AS (SELECT o.*, CASE WHEN o.content_type_id = 0 THEN q.part ELSE l.part END AS part
      FROM once o LEFT JOIN questions q ON o.content_type_id = 0 AND o.content_id = q.question_id
      LEFT JOIN lectures l ON o.content_type_id = 1 AND o.content_id = l.lecture_id)
SELECT a.row_id, a.user_id, a.part, count(*) FILTER (b.content_type_id = 0) AS earlier_answers,
       count(*) FILTER (b.content_type_id = 0 AND b.answered_correctly = 1) AS earlier_correct,
       CASE WHEN a.part IS NOT NULL THEN count(*) FILTER (b.content_type_id = 0 AND b.part = a.part) END AS part_answers,
       CASE WHEN a.part IS NOT NULL THEN count(*) FILTER (b.content_type_id = 0 AND b.part = a.part AND b.answered_correctly = 1) END AS part_correct,
       CASE WHEN a.part IS NOT NULL THEN CAST(count(*) FILTER (b.content_type_id = 1 AND b.part = a.part) > 0 AS INTEGER) END AS watched_before
FROM e a LEFT JOIN e b ON a.user_id = b.user_id AND b.timestamp < a.timestamp
WHERE a.content_type_id = 0 GROUP BY a.row_id, a.user_id, a.part
"""
