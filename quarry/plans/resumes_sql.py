"""Independent DuckDB statements of the results of the résumé jobs, over views ``resumes`` and ``exchange_rates``."""

from quarry.functions.resumes import EMPLOYMENT_FLAGS, RESUME_CAPITALS, RESUME_LARGE_CITIES, SCHEDULE_FLAGS
from quarry.plans.learning_sql import equal_width_histogram


def _in_list(values) -> str:
    return ", ".join("'" + v + "'" for v in values)


def _last_number(words) -> str:
    return (f"coalesce(list_filter(list_transform(range(2, len(t) + 1), lambda i: CASE WHEN t[i] IN ({_in_list(words)}) "
            f"AND regexp_full_match(t[i - 1], '[+-]?[0-9]+') THEN TRY_CAST(t[i - 1] AS BIGINT) END), lambda x: x IS NOT NULL)[-1], 0)")


_FLAGS = ",\n  ".join(
    [f"list_contains(string_split(employment, ', '), '{tok}')::INTEGER AS {name}" for name, tok in EMPLOYMENT_FLAGS.items()]
    + [f"list_contains(string_split(schedule, ', '), '{tok}')::INTEGER AS {name}" for name, tok in SCHEDULE_FLAGS.items()])

_PARSED = f"""
WITH base AS (SELECT *, string_split(experience_raw, ' ')[1:7] AS t, string_split(salary_raw, ' ') AS s,
                     string_split(education_raw, ' ') AS e FROM resumes),
parsed AS (SELECT *,
  CASE WHEN len(e) >= 2 THEN CASE e[1] || ' ' || e[2]
       WHEN 'Высшее образование' THEN 'высшее' WHEN 'Неоконченное высшее' THEN 'неоконченное высшее'
       WHEN 'Среднее специальное' THEN 'среднее специальное' WHEN 'Среднее образование' THEN 'среднее' END END AS education,
  CASE split_part(gender_age_raw, ' ,', 1) WHEN 'Мужчина' THEN 'М' WHEN 'Женщина' THEN 'Ж' END AS gender,
  TRY_CAST(nullif(regexp_extract(ltrim(split_part(gender_age_raw, ' ,', 2)), '^([0-9]+)', 1), '') AS INTEGER) AS age,
  CASE WHEN experience_raw IS NULL OR experience_raw = 'Не указано' THEN NULL
       ELSE ({_last_number(('год', 'года', 'лет'))} * 12 + {_last_number(('месяц', 'месяца', 'месяцев'))})::INTEGER END AS experience_months,
  CASE WHEN location_raw IS NULL THEN NULL
       WHEN regexp_extract(location_raw, '^\\s*(\\S+)', 1) IN ({_in_list(RESUME_CAPITALS)}) THEN regexp_extract(location_raw, '^\\s*(\\S+)', 1)
       WHEN regexp_extract(location_raw, '^\\s*(\\S+)', 1) IN ({_in_list(RESUME_LARGE_CITIES)}) THEN 'город миллионник'
       ELSE 'другие' END AS city,
  NOT (contains(location_raw, 'не готов к переезду') OR contains(location_raw, 'не готова к переезду')) AS ready_to_relocate,
  contains(location_raw, 'командировка') AND NOT (contains(location_raw, 'не готов к командировкам')
       OR contains(location_raw, 'не готова к командировкам')) AS ready_for_trips,
  TRY_CAST(s[1] AS DOUBLE) AS amount,
  CASE replace(s[2], '.', '') WHEN 'руб' THEN 'RUB' WHEN 'грн' THEN 'UAH' WHEN 'белруб' THEN 'BYN' WHEN 'сум' THEN 'UZS'
       WHEN 'USD' THEN 'USD' WHEN 'EUR' THEN 'EUR' WHEN 'KZT' THEN 'KZT' WHEN 'KGS' THEN 'KGS' WHEN 'AZN' THEN 'AZN' END AS currency,
  CAST(try_strptime(updated_raw, '%d.%m.%Y %H:%M') AS DATE) AS updated_on,
  {_FLAGS}
FROM base),
rates AS (SELECT DISTINCT currency AS rcur, CAST(try_strptime(date, '%d/%m/%y') AS DATE) AS rdate, close, proportion
          FROM exchange_rates),
salaried AS (SELECT p.*, p.amount * coalesce(r.close, 1) / coalesce(r.proportion, 1) AS salary_rub,
                    (p.currency IS DISTINCT FROM 'RUB') AND r.rcur IS NULL AS rate_missing
             FROM parsed p LEFT JOIN rates r ON p.currency = r.rcur AND p.updated_on = r.rdate)
"""

EDUCATION_LEVELS = _PARSED + "SELECT education_raw, education FROM parsed"
GENDER_AND_AGE = _PARSED + "SELECT gender_age_raw, gender, age FROM parsed"
EXPERIENCE_MONTHS = _PARSED + "SELECT experience_raw, experience_months FROM parsed"
RESUME_CITIES = _PARSED + "SELECT location_raw, city FROM parsed"
RELOCATION_AND_TRIPS = _PARSED + "SELECT location_raw, ready_to_relocate, ready_for_trips FROM parsed"
SALARY_AMOUNT_AND_CURRENCY = _PARSED + "SELECT salary_raw, amount, currency FROM parsed"
SALARY_IN_RUBLES = _PARSED + "SELECT salary_raw, updated_raw, currency, updated_on, salary_rub, rate_missing FROM salaried"
EMPLOYMENT_SCHEDULE_FLAGS = _PARSED + ("SELECT employment, schedule, " + ", ".join(list(EMPLOYMENT_FLAGS) + list(SCHEDULE_FLAGS))
                                       + " FROM parsed")
DISTINCT_RESUMES = "SELECT DISTINCT * FROM resumes"
RESUMES_WITH_EMPLOYER = "SELECT * FROM resumes WHERE last_employer IS NOT NULL AND last_position IS NOT NULL"
SALARY_OUTLIERS = _PARSED + "SELECT salary_raw, salary_rub FROM salaried WHERE salary_rub < 1000 OR salary_rub > 1000000"
EXPERIENCE_NOT_BELOW_AGE = _PARSED + ("SELECT gender_age_raw, age, experience_months FROM parsed "
                                      "WHERE experience_months / 12 >= age")
AGE_MODE = _PARSED + """
SELECT (SELECT age FROM parsed WHERE age IS NOT NULL GROUP BY age ORDER BY count(*) DESC, age LIMIT 1) AS age_mode,
       coalesce((SELECT count(*) FROM parsed WHERE age IS NOT NULL GROUP BY age ORDER BY count(*) DESC, age LIMIT 1), 0) AS rows
"""
SALARY_SUMMARY = _PARSED + """
SELECT median(salary_rub) AS median_salary, CAST(round_even(median(salary_rub) / 1000, 0) AS BIGINT) AS median_thousands,
       max(salary_rub) AS max_salary, count(*) FILTER (WHERE salary_rub > 1000000) AS above_million,
       max(experience_months) AS max_experience_months
FROM salaried
"""
MEDIAN_SALARY_BY_EDUCATION = _PARSED + """
SELECT education, median(salary_rub) AS median_salary, count(*) AS rows FROM salaried
WHERE salary_rub < 1000000 AND education IS NOT NULL GROUP BY 1
"""
MEDIAN_SALARY_BY_RELOCATION_TRIPS = _PARSED + """
SELECT ready_to_relocate, ready_for_trips, median(salary_rub) AS median_salary, count(*) AS rows FROM salaried
WHERE salary_rub IS NOT NULL AND ready_to_relocate IS NOT NULL AND ready_for_trips IS NOT NULL GROUP BY 1, 2
"""
SALARY_BOX_BY_CITY = _PARSED + """
, q AS (SELECT city, quantile_cont(salary_rub, 0.25) AS q1, quantile_cont(salary_rub, 0.5) AS median,
              quantile_cont(salary_rub, 0.75) AS q3, min(salary_rub) AS mn, max(salary_rub) AS mx, count(*) AS rows
       FROM salaried WHERE salary_rub < 1000000 GROUP BY city)
SELECT q.city, q1, median, q3, mn, mx,
  min(salary_rub) FILTER (WHERE salary_rub >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(salary_rub) FILTER (WHERE salary_rub <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE salary_rub < q1 - 1.5 * (q3 - q1) OR salary_rub > q3 + 1.5 * (q3 - q1)) AS outliers, rows
FROM q JOIN salaried s ON q.city IS NOT DISTINCT FROM s.city AND s.salary_rub < 1000000
GROUP BY q.city, q1, median, q3, mn, mx, rows
"""
SALARY_PIVOT_AGE_EDUCATION = _PARSED + """
SELECT age,
  median(salary_rub) FILTER (WHERE education = 'высшее') AS higher,
  median(salary_rub) FILTER (WHERE education = 'неоконченное высшее') AS incomplete_higher,
  median(salary_rub) FILTER (WHERE education = 'среднее специальное') AS secondary_special,
  median(salary_rub) FILTER (WHERE education = 'среднее') AS secondary
FROM salaried WHERE age IS NOT NULL AND education IS NOT NULL AND salary_rub IS NOT NULL GROUP BY age
"""
EXPERIENCE_MEDIAN_FILL = _PARSED + """
, kept AS (SELECT * FROM parsed WHERE last_employer IS NOT NULL AND last_position IS NOT NULL)
SELECT experience_raw, coalesce(experience_months::DOUBLE, (SELECT median(experience_months) FROM kept)) AS experience_months,
       experience_months IS NULL AND (SELECT median(experience_months) FROM kept) IS NOT NULL AS filled
FROM kept
"""

AGE_HISTOGRAM = equal_width_histogram(_PARSED + "SELECT age AS x FROM parsed", 10)

_CLEAN_COLUMNS = ("education, gender, age, experience_months, city, ready_to_relocate, ready_for_trips, "
                  + ", ".join(list(EMPLOYMENT_FLAGS) + list(SCHEDULE_FLAGS))
                  + ", salary_rub, updated_on, desired_position, last_employer, last_position, car")

CLEANED_RESUMES = _PARSED + f"""
, d AS (SELECT DISTINCT {_CLEAN_COLUMNS} FROM salaried),
e AS (SELECT * FROM d WHERE last_employer IS NOT NULL AND last_position IS NOT NULL),
f AS (SELECT * REPLACE (coalesce(experience_months::DOUBLE, (SELECT median(experience_months) FROM e)) AS experience_months)
      FROM e),
g AS (SELECT * FROM f WHERE NOT coalesce(salary_rub < 1000 OR salary_rub > 1000000, false)),
h AS (SELECT * FROM g WHERE NOT coalesce(experience_months / 12 > age, false)),
s AS (SELECT avg(ln(age)) AS m, stddev_samp(ln(age)) AS sd FROM h WHERE age > 0)
SELECT h.* FROM h, s
WHERE NOT coalesce(CASE WHEN age > 0 THEN ln(age) END < m - 3 * sd OR CASE WHEN age > 0 THEN ln(age) END > m + 4 * sd, false)
"""

NUMERIC_DESCRIPTION = _PARSED + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std,
       min({c}::DOUBLE) AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50,
       quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c}::DOUBLE) AS max FROM salaried"""
    for c in ("age", "experience_months", "salary_rub"))

LOG_AGE_OUTLIERS = _PARSED + """
, a AS (SELECT gender_age_raw, age FROM parsed WHERE age > 0),
s AS (SELECT avg(ln(age)) AS m, stddev_samp(ln(age)) AS sd FROM a)
SELECT gender_age_raw, age, ln(age) AS log_age FROM a, s WHERE ln(age) < m - 3 * sd OR ln(age) > m + 4 * sd
"""

TEXT_COLUMN_DESCRIPTION = """
WITH v AS (UNPIVOT resumes ON COLUMNS(*) INTO NAME column_name VALUE value),
f AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM f)
SELECT column_name, sum(n)::BIGINT AS "count", count(*) AS "unique", max(value) FILTER (WHERE rk = 1) AS top,
       max(n) FILTER (WHERE rk = 1) AS freq
FROM r GROUP BY 1
"""
