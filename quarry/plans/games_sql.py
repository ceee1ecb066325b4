"""Independent DuckDB statements of the results of the game-log jobs, over the view ``rounds``."""

_SCORE = ("CASE WHEN {l} BETWEEN 0 AND 2 AND {r} BETWEEN 0 AND 2 THEN ((({l} - {r} + 1) % 3) + 3) % 3 - 1 END")

ROUND_SCORES = "SELECT match_id, step, " + _SCORE.format(l="left_move", r="right_move") + " AS score FROM rounds"

_STEPS = "r AS (SELECT DISTINCT ON (match_id, step) * FROM rounds)"

STANDINGS = "WITH " + _STEPS + """,
m AS (SELECT match_id, left_player, sum(coalesce(""" + _SCORE.format(l="left_move", r="right_move") + """, 0)) AS total
      FROM r GROUP BY 1, 2)
SELECT left_player AS player, count(*) FILTER (WHERE total > 0) AS wins, count(*) FILTER (WHERE total < 0) AS losses,
       count(*) FILTER (WHERE total = 0) AS draws
FROM m GROUP BY 1
"""

PREVIOUS_ACTION_FEATURES = "WITH " + _STEPS + """,
j AS (SELECT a.match_id, a.step, b.right_move AS opp_last, b.left_move AS own_last,
             """ + _SCORE.format(l="b.left_move", r="b.right_move") + """ AS s
      FROM r a LEFT JOIN r b ON a.match_id = b.match_id AND b.step = a.step - 1)
SELECT match_id, step, opp_last, ((opp_last + 1) % 3 + 3) % 3 AS counter_last,
       CASE WHEN s IS NULL THEN NULL WHEN s = 1 THEN 1 ELSE 0 END AS won_last,
       CASE WHEN s = 1 THEN ((own_last + 2) % 3 + 3) % 3 ELSE ((opp_last + 1) % 3 + 3) % 3 END AS reply
FROM j
"""

RUNNING_MODE_FEATURES = "WITH " + _STEPS + """,
e AS (SELECT a.match_id, a.step, b.right_move AS v, count(*) AS c, min(b.step) AS f
      FROM r a JOIN r b ON a.match_id = b.match_id AND b.step < a.step AND b.right_move IS NOT NULL
      GROUP BY 1, 2, 3),
best AS (SELECT match_id, step, v FROM (
           SELECT *, row_number() OVER (PARTITION BY match_id, step ORDER BY c DESC, f) AS rn FROM e) WHERE rn = 1)
SELECT r.match_id, r.step, best.v AS opp_mode, ((best.v + 1) % 3 + 3) % 3 AS counter_mode
FROM r LEFT JOIN best ON r.match_id = best.match_id AND r.step = best.step
"""
