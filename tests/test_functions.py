"""Golden cases for the column functions and small-frame edge cases of the operators.

All résumé texts, names and ids below are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions import games, resumes, sessions
from quarry.operators import cleaning, enrich, sequences
from quarry.plans import retail


def one(spark, value, expr, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("y")).first().y


def test_screen_dims(spark):
    df = spark.createDataFrame([("414x896",), ("(not set)",), ("0x0",), (None,), ("12x",)], "r string")
    w, h, a = sessions.screen_dims(F.col("r"))
    got = [tuple(r) for r in df.select(w, h, a).collect()]
    assert got == [(414, 896, 370944), (None, None, None), (0, 0, 0), (None, None, None), (None, None, None)]


def test_city_and_country_groups(spark):
    df = spark.createDataFrame([("Voronez",), ("Voronezh",), (None,), ("Moscow",)], "c string")
    assert [r[0] for r in df.select(sessions.city_group(F.col("c"))).collect()] == ["Millonaries", "Other", "Other", "Moscow"]
    df = spark.createDataFrame([("Russia",), ("Belarus",), ("russia",), (None,)], "c string")
    assert [r[0] for r in df.select(sessions.country_group(F.col("c"))).collect()] == ["Russia", "SNG", "Other", "Other"]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7), "14:36:32"), (dt.date(2024, 1, 8), "bad")], "d date, t string")
    got = df.select(sessions.visit_month(F.col("d")), sessions.visit_hour(F.col("t")), sessions.visit_weekday(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(1, 14, 7), (1, None, 1)]


def test_is_mobile_and_desktop_brand(spark):
    df = spark.createDataFrame([("desktop", "Apple"), ("tablet", None), (None, "x")], "c string, b string")
    got = df.select(sessions.is_mobile(F.col("c")), sessions.desktop_brand(F.col("c"), F.col("b"))).collect()
    assert [tuple(r) for r in got] == [(0, "desktop"), (1, None), (1, "x")]


def test_gender_age(spark):
    for text, want in [("Мужчина , 39 лет , родился 27 ноября 1979", ("М", 39)),
                       ("Женщина ,  25 лет , родилась 1 мая 1993", ("Ж", 25)), ("Мужчина", ("М", None))]:
        assert (one(spark, text, resumes.gender(F.col("x"))), one(spark, text, resumes.age(F.col("x")))) == want


def test_experience_months(spark):
    cases = {"Опыт работы 3 года 2 месяца": 38, "Опыт работы 4 года": 48, "Опыт работы 11 месяцев": 11,
             "Не указано": None, "Опыт работы 1 год 1 месяц 2 года": 13, "Опыт 1 год 2 года": 24, "Опыт работы": 0,
             "Опыт работы x лет 5 месяцев": 5}
    for text, want in cases.items():
        assert one(spark, text, resumes.experience_months(F.col("x"))) == want, text
    assert one(spark, None, resumes.experience_months(F.col("x"))) is None


def test_location_fields(spark):
    text = "Москва , не готов к переезду , готов к командировкам"
    assert one(spark, text, resumes.resume_city(F.col("x"))) == "Москва"
    assert one(spark, text, resumes.ready_to_relocate(F.col("x"))) is False
    assert one(spark, text, resumes.ready_for_trips(F.col("x"))) is True
    other = "Нижний Новгород , хочу переехать (США)"
    assert one(spark, other, resumes.resume_city(F.col("x"))) == "другие"
    assert one(spark, other, resumes.ready_to_relocate(F.col("x"))) is True
    assert one(spark, other, resumes.ready_for_trips(F.col("x"))) is False


def test_salary_parse(spark):
    for text, want in [("30000 руб.", (30000.0, "RUB")), ("50000 грн.", (50000.0, "UAH")), ("550 USD", (550.0, "USD")),
                       ("10 белруб.", (10.0, "BYN")), ("abc XYZ", (None, None))]:
        got = (one(spark, text, resumes.salary_amount(F.col("x"))), one(spark, text, resumes.salary_currency(F.col("x"))))
        assert got == want


def test_convert_currency(spark):
    rates = spark.createDataFrame([("KZT", "01/02/19", 17.197, 100), ("KZT", "01/02/19", 17.197, 100)],
                                  "currency string, date string, close double, proportion int")
    rates = enrich.dedupe_rates(rates, F.to_date(F.col("date"), "dd/MM/yy"))
    df = spark.createDataFrame([(100000.0, "KZT", dt.date(2019, 2, 1)), (550.0, "USD", dt.date(2019, 2, 1)),
                                (100.0, "RUB", dt.date(2019, 2, 1))], "a double, c string, d date")
    got = [tuple(r) for r in enrich.convert_currency(df, rates, F.col("a"), "c", "d").select("salary_rub", "rate_missing").collect()]
    assert sorted(got) == sorted([(17197.0, False), (550.0, True), (100.0, False)])


def test_round_outcome(spark):
    df = spark.createDataFrame([(0, 2), (0, 1), (1, 1), (None, 1), (3, 0)], "l int, r int")
    assert [r[0] for r in df.select(games.round_outcome(F.col("l"), F.col("r"))).collect()] == [1, -1, 0, None, None]


def test_ratio_to_group_mean(spark):
    df = spark.createDataFrame([("a", 100), ("a", 300), ("a", None), (None, 5)], "k string, v int")
    means = cleaning.fit_group_means(df, "k", F.col("v"))
    got = sorted(r[0] for r in cleaning.ratio_to_group_mean(df, means, "k", F.col("v"), "c").select("c").collect())
    assert got == [0.5, 1.0, 1.0, 1.5]


def test_running_mode(spark):
    df = spark.createDataFrame([(1, i, "a", "b", 0, m) for i, m in enumerate([2, 0, 0, 2, 1])],
                               "match_id bigint, step int, left_player string, right_player string, left_move int, right_move int")
    got = [r.opp_mode for r in sequences.running_mode_features(df).orderBy("step").collect()]
    assert got == [None, 2, 2, 0, 2]


def test_hot_deck_fills_both_from_one_donor(spark):
    rows = [(f"s{i}", "iOS", "Apple") for i in range(30)] + [(f"t{i}", "Android", "Samsung") for i in range(10)]
    rows += [("u1", "iOS", None), ("u2", None, "Samsung"), ("u3", None, None)]
    df = spark.createDataFrame(rows, "session_id string, device_os string, device_brand string")
    ranges = cleaning.fit_donor_ranges(df, ["device_os", "device_brand"])
    out = cleaning.hot_deck_fill(df, ranges, ["device_os", "device_brand"], "session_id", 42).collect()
    filled = [(r.device_os, r.device_brand) for r in out if r.imputed]
    assert len(filled) == 3 and set(filled) <= {("iOS", "Apple"), ("Android", "Samsung")}
    assert all(not r.imputed for r in out if r.session_id[0] in "st")


def test_not_in_with_null_subquery_is_empty(spark):
    cust = spark.createDataFrame([(1, "A", "B"), (2, "C", None)], "customer_id bigint, first_name string, last_name string")
    tx = spark.createDataFrame([(1,), (None,)], "customer_id bigint")
    assert retail.customers_without_transactions(cust, tx).count() == 0
    tx2 = spark.createDataFrame([(1,)], "customer_id bigint")
    assert [tuple(r) for r in retail.customers_without_transactions(cust, tx2).collect()] == [("C", None)]


def test_watched_lecture_any_time(spark):
    log = spark.createDataFrame([(1, 10, 5, 0), (2, 10, 7, 1), (3, 11, 5, 0)],
                                "row_id bigint, user_id bigint, content_id smallint, content_type_id tinyint")
    qs = spark.createDataFrame([(5, 3)], "question_id int, part int")
    lec = spark.createDataFrame([(7, 3)], "lecture_id int, part int")
    parts = enrich.question_parts(log, qs)
    got = sorted(tuple(r) for r in enrich.watched_lecture_flag(parts, enrich.user_lecture_parts(log, lec))
                 .select("row_id", "watched_lecture").collect())
    assert got == [(1, 1), (2, -1), (3, 0)]


def test_hot_deck_shares_follow_donors(spark, root):
    from quarry.plans import sessions as sp
    filled = sp.device_hot_deck_fill_job(spark, root).collect()
    donors = [(r.device_os, r.device_brand) for r in filled if not r.imputed and r.device_os and r.device_brand]
    drawn = [(r.device_os, r.device_brand) for r in filled if r.imputed]
    assert set(drawn) <= set(donors)
    m = len(drawn)
    if m == 0:
        return
    for pair in set(donors):
        p = donors.count(pair) / len(donors)
        share = drawn.count(pair) / m
        assert abs(share - p) <= 3 * (p * (1 - p) / m) ** 0.5 + 0.01, pair
    by_id = {}
    for r in filled:
        if r.imputed:
            assert by_id.setdefault(r.session_id, (r.device_os, r.device_brand)) == (r.device_os, r.device_brand)
