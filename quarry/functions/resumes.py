"""Parsing of Russian free-text résumé fields into typed columns.

All parsers are built from split / regexp / map expressions so they run inside the JVM.
Unknown categories give NULL instead of failing the job.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# First two words of the education field -> education level.
EDUCATION_LEVELS = {
    "Высшее образование": "высшее",
    "Неоконченное высшее": "неоконченное высшее",
    "Среднее специальное": "среднее специальное",
    "Среднее образование": "среднее",
}

# Gender word -> one Cyrillic letter.
GENDERS = {"Мужчина": "М", "Женщина": "Ж"}

# Unit words of the experience field.
YEAR_WORDS = ("год", "года", "лет")
MONTH_WORDS = ("месяц", "месяца", "месяцев")
NOT_STATED = "Не указано"

# Résumé city groups: the two capitals keep their name, the large cities form one group.
RESUME_CAPITALS = ("Москва", "Санкт-Петербург")
RESUME_LARGE_CITIES = (
    "Новосибирск", "Екатеринбург", "Нижний Новгород", "Казань", "Челябинск", "Омск", "Самара",
    "Ростов-на-Дону", "Уфа", "Красноярск", "Пермь", "Воронеж", "Волгоград",
)
RESUME_LARGE_CITY_LABEL = "город миллионник"
RESUME_OTHER_CITY_LABEL = "другие"

# Refusal phrases of the location field (masculine and feminine forms).
RELOCATION_REFUSALS = ("не готов к переезду", "не готова к переезду")
TRIP_REFUSALS = ("не готов к командировкам", "не готова к командировкам")
TRIP_WORD = "командировка"

# Currency word of the salary field (dots removed) -> ISO code.
CURRENCY_CODES = {
    "руб": "RUB", "грн": "UAH", "белруб": "BYN", "сум": "UZS",
    "USD": "USD", "EUR": "EUR", "KZT": "KZT", "KGS": "KGS", "AZN": "AZN",
}

# Output column -> token of the comma-separated employment and schedule lists.
EMPLOYMENT_FLAGS = {
    "emp_full": "полная занятость",
    "emp_part": "частичная занятость",
    "emp_project": "проектная работа",
    "emp_volunteer": "волонтерство",
    "emp_internship": "стажировка",
}
SCHEDULE_FLAGS = {
    "sched_full_day": "полный день",
    "sched_shift": "сменный график",
    "sched_flexible": "гибкий график",
    "sched_remote": "удаленная работа",
    "sched_rotation": "вахтовый метод",
}

_INTEGER = r"^[+-]?[0-9]+$"


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def education_level(raw: Column) -> Column:
    """One of four levels from the first two space-separated words; NULL otherwise."""
    words = F.split(raw, " ", -1)
    key = F.when(F.size(words) >= 2, F.concat_ws(" ", F.get(words, 0), F.get(words, 1)))
    return F.try_element_at(_literal_map(EDUCATION_LEVELS), key)


def gender(raw: Column) -> Column:
    """'М' or 'Ж' from the text before the first ' ,'."""
    return F.try_element_at(_literal_map(GENDERS), F.split_part(raw, F.lit(" ,"), F.lit(1)))


def age(raw: Column) -> Column:
    """Leading digits of the field after the first ' ,' (leading spaces skipped), as int."""
    field = F.ltrim(F.split_part(raw, F.lit(" ,"), F.lit(2)))
    digits = F.regexp_extract(field, r"^([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def _last_number_before(tokens: Column, words: tuple[str, ...]) -> Column:
    hits = F.transform(
        tokens,
        lambda t, i: F.when(
            (i > 0) & t.isin(list(words)) & F.get(tokens, i - 1).rlike(_INTEGER),
            F.get(tokens, i - 1).try_cast("bigint"),
        ),
    )
    found = F.filter(hits, lambda x: x.isNotNull())
    return F.coalesce(F.try_element_at(found, F.lit(-1)), F.lit(0))


def experience_months(raw: Column) -> Column:
    """years * 12 + months from the first seven space-separated tokens; the last match wins."""
    tokens = F.slice(F.split(raw, " ", -1), 1, 7)
    total = _last_number_before(tokens, YEAR_WORDS) * 12 + _last_number_before(tokens, MONTH_WORDS)
    return F.when(raw.isNull() | (raw == NOT_STATED), F.lit(None)).otherwise(total.try_cast("int")).cast("int")


def resume_city(raw: Column) -> Column:
    """Capital, large-city group or 'другие' from the first white-space token."""
    token = F.regexp_extract(raw, r"(?U)^\s*(\S+)", 1)
    return (F.when(raw.isNull(), F.lit(None).cast("string"))
            .when(token.isin(list(RESUME_CAPITALS)), token)
            .when(token.isin(list(RESUME_LARGE_CITIES)), F.lit(RESUME_LARGE_CITY_LABEL))
            .otherwise(F.lit(RESUME_OTHER_CITY_LABEL)))


def ready_to_relocate(raw: Column) -> Column:
    refused = F.lit(False)
    for phrase in RELOCATION_REFUSALS:
        refused = refused | raw.contains(phrase)
    return ~refused


def ready_for_trips(raw: Column) -> Column:
    refused = F.lit(False)
    for phrase in TRIP_REFUSALS:
        refused = refused | raw.contains(phrase)
    return raw.contains(TRIP_WORD) & ~refused


def salary_amount(raw: Column) -> Column:
    return F.get(F.split(raw, " ", -1), 0).try_cast("double")


def salary_currency(raw: Column) -> Column:
    word = F.regexp_replace(F.get(F.split(raw, " ", -1), 1), r"\.", "")
    return F.try_element_at(_literal_map(CURRENCY_CODES), word)


def day_first_date(raw: Column, formats: tuple[str, ...] = ("dd.MM.yyyy HH:mm", "dd.MM.yyyy", "dd/MM/yy")) -> Column:
    """The date of a day-first text, trying each format in turn; the time part is dropped."""
    return F.coalesce(*[F.try_to_date(raw, fmt) for fmt in formats])


def list_flags(raw: Column, flags: dict[str, str], sep: str = ", ") -> dict[str, Column]:
    """One 0/1 column per token: 1 when the token is an exact element of the list."""
    items = F.split(raw, sep, -1)
    return {name: F.array_contains(items, token).cast("int") for name, token in flags.items()}
