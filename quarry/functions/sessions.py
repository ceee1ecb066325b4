"""Web-session field repairs and derived features as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 14 hit actions that count as a conversion, spelled exactly as they are logged.
TARGET_ACTIONS = (
    "chat established", "mobile call", "tap_on_phone_800", "tap_on_phone_495", "click_on_phone",
    "sub_submit_success", "greenday_sub_submit_success", "request_success",
    "sub_car_request_submit_click", "sub_car_claim_submit_click", "sub_callback_submit_click",
    "greenday_sub_callback_submit_click", "sub_custom_question_submit_click", "form_request_call_sent",
)

# Countries grouped as 'SNG' (post-Soviet states other than Russia).
SNG_COUNTRIES = (
    "Armenia", "Azerbaijan", "Belarus", "Kazakhstan", "Kyrgyzstan", "Moldova", "Tajikistan",
    "Turkmenistan", "Ukraine", "Uzbekistan",
)

# The two capitals keep their own name; these cities form the 'Millonaries' group (spelling as used
# by the model features, including 'Voronez').
CAPITAL_CITIES = ("Moscow", "Saint Petersburg")
LARGE_CITIES = (
    "Yekaterinburg", "Krasnoyarsk", "Kazan", "Novosibirsk", "Nizhny Novgorod", "Ufa", "Chelyabinsk",
    "Tula", "Voronez", "Rostov-on-Don", "Omsk", "Perm", "Samara", "Volgograd",
)
LARGE_CITY_LABEL = "Millonaries"

_RESOLUTION = r"^([0-9]+)x([0-9]+)$"
_CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def is_target_action(action: Column, actions=TARGET_ACTIONS) -> Column:
    """Exact (case- and space-sensitive) membership; a null action never matches."""
    return F.coalesce(action.isin(list(actions)), F.lit(False))


def desktop_brand(category: Column, brand: Column) -> Column:
    """'desktop' as brand on every desktop row, overwriting any brand it had."""
    return F.when(category == "desktop", F.lit("desktop")).otherwise(brand)


def is_mobile(category: Column) -> Column:
    """0 for exactly 'desktop', 1 for anything else, null included."""
    return F.when(category.eqNullSafe("desktop"), F.lit(0)).otherwise(F.lit(1)).cast("int")


def screen_dims(resolution: Column) -> tuple[Column, Column, Column]:
    """(width, height, area) from 'WxH'; null for anything else."""
    ok = F.coalesce(resolution.rlike(_RESOLUTION), F.lit(False))
    width = F.when(ok, F.regexp_extract(resolution, _RESOLUTION, 1).try_cast("bigint"))
    height = F.when(ok, F.regexp_extract(resolution, _RESOLUTION, 2).try_cast("bigint"))
    return width, height, F.try_multiply(width, height)


def country_group(country: Column) -> Column:
    return (F.when(country == "Russia", F.lit("Russia"))
            .when(country.isin(list(SNG_COUNTRIES)), F.lit("SNG"))
            .otherwise(F.lit("Other")))


def city_group(city: Column) -> Column:
    return (F.when(city.isin(list(CAPITAL_CITIES)), city)
            .when(city.isin(list(LARGE_CITIES)), F.lit(LARGE_CITY_LABEL))
            .otherwise(F.lit("Other")))


def visit_month(visit_date: Column) -> Column:
    return F.month(visit_date).cast("int")


def visit_hour(visit_time: Column) -> Column:
    """Hour of an 'HH:MM:SS' clock text, null when it does not parse. No time zone applies."""
    return F.when(F.coalesce(visit_time.rlike(_CLOCK), F.lit(False)),
                  F.substring(visit_time, 1, 2).cast("int"))


def visit_weekday(visit_date: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(visit_date) + 1).cast("int")


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Half-to-even rounding of a double the way NumPy does it: rint(x * 10^d) / 10^d."""
    scale = float(10 ** digits)
    return F.rint(x * scale) / scale
