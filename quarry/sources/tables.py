"""Declared schemas of the raw input tables and a reader that applies them.

Reading with a declared schema skips inference, fixes column types across files, and lets
the Parquet scan prune columns: only the columns a job selects are decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw table layouts as delivered (one Parquet dataset per table).
SCHEMAS: dict[str, str] = {
    "sessions": (
        "session_id STRING, client_id STRING, visit_date DATE, visit_time STRING, visit_number INT, "
        "utm_source STRING, utm_medium STRING, utm_campaign STRING, utm_adcontent STRING, utm_keyword STRING, "
        "device_category STRING, device_os STRING, device_brand STRING, device_model STRING, "
        "device_screen_resolution STRING, device_browser STRING, geo_country STRING, geo_city STRING"
    ),
    "hits": (
        "session_id STRING, hit_date DATE, hit_time DOUBLE, hit_number INT, hit_type STRING, "
        "hit_referer STRING, hit_page_path STRING, event_category STRING, event_action STRING, "
        "event_label STRING, event_value DOUBLE"
    ),
    "transactions": (
        "transaction_id BIGINT, product_id BIGINT, customer_id BIGINT, transaction_date DATE, "
        "online_order BOOLEAN, order_status STRING, brand STRING, product_line STRING, product_class STRING, "
        "product_size STRING, list_price FLOAT, standard_cost FLOAT"
    ),
    "customers": (
        "customer_id BIGINT, first_name STRING, last_name STRING, gender STRING, "
        "past_3_years_bike_related_purchases INT, dob TIMESTAMP_NTZ, job_title STRING, "
        "job_industry_category STRING, wealth_segment STRING, deceased_indicator BOOLEAN, owns_car BOOLEAN, "
        "tenure INT, address STRING, postcode INT, state STRING, country STRING, property_valuation INT"
    ),
    "resumes": (
        "gender_age_raw STRING, salary_raw STRING, desired_position STRING, location_raw STRING, "
        "employment STRING, schedule STRING, experience_raw STRING, last_employer STRING, "
        "last_position STRING, education_raw STRING, updated_raw STRING, car STRING"
    ),
    "exchange_rates": (
        "currency STRING, per STRING, date STRING, time STRING, close DOUBLE, vol DOUBLE, proportion INT"
    ),
    "interactions": (
        "row_id BIGINT, timestamp BIGINT, user_id BIGINT, content_id SMALLINT, content_type_id TINYINT, "
        "task_container_id SMALLINT, user_answer TINYINT, answered_correctly TINYINT, "
        "prior_question_elapsed_time FLOAT, prior_question_had_explanation BOOLEAN"
    ),
    "questions": "question_id INT, bundle_id INT, correct_answer TINYINT, part INT, tags STRING",
    "lectures": "lecture_id INT, tag INT, part INT, type_of STRING",
    "rounds": (
        "match_id BIGINT, step INT, left_player STRING, right_player STRING, left_move INT, right_move INT"
    ),
    "images": (
        "row_id BIGINT, dataset STRING, split STRING, label INT, height INT, width INT, channels INT, "
        "pixels ARRAY<SMALLINT>"
    ),
    "training_batches": (
        "run_id BIGINT, dataset STRING, epoch INT, split STRING, batch INT, rows INT, loss DOUBLE, accuracy DOUBLE"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema, optionally only ``columns``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
