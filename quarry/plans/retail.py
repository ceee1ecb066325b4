"""Retail jobs over the flat transaction and customer extracts: the eight reporting queries,
the split into the five designed entities, typed table writes, and key checks.

The queries are written as the DataFrame form of their SQL; Catalyst rewrites the full outer
joins under null-rejecting filters into inner or one-sided joins, and the scalar maximum is an
uncorrelated subquery evaluated once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import quality
from quarry.session import work_dir
from quarry.sources.tables import read_table

TRANSACTION_COLUMNS = ["transaction_id", "product_id", "customer_id", "transaction_date", "online_order", "order_status"]
PRODUCT_COLUMNS = ["product_id", "brand", "product_line", "product_class", "product_size", "list_price", "standard_cost"]
CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "gender", "dob", "job_title", "wealth_segment",
                    "deceased_indicator", "owns_car", "address"]
JOB_COLUMNS = ["job_title", "job_industry_category"]
ADDRESS_COLUMNS = ["address", "postcode", "state", "country", "property_valuation"]

# Declared layouts of the typed retail tables.
DECLARED_TABLES = {
    "transactions": ("transaction_id BIGINT, product_id BIGINT, customer_id BIGINT, transaction_date DATE, "
                     "online_order BOOLEAN, order_status STRING"),
    "products": ("product_id BIGINT, brand STRING, product_line STRING, product_class STRING, product_size STRING, "
                 "list_price FLOAT, standard_cost FLOAT"),
    "jobs": "job_title STRING, job_industry_category STRING",
    "addresses": "address STRING, postcode INT, state STRING, country STRING, property_valuation INT",
}

ENTITY_KEYS = {"transactions": "transaction_id", "products": "product_id", "customers": "customer_id",
               "jobs": "job_title", "addresses": "address"}

BIKE_BRANDS = ("Giant Bicycles", "Norco Bicycles", "Trek Bicycles")


def transactions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "transactions")


def customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customers")


def _date_between(col: Column, lo: str, hi: str) -> Column:
    return col.cast("date").between(F.lit(dt.date.fromisoformat(lo)), F.lit(dt.date.fromisoformat(hi)))


def _full_join(tx: DataFrame, cust: DataFrame) -> DataFrame:
    c = cust.withColumnRenamed("customer_id", "c_customer_id")
    return tx.join(c, tx["customer_id"] == c["c_customer_id"], "full_outer")


# ---------------------------------------------------------------- the reporting queries

def distinct_brands_over_cost(tx: DataFrame, min_cost: float = 1500) -> DataFrame:
    return tx.where(F.col("standard_cost") > min_cost).select("brand").distinct()


def approved_in_period(tx: DataFrame, lo: str = "2017-04-01", hi: str = "2017-04-09",
                       status: str = "Approved") -> DataFrame:
    return tx.where(_date_between(F.col("transaction_date"), lo, hi) & (F.col("order_status") == status))


def titles_with_prefix(cust: DataFrame, industries=("IT", "Financial Services"), prefix: str = "Senior") -> DataFrame:
    return cust.where(F.col("job_industry_category").isin(list(industries)) & F.col("job_title").startswith(prefix)) \
        .select("job_title")


def brands_for_industry(tx: DataFrame, cust: DataFrame, industry: str = "Financial Services") -> DataFrame:
    return _full_join(tx, cust).where(F.col("job_industry_category") == industry).select("brand")


def online_buyers(tx: DataFrame, cust: DataFrame, brands=BIKE_BRANDS, n: int = 10) -> DataFrame:
    joined = _full_join(tx, cust).where(F.col("brand").isin(list(brands)) & (F.col("online_order") == F.lit(True)))
    return joined.select("first_name", "last_name") \
        .orderBy(F.asc_nulls_last("first_name"), F.asc_nulls_last("last_name")).limit(n)


def customers_without_transactions(cust: DataFrame, tx: DataFrame) -> DataFrame:
    """Distinct names of customers whose id is NOT IN the transactions' customer ids.

    SQL NOT IN semantics with an anti join that scales: the subquery keys are made distinct
    (pre-aggregated) and joined with a plain left anti join; a null among them empties the result,
    and a null customer id is kept only when the subquery is empty."""
    keys = tx.select(F.col("customer_id").alias("_tcid"))
    facts = keys.agg(F.struct((F.count_if(F.col("_tcid").isNull()) > 0).alias("has_null"),
                              (F.count(F.lit(1)) > 0).alias("nonempty"))).scalar()
    has_null, nonempty = facts.getField("has_null"), facts.getField("nonempty")
    distinct_keys = keys.where(F.col("_tcid").isNotNull()).distinct()
    kept = cust.join(distinct_keys, cust["customer_id"] == distinct_keys["_tcid"], "left_anti")
    kept = kept.where(~has_null & (F.col("customer_id").isNotNull() | ~nonempty))
    return kept.select("first_name", "last_name").distinct()


def buyers_of_max_cost(tx: DataFrame, cust: DataFrame, industry: str = "IT") -> DataFrame:
    top = tx.agg(F.max("standard_cost")).scalar()
    joined = _full_join(tx, cust)
    return joined.where((F.col("standard_cost") == top) & (F.col("job_industry_category") == industry)) \
        .select("first_name", "last_name").distinct()


def buyers_in_period(tx: DataFrame, cust: DataFrame, lo: str = "2017-07-07", hi: str = "2017-07-17",
                     industries=("IT", "Health")) -> DataFrame:
    joined = _full_join(tx, cust)
    return joined.where(_date_between(F.col("transaction_date"), lo, hi)
                        & F.col("job_industry_category").isin(list(industries))) \
        .select("first_name", "last_name").distinct()


# ---------------------------------------------------------------- entities

def entity_tables(tx: DataFrame, cust: DataFrame) -> dict[str, DataFrame]:
    """The five designed entities from the flat extracts; distinct treats nulls as equal."""
    return {
        "transactions": tx.select(*TRANSACTION_COLUMNS),
        "products": tx.where(F.col("brand").isNotNull()).select(*PRODUCT_COLUMNS).distinct(),
        "customers": cust.select(*CUSTOMER_COLUMNS).distinct(),
        "jobs": cust.where(F.col("job_title").isNotNull()).select(*JOB_COLUMNS).distinct(),
        "addresses": cust.select(*ADDRESS_COLUMNS).distinct(),
    }


def _write_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_entities(tx: DataFrame, cust: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write each entity under ``out`` and return the written tables."""
    return {name: _write_parquet(df, f"{out}/{name}") for name, df in entity_tables(tx, cust).items()}


def entity_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.lit(name).alias("entity"), F.count(F.lit(1)).alias("rows"),
                    F.count_distinct(F.col(ENTITY_KEYS[name])).alias("keys"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("entity", F.col("rows").cast("bigint"), F.col("keys").cast("bigint"))


def create_tables(tx: DataFrame, cust: DataFrame, out: str) -> DataFrame:
    """Write the four declared tables, conformed to their declared types; report row counts."""
    ents = entity_tables(tx, cust)
    parts = []
    for name, ddl in DECLARED_TABLES.items():
        written = _write_parquet(ents[name].to(_struct(tx.sparkSession, ddl)), f"{out}/{name}")
        parts.append(written.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def _struct(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def primary_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [quality.primary_key_violations(df, ENTITY_KEYS[name], name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_report(tx: DataFrame, cust: DataFrame) -> DataFrame:
    products = entity_tables(tx, cust)["products"]
    return quality.foreign_key_violations(tx, "customer_id", cust, "customer_id", "customer").unionByName(
        quality.foreign_key_violations(tx, "product_id", products, "product_id", "product"))


# ---------------------------------------------------------------- jobs

def brands_over_cost_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_brands_over_cost(transactions(spark, root))


def approved_in_period_job(spark: SparkSession, root: str) -> DataFrame:
    return approved_in_period(transactions(spark, root))


def senior_titles_in_industries_job(spark: SparkSession, root: str) -> DataFrame:
    return titles_with_prefix(customers(spark, root))


def industry_brands_job(spark: SparkSession, root: str) -> DataFrame:
    return brands_for_industry(transactions(spark, root), customers(spark, root))


def online_bike_buyers_job(spark: SparkSession, root: str) -> DataFrame:
    return online_buyers(transactions(spark, root), customers(spark, root))


def customers_without_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    return customers_without_transactions(customers(spark, root), transactions(spark, root))


def buyers_of_max_cost_job(spark: SparkSession, root: str) -> DataFrame:
    return buyers_of_max_cost(transactions(spark, root), customers(spark, root))


def buyers_in_period_job(spark: SparkSession, root: str) -> DataFrame:
    return buyers_in_period(transactions(spark, root), customers(spark, root))


def retail_entity_split_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the five entity tables and report rows and distinct keys of each."""
    out = out or work_dir(spark, "retail_entities")
    return entity_counts(write_entities(transactions(spark, root), customers(spark, root), out))


def retail_create_tables_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "retail_tables")
    return create_tables(transactions(spark, root), customers(spark, root), out)


def retail_primary_key_check_job(spark: SparkSession, root: str) -> DataFrame:
    return primary_key_report(entity_tables(transactions(spark, root).distinct(), customers(spark, root)))


def retail_foreign_key_check_job(spark: SparkSession, root: str) -> DataFrame:
    return foreign_key_report(transactions(spark, root), customers(spark, root))
