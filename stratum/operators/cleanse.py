"""Staging to the operational store: defaults, repairs and a quality score.

One output row per staged row whose key is not '' (no deduplication). Each
entity is one fused projection over staging, so cleansing adds no shuffle.
Scores are judged on the *staged* values, before repair, at 2 points per check;
the maxima differ by entity (10, 8, 8, 6) and the score is stored as text.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions import (
    blank_to,
    digit_value,
    is_digits,
    is_missing,
    money_cents,
    normalize_gender,
    repair_age,
    repair_money,
    repair_quantity,
    score,
    trim_spaces,
)
from stratum.operators.staging import run_time

CLEANED = "CLEANED"


def _present(c: str):
    return ~is_missing(c)


def _tail(checks, as_of: datetime):
    return [
        score(checks).alias("data_quality_score"),
        F.lit(CLEANED).alias("cleaning_status"),
        run_time(as_of).alias("processed_timestamp"),
    ]


def _keyed(staged: DataFrame, key: str) -> DataFrame:
    return staged.where(F.col(key).isNotNull() & (F.col(key) != ""))


def cleanse_customers(staged: DataFrame, as_of: datetime) -> DataFrame:
    age = F.col("age")
    checks = [
        _present("customer_id"),
        _present("first_name"),
        _present("last_name"),
        F.coalesce(is_digits(age) & (digit_value(age) > 0), F.lit(False)),
        _present("gender"),
    ]
    return _keyed(staged, "customer_id").select(
        "id",
        blank_to("customer_id", "UNKNOWN").alias("customer_id"),
        blank_to("first_name", "UNKNOWN").alias("first_name"),
        blank_to("last_name", "UNKNOWN").alias("last_name"),
        repair_age(age).alias("age"),
        normalize_gender("gender").alias("gender"),
        F.upper(blank_to("city", "UNKNOWN")).alias("city"),
        F.upper(blank_to("state", "UNKNOWN")).alias("state"),
        blank_to("registration_date", "2023-01-01").alias("registration_date"),
        blank_to("annual_income", "30000").alias("annual_income"),
        blank_to("total_orders", "1").alias("total_orders"),
        *_tail(checks, as_of),
    )


def cleanse_products(staged: DataFrame, as_of: datetime, strict: bool = False) -> DataFrame:
    checks = [
        _present("product_id"),
        _present("product_name"),
        _present("category"),
        F.coalesce(money_cents("price") > 0, F.lit(False)),
    ]
    return _keyed(staged, "product_id").select(
        "id",
        blank_to("product_id", "UNKNOWN").alias("product_id"),
        blank_to("product_name", "UNKNOWN").alias("product_name"),
        F.upper(blank_to("category", "GENERAL")).alias("category"),
        F.upper(blank_to("brand", "GENERIC")).alias("brand"),
        repair_money("price", strict).alias("price"),
        *_tail(checks, as_of),
    )


def cleanse_transactions(
    staged: DataFrame, as_of: datetime, strict: bool = False
) -> DataFrame:
    q = F.col("quantity")
    checks = [
        _present("transaction_id"),
        _present("customer_id"),
        _present("product_id"),
        F.coalesce(is_digits(q) & (digit_value(q) > 0), F.lit(False)),
    ]
    return _keyed(staged, "transaction_id").select(
        "id",
        blank_to("transaction_id", "UNKNOWN").alias("transaction_id"),
        blank_to("customer_id", "UNKNOWN").alias("customer_id"),
        blank_to("product_id", "UNKNOWN").alias("product_id"),
        repair_quantity(q, strict).alias("quantity"),
        repair_money("unit_price", strict).alias("unit_price"),
        blank_to("transaction_date", "2023-01-01").alias("transaction_date"),
        *_tail(checks, as_of),
    )


def cleanse_suppliers(staged: DataFrame, as_of: datetime) -> DataFrame:
    email = F.col("email")
    checks = [
        _present("supplier_id"),
        _present("supplier_name"),
        F.coalesce(email.contains("@"), F.lit(False)),
    ]
    return _keyed(staged, "supplier_id").select(
        "id",
        blank_to("supplier_id", "UNKNOWN").alias("supplier_id"),
        blank_to("supplier_name", "UNKNOWN").alias("supplier_name"),
        F.coalesce(F.nullif(F.lower(trim_spaces(email)), F.lit("")), F.lit("unknown@company.com")).alias("email"),
        F.upper(blank_to("city", "UNKNOWN")).alias("city"),
        *_tail(checks, as_of),
    )


CLEANSERS = {
    "customers": cleanse_customers,
    "products": cleanse_products,
    "transactions": cleanse_transactions,
    "suppliers": cleanse_suppliers,
}


def cleanse_all(staged: dict[str, DataFrame], as_of: datetime) -> dict[str, DataFrame]:
    return {name: CLEANSERS[name](df, as_of) for name, df in staged.items()}


def cleansing_counts(ods: dict[str, DataFrame]) -> DataFrame:
    """Rows cleansed and the sum of their scores, per ODS table."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("rows_cleansed"),
            F.coalesce(F.sum(F.col("data_quality_score").cast("bigint")), F.lit(0)).alias(
                "score_total"
            ),
        ).select(F.lit(f"ods_{name}").alias("table_name"), "rows_cleansed", "score_total")
        for name, df in ods.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
