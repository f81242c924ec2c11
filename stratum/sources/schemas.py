"""Fixed schemas of every layer.

Nothing is inferred from data: raw tables are read under these all-text
schemas, and each layer's schema is derived from the one before it.
Declared text widths are kept in field metadata (``max_length``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from stratum.entities import CUSTOMERS, ENTITIES, PRODUCTS, SUPPLIERS, TRANSACTIONS, Entity


def raw_schema(entity: Entity) -> StructType:
    fields = [StructField("id", LongType(), False)]
    for name, width in entity.columns:
        fields.append(StructField(name, StringType(), True, {"max_length": width}))
    fields.append(StructField("created_timestamp", TimestampType(), True))
    return StructType(fields)


def staging_schema(entity: Entity) -> StructType:
    return StructType(
        raw_schema(entity).fields
        + [
            StructField("load_timestamp", TimestampNTZType(), True),
            StructField("data_source", StringType(), True),
        ]
    )


_ODS_TAIL = [
    StructField("data_quality_score", StringType(), True),
    StructField("cleaning_status", StringType(), True),
    StructField("processed_timestamp", TimestampType(), True),
]

_ODS_TYPES = {
    ("products", "price"): DecimalType(10, 2),
    ("transactions", "quantity"): IntegerType(),
    ("transactions", "unit_price"): DecimalType(10, 2),
}


def ods_schema(entity: Entity) -> StructType:
    fields = [StructField("id", LongType(), False)]
    for name, _ in entity.columns:
        fields.append(StructField(name, _ODS_TYPES.get((entity.name, name), StringType()), True))
    return StructType(fields + _ODS_TAIL)


DIM_CUSTOMER = StructType(
    [
        StructField("customer_key", LongType(), False),
        StructField("customer_id", StringType(), True),
        StructField("first_name", StringType(), True),
        StructField("last_name", StringType(), True),
        StructField("age", IntegerType(), True),
        StructField("gender", StringType(), True),
        StructField("city", StringType(), True),
        StructField("state", StringType(), True),
    ]
)

DIM_PRODUCT = StructType(
    [
        StructField("product_key", LongType(), False),
        StructField("product_id", StringType(), True),
        StructField("product_name", StringType(), True),
        StructField("category", StringType(), True),
        StructField("brand", StringType(), True),
    ]
)

FACT_SALES = StructType(
    [
        StructField("sale_key", LongType(), False),
        StructField("transaction_id", StringType(), True),
        StructField("customer_key", LongType(), True),
        StructField("product_key", LongType(), True),
        StructField("quantity", IntegerType(), True),
        StructField("unit_price", DecimalType(12, 2), True),
        StructField("transaction_date", DateType(), True),
        StructField("amount", DecimalType(14, 2), True),
    ]
)

FINDING_COLUMNS = [
    "audit_run_id",
    "table_name",
    "record_id",
    "field_name",
    "issue_type",
    "original_value",
    "cleaned_value",
    "severity_level",
    "process_name",
]

DATA_QUALITY_AUDIT = StructType(
    [StructField("id", LongType(), False)]
    + [StructField(c, StringType(), True) for c in FINDING_COLUMNS[:-1]]
    + [
        StructField("audit_timestamp", TimestampType(), True),
        StructField("process_name", StringType(), True),
    ]
)

SUMMARY_COLUMNS = [
    "audit_run_id",
    "table_name",
    "total_records",
    "clean_records",
    "issues_found",
    "critical_issues",
    "high_issues",
    "medium_issues",
    "low_issues",
    "data_quality_percentage",
    "audit_timestamp",
]

DATA_QUALITY_SUMMARY = StructType(
    [
        StructField("id", LongType(), False),
        StructField("audit_run_id", StringType(), True),
        StructField("table_name", StringType(), True),
    ]
    + [
        StructField(c, LongType(), True)
        for c in (
            "total_records",
            "clean_records",
            "issues_found",
            "critical_issues",
            "high_issues",
            "medium_issues",
            "low_issues",
        )
    ]
    + [
        StructField("data_quality_percentage", DecimalType(5, 2), True),
        StructField("audit_timestamp", TimestampType(), True),
    ]
)

ETL_CONTROL_LOG = StructType(
    [
        StructField("id", LongType(), False),
        StructField("process_name", StringType(), True),
        StructField("status", StringType(), True),
        StructField("start_time", TimestampType(), True),
        StructField("end_time", TimestampType(), True),
        StructField("records_processed", LongType(), True),
        StructField("error_message", StringType(), True),
        StructField("created_timestamp", TimestampType(), True),
    ]
)

CONTROL_SCHEMAS = {
    "data_quality_audit": DATA_QUALITY_AUDIT,
    "data_quality_summary": DATA_QUALITY_SUMMARY,
    "etl_control_log": ETL_CONTROL_LOG,
}

__all__ = [
    "CONTROL_SCHEMAS",
    "CUSTOMERS",
    "DATA_QUALITY_AUDIT",
    "DATA_QUALITY_SUMMARY",
    "DIM_CUSTOMER",
    "DIM_PRODUCT",
    "ENTITIES",
    "ETL_CONTROL_LOG",
    "FACT_SALES",
    "FINDING_COLUMNS",
    "PRODUCTS",
    "SUMMARY_COLUMNS",
    "SUPPLIERS",
    "TRANSACTIONS",
    "ods_schema",
    "raw_schema",
    "staging_schema",
]
