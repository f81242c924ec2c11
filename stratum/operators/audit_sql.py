"""Reference SQL (DuckDB dialect) for the audit findings of run 20240305140709.

One statement per rule, each joining staged and cleansed rows on the trimmed,
lower-cased key, independent of the fused Spark plan.
"""

from stratum.operators.cleanse_sql import (
    CLEANSED_CUSTOMERS_SQL,
    CLEANSED_PRODUCTS_SQL,
    CLEANSED_SUPPLIERS_SQL,
    CLEANSED_TRANSACTIONS_SQL,
)
from stratum.operators.staging_sql import (
    STAGED_CUSTOMERS_SQL,
    STAGED_PRODUCTS_SQL,
    STAGED_SUPPLIERS_SQL,
    STAGED_TRANSACTIONS_SQL,
)

RUN = "'20240305140709'"
_NUM = "'^[0-9]+\\.?[0-9]*$'"
_DIG = "'^[0-9]+$'"

_SOURCES = {
    "customers": ("customer_id", STAGED_CUSTOMERS_SQL, CLEANSED_CUSTOMERS_SQL),
    "products": ("product_id", STAGED_PRODUCTS_SQL, CLEANSED_PRODUCTS_SQL),
    "transactions": ("transaction_id", STAGED_TRANSACTIONS_SQL, CLEANSED_TRANSACTIONS_SQL),
    "suppliers": ("supplier_id", STAGED_SUPPLIERS_SQL, CLEANSED_SUPPLIERS_SQL),
}


def _pair(entity: str, field: str, fires: str, issue: str, severity: str, cleaned: str) -> str:
    key, staged, cleansed = _SOURCES[entity]
    return f"""
SELECT {RUN} AS audit_run_id, '{entity}' AS table_name, trim(s.{key}, ' ') AS record_id,
       '{field}' AS field_name, {issue} AS issue_type, s.{field} AS original_value,
       {cleaned} AS cleaned_value, {severity} AS severity_level, 'STAGING_TO_ODS' AS process_name
FROM ({staged}) s JOIN ({cleansed}) o ON lower(trim(s.{key}, ' ')) = lower(trim(o.{key}, ' '))
WHERE {fires}
"""


def _place(entity: str, field: str, default: str, defaulted: bool) -> str:
    fires = (
        f"lower(coalesce(upper(trim(s.{field}, ' ')), '{default}')) "
        f"<> lower(coalesce(trim(o.{field}, ' '), '{default}'))"
    )
    if defaulted:
        issue = f"CASE WHEN s.{field} IS NULL OR s.{field} = '' THEN 'DefaultedValue' ELSE 'StandardizedCase' END"
        sev = f"CASE WHEN s.{field} IS NULL OR s.{field} = '' THEN 'MEDIUM' ELSE 'LOW' END"
    else:
        issue, sev = "'StandardizedCase'", "'LOW'"
    return _pair(entity, field, fires, issue, sev, f"o.{field}")


CUSTOMER_AGE_FINDINGS_SQL = _pair(
    "customers",
    "age",
    f"s.age IS NULL OR s.age = '' OR NOT regexp_matches(s.age, {_DIG}) "
    "OR TRY_CAST(s.age AS DOUBLE) = 0 OR TRY_CAST(s.age AS DOUBLE) > 100 OR lower(s.age) <> lower(o.age)",
    f"""CASE WHEN s.age IS NULL OR s.age = '' THEN 'MissingValue'
         WHEN NOT regexp_matches(s.age, {_DIG}) THEN 'InvalidFormat'
         WHEN TRY_CAST(s.age AS DOUBLE) = 0 THEN 'OutOfRangeLow'
         WHEN TRY_CAST(s.age AS DOUBLE) > 100 THEN 'OutOfRangeHigh' ELSE 'Standardized' END""",
    f"""CASE WHEN s.age IS NULL OR s.age = '' OR NOT regexp_matches(s.age, {_DIG})
              OR TRY_CAST(s.age AS DOUBLE) = 0 OR TRY_CAST(s.age AS DOUBLE) > 100 THEN 'HIGH' ELSE 'LOW' END""",
    "o.age",
)

CUSTOMER_GENDER_FINDINGS_SQL = _pair(
    "customers",
    "gender",
    "upper(trim(coalesce(s.gender, ''), ' ')) NOT IN ('MALE', 'FEMALE', 'OTHER') "
    "OR lower(upper(trim(s.gender, ' '))) <> lower(upper(trim(o.gender, ' ')))",
    "'StandardizedValue'",
    "'LOW'",
    "o.gender",
)

CUSTOMER_CITY_FINDINGS_SQL = _place("customers", "city", "UNKNOWN", True)
CUSTOMER_STATE_FINDINGS_SQL = _place("customers", "state", "UNKNOWN", True)

CUSTOMER_REGISTRATION_DATE_FINDINGS_SQL = _pair(
    "customers",
    "registration_date",
    "s.registration_date IS NULL OR s.registration_date = '' "
    "OR lower(s.registration_date) <> lower(o.registration_date)",
    "'DefaultedValue'",
    "'MEDIUM'",
    "o.registration_date",
)

PRODUCT_PRICE_FINDINGS_SQL = _pair(
    "products",
    "price",
    f"s.price IS NULL OR s.price = '' OR NOT regexp_matches(s.price, {_NUM}) "
    "OR TRY_CAST(s.price AS DECIMAL(38,2)) = 0 OR lower(s.price) <> lower(CAST(o.price AS VARCHAR))",
    "CASE WHEN s.price IS NULL OR s.price = '' THEN 'DefaultedValue' ELSE 'InvalidNumber' END",
    "'HIGH'",
    "CAST(o.price AS VARCHAR)",
)

PRODUCT_CATEGORY_FINDINGS_SQL = _place("products", "category", "GENERAL", False)
PRODUCT_BRAND_FINDINGS_SQL = _place("products", "brand", "GENERIC", False)

TRANSACTION_QUANTITY_FINDINGS_SQL = _pair(
    "transactions",
    "quantity",
    f"s.quantity IS NULL OR s.quantity = '' OR NOT regexp_matches(s.quantity, {_DIG}) "
    "OR TRY_CAST(s.quantity AS DOUBLE) = 0 OR lower(s.quantity) <> CAST(o.quantity AS VARCHAR)",
    f"""CASE WHEN s.quantity IS NULL OR s.quantity = '' THEN 'MissingValue'
         WHEN NOT regexp_matches(s.quantity, {_DIG}) THEN 'InvalidNumber' ELSE 'Standardized' END""",
    f"""CASE WHEN s.quantity IS NULL OR s.quantity = '' OR NOT regexp_matches(s.quantity, {_DIG})
         THEN 'HIGH' ELSE 'LOW' END""",
    "CAST(o.quantity AS VARCHAR)",
)

TRANSACTION_UNIT_PRICE_FINDINGS_SQL = _pair(
    "transactions",
    "unit_price",
    f"s.unit_price IS NULL OR s.unit_price = '' OR NOT regexp_matches(s.unit_price, {_NUM}) "
    "OR TRY_CAST(s.unit_price AS DECIMAL(38,2)) = 0 "
    "OR lower(s.unit_price) <> lower(CAST(o.unit_price AS VARCHAR))",
    f"""CASE WHEN s.unit_price IS NULL OR s.unit_price = '' THEN 'MissingValue'
         WHEN NOT regexp_matches(s.unit_price, {_NUM}) THEN 'InvalidNumber' ELSE 'Standardized' END""",
    f"""CASE WHEN s.unit_price IS NULL OR s.unit_price = '' OR NOT regexp_matches(s.unit_price, {_NUM})
         THEN 'HIGH' ELSE 'LOW' END""",
    "CAST(o.unit_price AS VARCHAR)",
)

TRANSACTION_DATE_FINDINGS_SQL = _pair(
    "transactions",
    "transaction_date",
    "s.transaction_date IS NULL OR s.transaction_date = '' "
    "OR lower(s.transaction_date) <> lower(o.transaction_date)",
    "'DefaultedValue'",
    "'MEDIUM'",
    "o.transaction_date",
)

SUPPLIER_EMAIL_FINDINGS_SQL = _pair(
    "suppliers",
    "email",
    "NOT regexp_matches(lower(trim(s.email, ' ')), '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}$') "
    "OR lower(trim(s.email, ' ')) <> lower(trim(o.email, ' '))",
    "'InvalidEmail'",
    "'MEDIUM'",
    "o.email",
)

SUPPLIER_CITY_FINDINGS_SQL = _place("suppliers", "city", "UNKNOWN", False)


def _orphans(field: str, ref_sql: str, not_found: str) -> str:
    return f"""
SELECT {RUN} AS audit_run_id, 'transactions' AS table_name, trim(s.transaction_id, ' ') AS record_id,
       '{field}' AS field_name, 'REFERENTIAL_MISMATCH' AS issue_type, s.{field} AS original_value,
       '{not_found}' AS cleaned_value, 'CRITICAL' AS severity_level, 'STAGING_TO_ODS' AS process_name
FROM ({STAGED_TRANSACTIONS_SQL}) s
WHERE s.{field} IS NULL OR s.{field} = ''
   OR NOT EXISTS (SELECT 1 FROM ({ref_sql}) o
                  WHERE lower(trim(o.{field}, ' ')) = lower(trim(s.{field}, ' ')))
"""


ORPHAN_CUSTOMER_FINDINGS_SQL = _orphans("customer_id", CLEANSED_CUSTOMERS_SQL, "NOT_FOUND_IN_ODS_CUSTOMERS")
ORPHAN_PRODUCT_FINDINGS_SQL = _orphans("product_id", CLEANSED_PRODUCTS_SQL, "NOT_FOUND_IN_ODS_PRODUCTS")

ALL_FINDINGS = (
    CUSTOMER_AGE_FINDINGS_SQL,
    CUSTOMER_GENDER_FINDINGS_SQL,
    CUSTOMER_CITY_FINDINGS_SQL,
    CUSTOMER_STATE_FINDINGS_SQL,
    CUSTOMER_REGISTRATION_DATE_FINDINGS_SQL,
    PRODUCT_PRICE_FINDINGS_SQL,
    PRODUCT_CATEGORY_FINDINGS_SQL,
    PRODUCT_BRAND_FINDINGS_SQL,
    TRANSACTION_QUANTITY_FINDINGS_SQL,
    TRANSACTION_UNIT_PRICE_FINDINGS_SQL,
    TRANSACTION_DATE_FINDINGS_SQL,
    SUPPLIER_EMAIL_FINDINGS_SQL,
    SUPPLIER_CITY_FINDINGS_SQL,
    ORPHAN_CUSTOMER_FINDINGS_SQL,
    ORPHAN_PRODUCT_FINDINGS_SQL,
)

RUN_FINDINGS_SQL = (
    "SELECT audit_run_id, table_name, record_id, field_name, issue_type, original_value, "
    "cleaned_value, severity_level, TIMESTAMPTZ '2024-03-05 14:07:09+00' AS audit_timestamp, process_name "
    "FROM (" + "\nUNION ALL\n".join(f"({q})" for q in ALL_FINDINGS) + ")"
)

# Findings of an audit run before cleansing against an empty store: every staged
# transaction's customer and product are unknown.
AUDIT_FIRST_FINDINGS_SQL = f"""
SELECT {RUN} AS audit_run_id, 'transactions' AS table_name, trim(transaction_id, ' ') AS record_id,
       f.field_name, 'REFERENTIAL_MISMATCH' AS issue_type,
       CASE f.field_name WHEN 'customer_id' THEN s.customer_id ELSE s.product_id END AS original_value,
       CASE f.field_name WHEN 'customer_id' THEN 'NOT_FOUND_IN_ODS_CUSTOMERS' ELSE 'NOT_FOUND_IN_ODS_PRODUCTS' END
         AS cleaned_value,
       'CRITICAL' AS severity_level, TIMESTAMPTZ '2024-03-05 14:07:09+00' AS audit_timestamp,
       'STAGING_TO_ODS' AS process_name
FROM ({STAGED_TRANSACTIONS_SQL}) s, (VALUES ('customer_id'), ('product_id')) f(field_name)
"""

# The findings history after run 20240305140709 replaced its stored rows.
REPLACED_HISTORY_SQL = f"""
SELECT audit_run_id, table_name, record_id, field_name, issue_type, original_value, cleaned_value,
       severity_level, audit_timestamp, process_name
FROM data_quality_audit WHERE audit_run_id IS DISTINCT FROM {RUN}
UNION ALL
{RUN_FINDINGS_SQL}
"""

ORPHAN_FINDINGS_SQL = f"({ORPHAN_CUSTOMER_FINDINGS_SQL})\nUNION ALL\n({ORPHAN_PRODUCT_FINDINGS_SQL})"
