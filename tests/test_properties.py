"""Random dirty text through cleansing and the audit, Spark against DuckDB.

The raw rows are generated (made up for the test): digit strings with leading
zeros and spaces, decimals with any number of places, signs, words, blanks,
case variants of a few keys, so keys repeat and pair up.
"""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratum.entities import ENTITIES
from stratum.operators import audit as au
from stratum.operators import audit_sql, cleanse_sql
from stratum.operators import cleanse as cl
from stratum.operators import staging as stg
from stratum.sources.schemas import raw_schema
from tests.helpers import AS_OF, CREATED, RUN_ID
from tests.oracle import assert_same_rows

digits = st.text(alphabet="0123456789", min_size=1, max_size=14)
numberish = st.one_of(
    digits,
    st.builds(lambda a, b: f"{a}.{b}", digits, st.text(alphabet="0123456789", max_size=5)),
    st.builds(lambda a: f"-{a}", digits),
    st.builds(lambda a: f" {a}", digits),
    st.builds(lambda a: f"{a} ", digits),
    st.sampled_from(["", " ", "  ", "abc", "1e5", "$12.50", "12,50", ".5", "0", "00", "0.004", "0.005",
                     "99999999.995", "100", "101", "0100"]),
    st.none(),
)
texts = st.one_of(st.none(), st.sampled_from(["", " ", "  ", "x", "Pune", " pune ", "m", "F", "female", "OTHER",
                                               "a@b", " Sales@Example.com ", "x at y.org", "a@b.co", "UNKNOWN"]))
keys = st.one_of(st.none(), st.sampled_from(["K1", "k1", " K1 ", "K2", "", "  ", "K3", "UNKNOWN"]))


def _frame(spark, entity, rows):
    full = [(i + 1, *r, CREATED) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, raw_schema(ENTITIES[entity]))


def _check(spark, entity, raw_rows, queries):
    folder = tempfile.mkdtemp(prefix="prop-")
    _frame(spark, entity, raw_rows).write.parquet(f"{folder}/raw_{entity}.parquet")
    raw = spark.read.parquet(f"{folder}/raw_{entity}.parquet")
    staged = stg.stage(raw, ENTITIES[entity], AS_OF)
    ods = cl.CLEANSERS[entity](staged, AS_OF)
    assert_same_rows(ods, queries[0], folder)
    for rule_name, sql in queries[1:]:
        assert_same_rows(au.audit_field(staged, ods, rule_name, RUN_ID), sql, folder)


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(keys, texts, texts, numberish, texts, texts, texts, numberish, numberish, numberish),
                min_size=1, max_size=12))
def test_customers(spark, rows):
    _check(
        spark,
        "customers",
        rows,
        [
            cleanse_sql.CLEANSED_CUSTOMERS_SQL,
            ("audit_customer_age", audit_sql.CUSTOMER_AGE_FINDINGS_SQL),
            ("audit_customer_gender", audit_sql.CUSTOMER_GENDER_FINDINGS_SQL),
            ("audit_customer_city", audit_sql.CUSTOMER_CITY_FINDINGS_SQL),
            ("audit_customer_registration_date", audit_sql.CUSTOMER_REGISTRATION_DATE_FINDINGS_SQL),
        ],
    )


@SETTINGS
@given(st.lists(st.tuples(keys, texts, texts, texts, numberish), min_size=1, max_size=12))
def test_products(spark, rows):
    _check(
        spark,
        "products",
        rows,
        [
            cleanse_sql.CLEANSED_PRODUCTS_SQL,
            ("audit_product_price", audit_sql.PRODUCT_PRICE_FINDINGS_SQL),
            ("audit_product_category", audit_sql.PRODUCT_CATEGORY_FINDINGS_SQL),
        ],
    )


@SETTINGS
@given(st.lists(st.tuples(keys, keys, keys, numberish, numberish, texts), min_size=1, max_size=12))
def test_transactions(spark, rows):
    _check(
        spark,
        "transactions",
        rows,
        [
            cleanse_sql.CLEANSED_TRANSACTIONS_SQL,
            ("audit_transaction_quantity", audit_sql.TRANSACTION_QUANTITY_FINDINGS_SQL),
            ("audit_transaction_unit_price", audit_sql.TRANSACTION_UNIT_PRICE_FINDINGS_SQL),
            ("audit_transaction_date", audit_sql.TRANSACTION_DATE_FINDINGS_SQL),
        ],
    )


@SETTINGS
@given(st.lists(st.tuples(keys, texts, texts, texts), min_size=1, max_size=12))
def test_suppliers(spark, rows):
    _check(
        spark,
        "suppliers",
        rows,
        [
            cleanse_sql.CLEANSED_SUPPLIERS_SQL,
            ("audit_supplier_email", audit_sql.SUPPLIER_EMAIL_FINDINGS_SQL),
            ("audit_supplier_city", audit_sql.SUPPLIER_CITY_FINDINGS_SQL),
        ],
    )
