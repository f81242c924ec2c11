"""One assertion per rule branch: repairs, scores and audit labels.

The customer, product, transaction and supplier rows are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stratum.operators import audit as au
from stratum.operators import cleanse as cl
from stratum.operators import staging as st
from tests.helpers import AS_OF, RUN_ID, raw_frame


def _customer(age="30", gender="MALE", city="pune", state="mh", reg="2022-01-01", key="C1"):
    return (key, "Ana", "Roy", age, gender, city, state, reg, "1000", "2")


def _audit(spark, entity, rows, rule):
    raw = raw_frame(spark, entity, rows)
    staged = st.stage(raw, st.ENTITIES[entity], AS_OF)
    ods = cl.CLEANSERS[entity](staged, AS_OF)
    return ods, au.audit_field(staged, ods, rule, RUN_ID)


def _one(spark, entity, row, rule, field):
    ods, findings = _audit(spark, entity, [row], rule)
    value = ods.select(field).first()[0]
    hits = [(r.issue_type, r.severity_level) for r in findings.collect()]
    return value, hits


@pytest.mark.parametrize(
    "age,ods_age,finding",
    [
        (None, "25", ("MissingValue", "HIGH")),
        ("", "25", ("MissingValue", "HIGH")),
        ("abc", "25", ("InvalidFormat", "HIGH")),
        ("-5", "25", ("InvalidFormat", "HIGH")),
        (" 30", "25", ("InvalidFormat", "HIGH")),
        ("0", "25", ("OutOfRangeLow", "HIGH")),
        ("101", "65", ("OutOfRangeHigh", "HIGH")),
        ("150", "65", ("OutOfRangeHigh", "HIGH")),
        ("12345678901234567890", "65", ("OutOfRangeHigh", "HIGH")),
        ("1", "1", None),
        ("100", "100", None),
        ("007", "007", None),
    ],
)
def test_age(spark, age, ods_age, finding):
    value, hits = _one(spark, "customers", _customer(age=age), "audit_customer_age", "age")
    assert value == ods_age
    assert hits == ([finding] if finding else [])


@pytest.mark.parametrize(
    "gender,ods_gender,fires",
    [
        ("M", "MALE", True),
        (" f ", "FEMALE", True),
        (None, "OTHER", True),
        ("", "OTHER", True),
        ("x", "OTHER", True),
        ("female", "FEMALE", False),
        ("Other", "OTHER", False),
    ],
)
def test_gender(spark, gender, ods_gender, fires):
    value, hits = _one(spark, "customers", _customer(gender=gender), "audit_customer_gender", "gender")
    assert value == ods_gender
    assert hits == ([("StandardizedValue", "LOW")] if fires else [])


@pytest.mark.parametrize(
    "city,ods_city,finding",
    [
        (" pune", "PUNE", None),
        (None, "UNKNOWN", None),
        ("", "UNKNOWN", ("DefaultedValue", "MEDIUM")),
        ("  ", "UNKNOWN", ("StandardizedCase", "LOW")),
    ],
)
def test_customer_city_and_state(spark, city, ods_city, finding):
    value, hits = _one(spark, "customers", _customer(city=city), "audit_customer_city", "city")
    assert value == ods_city
    assert hits == ([finding] if finding else [])
    value, hits = _one(spark, "customers", _customer(state=city), "audit_customer_state", "state")
    assert value == ods_city
    assert hits == ([finding] if finding else [])


@pytest.mark.parametrize(
    "reg,ods_reg,fires",
    [
        (None, "2023-01-01", True),
        ("", "2023-01-01", True),
        ("  ", "2023-01-01", True),
        (" 2022-03-01", "2022-03-01", True),
        ("soon", "soon", False),
        ("2023-02-30", "2023-02-30", False),
    ],
)
def test_registration_date(spark, reg, ods_reg, fires):
    value, hits = _one(
        spark, "customers", _customer(reg=reg), "audit_customer_registration_date", "registration_date"
    )
    assert value == ods_reg
    assert hits == ([("DefaultedValue", "MEDIUM")] if fires else [])


@pytest.mark.parametrize(
    "price,ods_price,finding",
    [
        (None, "10.00", ("DefaultedValue", "HIGH")),
        ("", "10.00", ("DefaultedValue", "HIGH")),
        ("free", "10.00", ("InvalidNumber", "HIGH")),
        ("-3.50", "10.00", ("InvalidNumber", "HIGH")),
        (".5", "10.00", ("InvalidNumber", "HIGH")),
        ("0", "10.00", ("InvalidNumber", "HIGH")),
        ("0.004", "10.00", ("InvalidNumber", "HIGH")),
        ("10.5", "10.50", ("InvalidNumber", "HIGH")),
        ("10.", "10.00", ("InvalidNumber", "HIGH")),
        ("19.995", "20.00", ("InvalidNumber", "HIGH")),
        ("123456789012.50", "99999999.99", ("InvalidNumber", "HIGH")),
        ("12.50", "12.50", None),
    ],
)
def test_price(spark, price, ods_price, finding):
    value, hits = _one(spark, "products", ("P1", "Lamp", "home", "acme", price), "audit_product_price", "price")
    assert value == Decimal(ods_price)
    assert hits == ([finding] if finding else [])


@pytest.mark.parametrize(
    "field,raw,ods_value,fires",
    [
        ("category", None, "GENERAL", False),
        ("category", "", "GENERAL", True),
        ("category", "  ", "GENERAL", True),
        ("category", "home", "HOME", False),
        ("brand", None, "GENERIC", False),
        ("brand", "", "GENERIC", True),
        ("brand", "acme", "ACME", False),
    ],
)
def test_category_and_brand(spark, field, raw, ods_value, fires):
    row = ("P1", "Lamp", raw if field == "category" else "home", raw if field == "brand" else "acme", "12.50")
    value, hits = _one(spark, "products", row, f"audit_product_{field}", field)
    assert value == ods_value
    assert hits == ([("StandardizedCase", "LOW")] if fires else [])


@pytest.mark.parametrize(
    "qty,ods_qty,finding",
    [
        (None, 1, ("MissingValue", "HIGH")),
        ("", 1, ("MissingValue", "HIGH")),
        ("two", 1, ("InvalidNumber", "HIGH")),
        ("-2", 1, ("InvalidNumber", "HIGH")),
        ("2.5", 1, ("InvalidNumber", "HIGH")),
        (" 3", 1, ("InvalidNumber", "HIGH")),
        ("0", 1, ("Standardized", "LOW")),
        ("007", 7, ("Standardized", "LOW")),
        ("99999999999", 2147483647, ("Standardized", "LOW")),
        ("3", 3, None),
    ],
)
def test_quantity(spark, qty, ods_qty, finding):
    row = ("T1", "C1", "P1", qty, "12.50", "2024-01-02")
    value, hits = _one(spark, "transactions", row, "audit_transaction_quantity", "quantity")
    assert value == ods_qty
    assert hits == ([finding] if finding else [])


@pytest.mark.parametrize(
    "price,ods_price,finding",
    [
        (None, "10.00", ("MissingValue", "HIGH")),
        ("", "10.00", ("MissingValue", "HIGH")),
        ("abc", "10.00", ("InvalidNumber", "HIGH")),
        ("-3.50", "10.00", ("InvalidNumber", "HIGH")),
        ("0", "10.00", ("Standardized", "LOW")),
        ("10.5", "10.50", ("Standardized", "LOW")),
        ("12.50", "12.50", None),
    ],
)
def test_unit_price(spark, price, ods_price, finding):
    row = ("T1", "C1", "P1", "1", price, "2024-01-02")
    value, hits = _one(spark, "transactions", row, "audit_transaction_unit_price", "unit_price")
    assert value == Decimal(ods_price)
    assert hits == ([finding] if finding else [])


@pytest.mark.parametrize(
    "email,ods_email,fires",
    [
        (None, "unknown@company.com", False),
        ("", "unknown@company.com", True),
        ("a@b", "a@b", True),
        ("no-at-sign", "no-at-sign", True),
        ("x at y.org", "x at y.org", True),
        (" Sales@Example.com ", "sales@example.com", False),
    ],
)
def test_email(spark, email, ods_email, fires):
    value, hits = _one(spark, "suppliers", ("S1", "North", email, "delhi"), "audit_supplier_email", "email")
    assert value == ods_email
    assert hits == ([("InvalidEmail", "MEDIUM")] if fires else [])


def test_duplicate_keys_pair_every_row(spark):
    rows = [_customer(age="30", key="C1"), _customer(age="40", key="c1")]
    ods, findings = _audit(spark, "customers", rows, "audit_customer_age")
    got = sorted((r.record_id, r.original_value, r.cleaned_value, r.issue_type, r.severity_level) for r in findings.collect())
    assert got == [
        ("C1", "30", "40", "Standardized", "LOW"),
        ("c1", "40", "30", "Standardized", "LOW"),
    ]


def test_spaces_only_key_is_staged_but_not_cleansed(spark):
    raw = raw_frame(spark, "customers", [_customer(key="  "), _customer(key=""), _customer(key=None)])
    staged = st.stage(raw, st.ENTITIES["customers"], AS_OF)
    assert [r.customer_id for r in staged.collect()] == [""]
    assert cl.cleanse_customers(staged, AS_OF).count() == 0


def test_trim_keeps_tabs_and_nbsp(spark):
    raw = raw_frame(spark, "customers", [_customer(key=" C1\t"), _customer(key="C2  ")])
    staged = st.stage(raw, st.ENTITIES["customers"], AS_OF)
    assert sorted(r.customer_id for r in staged.collect()) == ["C1\t", "C2 "]


def test_scores(spark):
    raw = raw_frame(
        spark,
        "customers",
        [_customer(), ("C2", "", None, "0", "", "x", "y", "z", "1", "1")],
    )
    ods = cl.cleanse_customers(st.stage(raw, st.ENTITIES["customers"], AS_OF), AS_OF)
    assert sorted(r.data_quality_score for r in ods.collect()) == ["10", "2"]
    assert ods.schema["data_quality_score"].dataType.simpleString() == "string"


def test_sale_date_parsing(spark):
    from stratum.functions import parse_sale_date

    cases = {
        "2024-03-04": "2024-03-04",
        "2024-03-04 10:15:00": "2024-03-04",
        "2024-03-04T10:15:00Z": "2024-03-04",
        "2024/3/4": "2024-03-04",
        "2024.03.04": "2024-03-04",
        "20240304": "2024-03-04",
        "04-03-2024": None,
        "2024-02-30": None,
        "soon": None,
        "24-03-04": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: (str(r.d) if r.d else None) for r in df.select("t", parse_sale_date("t").alias("d")).collect()}
    assert got == cases


def test_strict_sale_date_fails(spark):
    from stratum.functions import parse_sale_date

    df = spark.createDataFrame([("soon",)], "t string")
    with pytest.raises(Exception):
        df.select(parse_sale_date("t", strict=True)).collect()
    assert df.select(parse_sale_date(F.col("t"))).first()[0] is None
