"""Erasing customers from a loaded warehouse."""

from __future__ import annotations

import os

import pytest

from stratum.plans import jobs
from stratum.plans.pipeline import Pipeline
from stratum.sources.raw import read_raw_tables
from stratum.sources.warehouse import Warehouse
from tests.helpers import AS_OF

TABLES = {
    "staging_customers", "ods_customers", "dim_customer", "dm_marketing_customers", "data_quality_audit",
    "staging_transactions", "ods_transactions", "fact_sales", "dm_finance_sales",
}
IDS = ["c3", " C12 ", "C45", "nobody", "", None]
GONE = ("c3", "c12", "c45")


def _is_gone(value):
    return value is not None and value.strip(" ").lower() in GONE


def _expected(table, row, keys):
    """The row as it should be afterwards, or None where it leaves."""
    row = row.asDict()
    if "sales" in table:
        row["customer_key"] = None if row["customer_key"] in keys else row["customer_key"]
    elif "transactions" in table:
        row["customer_id"] = "UNKNOWN" if _is_gone(row["customer_id"]) else row["customer_id"]
    elif table == "data_quality_audit":
        if row["table_name"] == "customers" and _is_gone(row["record_id"]):
            return None
        if row["field_name"] == "customer_id" and _is_gone(row["original_value"]):
            row["original_value"] = "UNKNOWN"
    elif _is_gone(row["customer_id"]):
        return None
    return row


def _key(table):
    return {"dim_customer": "customer_key", "dm_marketing_customers": "customer_key"}.get(
        table, "sale_key" if "sales" in table else "id"
    )


def test_unknown_customer_changes_no_file(spark, sf0001):
    wh = Warehouse.in_shared_folder(spark)
    Pipeline(wh, AS_OF).run(read_raw_tables(spark, sf0001))
    files = {t: sorted(wh.read(t).inputFiles()) for t in TABLES}
    jobs.erase_customers(spark, sf0001, ("nobody",), warehouse=wh)
    assert {t: sorted(wh.read(t).inputFiles()) for t in TABLES} == files
