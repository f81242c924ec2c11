"""Packaged jobs: each reads the source tables of a folder and returns a DataFrame.

Every job takes ``(spark, source_dir)`` where ``source_dir`` holds one Parquet
file per table (``raw_customers.parquet``, ``data_quality_audit.parquet`` ...).
Jobs run as of a fixed, reproducible instant unless given another ``as_of``;
the audit run id defaults to that instant formatted ``yyyyMMddHHmmss``. Jobs
that write take a :class:`~stratum.sources.Warehouse` or create a new one in
the session's shared checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.entities import ENTITIES
from stratum.operators import audit as au
from stratum.operators import cleanse as cl
from stratum.operators import marts as mt
from stratum.operators import profile, reconciliation
from stratum.operators import reports as rp
from stratum.operators import runlog as rl
from stratum.operators import staging as st
from stratum.operators import star
from stratum.operators import summary as sm
from stratum.operators import versions
from stratum.plans import erasure
from stratum.plans.joins import materialize
from stratum.plans.pipeline import Pipeline, layer_sizes, run_id_for, table_counts
from stratum.sources import catalog
from stratum.sources.raw import read_raw, read_raw_tables, read_table
from stratum.sources.warehouse import Warehouse

# Run time of the packaged jobs; pass ``as_of`` to load as of another instant.
DEFAULT_AS_OF = datetime(2024, 3, 5, 14, 7, 9, tzinfo=timezone.utc)


def _staged(spark: SparkSession, source_dir: str, entity: str, as_of: datetime) -> DataFrame:
    return st.stage(read_raw(spark, source_dir, entity), ENTITIES[entity], as_of)


def _ods(spark: SparkSession, source_dir: str, entity: str, as_of: datetime) -> DataFrame:
    return cl.CLEANSERS[entity](_staged(spark, source_dir, entity, as_of), as_of)


# -- staging ------------------------------------------------------------------
def stage_customers(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Raw customers with a key, key and names trimmed, tagged with the load."""
    return _staged(spark, source_dir, "customers", as_of)


def stage_products(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Raw products with a key, key and name trimmed, tagged with the load."""
    return _staged(spark, source_dir, "products", as_of)


def stage_transactions(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Raw transactions with an id, the three ids trimmed, tagged with the load."""
    return _staged(spark, source_dir, "transactions", as_of)


def stage_suppliers(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Raw suppliers with a key, key and name trimmed, tagged with the load."""
    return _staged(spark, source_dir, "suppliers", as_of)


# -- cleansing ----------------------------------------------------------------
def cleanse_customers(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """ODS customers: defaults, repaired age, standard gender, upper places, score."""
    return _ods(spark, source_dir, "customers", as_of)


def cleanse_products(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """ODS products: defaults, upper labels, repaired decimal price, score."""
    return _ods(spark, source_dir, "products", as_of)


def cleanse_transactions(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """ODS transactions: defaulted ids and dates, repaired quantity and price, score."""
    return _ods(spark, source_dir, "transactions", as_of)


def cleanse_suppliers(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """ODS suppliers: defaulted names, lower-case e-mail, upper city, score."""
    return _ods(spark, source_dir, "suppliers", as_of)


# -- audit ----------------------------------------------------------------------
def _field_audit(spark, source_dir, rule_name, as_of, run_id):
    entity = au.RULES_BY_NAME[rule_name].entity
    staged = _staged(spark, source_dir, entity, as_of)
    ods = cl.CLEANSERS[entity](staged, as_of)
    return au.audit_field(staged, ods, rule_name, run_id or run_id_for(as_of))


def audit_customer_age(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, run_id: str | None = None
) -> DataFrame:
    """Ages missing, malformed, out of range, or changed by cleansing."""
    return _field_audit(spark, source_dir, "audit_customer_age", as_of, run_id)


def audit_customer_gender(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, run_id: str | None = None
) -> DataFrame:
    """Gender values outside MALE/FEMALE/OTHER or changed by cleansing."""
    return _field_audit(spark, source_dir, "audit_customer_gender", as_of, run_id)


def audit_customer_city(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, run_id: str | None = None
) -> DataFrame:
    """Cities defaulted or re-cased by cleansing."""
    return _field_audit(spark, source_dir, "audit_customer_city", as_of, run_id)


def audit_customer_state(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, run_id: str | None = None
) -> DataFrame:
    """States defaulted or re-cased by cleansing."""
    return _field_audit(spark, source_dir, "audit_customer_state", as_of, run_id)


def audit_customer_registration_date(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, run_id: str | None = None
) -> DataFrame:
    """Registration dates missing or changed by cleansing."""
    return _field_audit(spark, source_dir, "audit_customer_registration_date", as_of, run_id)


def audit_product_price(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, run_id: str | None = None
) -> DataFrame:
    """Prices missing, malformed, not above zero, or not written with two decimals."""
    return _field_audit(spark, source_dir, "audit_product_price", as_of, run_id)


def audit_product_category(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, run_id: str | None = None
) -> DataFrame:
    """Categories blank or disagreeing with the cleansed category."""
    return _field_audit(spark, source_dir, "audit_product_category", as_of, run_id)


def audit_product_brand(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, run_id: str | None = None
) -> DataFrame:
    """Brands blank or disagreeing with the cleansed brand."""
    return _field_audit(spark, source_dir, "audit_product_brand", as_of, run_id)


def audit_transaction_quantity(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, run_id: str | None = None
) -> DataFrame:
    """Quantities missing, not digits, zero, or changed by cleansing."""
    return _field_audit(spark, source_dir, "audit_transaction_quantity", as_of, run_id)


def audit_transaction_unit_price(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, run_id: str | None = None
) -> DataFrame:
    """Unit prices missing, malformed, zero, or not written with two decimals."""
    return _field_audit(spark, source_dir, "audit_transaction_unit_price", as_of, run_id)


def audit_transaction_date(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, run_id: str | None = None
) -> DataFrame:
    """Sale dates missing or changed by cleansing."""
    return _field_audit(spark, source_dir, "audit_transaction_date", as_of, run_id)


def audit_supplier_email(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, run_id: str | None = None
) -> DataFrame:
    """E-mails malformed or disagreeing with the cleansed e-mail."""
    return _field_audit(spark, source_dir, "audit_supplier_email", as_of, run_id)


def audit_supplier_city(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, run_id: str | None = None
) -> DataFrame:
    """Supplier cities blank or disagreeing with the cleansed city."""
    return _field_audit(spark, source_dir, "audit_supplier_city", as_of, run_id)


def audit_orphan_customers(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, run_id: str | None = None
) -> DataFrame:
    """Staged transactions whose customer matches no cleansed customer."""
    return au.audit_orphan_customers(
        _staged(spark, source_dir, "transactions", as_of),
        _ods(spark, source_dir, "customers", as_of),
        run_id or run_id_for(as_of),
    )


def audit_orphan_products(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, run_id: str | None = None
) -> DataFrame:
    """Staged transactions whose product matches no cleansed product."""
    return au.audit_orphan_products(
        _staged(spark, source_dir, "transactions", as_of),
        _ods(spark, source_dir, "products", as_of),
        run_id or run_id_for(as_of),
    )


def _audit_inputs(spark, source_dir, as_of):
    staged = st.stage_all(read_raw_tables(spark, source_dir), as_of)
    return staged, cl.cleanse_all(staged, as_of)


def audit_findings(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, run_id: str | None = None
) -> DataFrame:
    """All findings of one audit run after cleansing (no writes)."""
    staged, ods = _audit_inputs(spark, source_dir, as_of)
    return au.audit_all(staged, ods, run_id or run_id_for(as_of), as_of)


def audit_summary(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, run_id: str | None = None
) -> DataFrame:
    """Per-entity quality summary of one audit run after cleansing (no writes)."""
    run_id = run_id or run_id_for(as_of)
    staged, ods = _audit_inputs(spark, source_dir, as_of)
    return sm.quality_summary(staged, au.audit_all(staged, ods, run_id, as_of), run_id, as_of)


def approx_quality_summary(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, run_id: str | None = None
) -> DataFrame:
    """The quality summary with the distinct flagged count estimated (HLL++)."""
    run_id = run_id or run_id_for(as_of)
    staged, ods = _audit_inputs(spark, source_dir, as_of)
    return sm.approx_quality_summary(
        staged, au.audit_all(staged, ods, run_id, as_of), run_id, as_of
    )


# -- jobs that write a warehouse ---------------------------------------------------
# End of the stage log's period, used to measure how long executions stay open.
LOG_AS_OF = datetime(2024, 7, 1, 0, 0, 0, tzinfo=timezone.utc)
# Time of the load that an incremental load builds on.
EARLIER_LOAD = datetime(2024, 6, 1, tzinfo=timezone.utc)


def _pipeline(spark, as_of, run_id=None, warehouse=None) -> Pipeline:
    wh = warehouse or Warehouse.in_shared_folder(spark)
    return Pipeline(wh, as_of, run_id)


def source_to_staging(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the four staging tables; rows staged and dropped per entity."""
    raw = read_raw_tables(spark, source_dir)
    p = _pipeline(spark, as_of, warehouse=warehouse)
    p.source_to_staging(raw)
    return st.staging_counts(raw)


def staging_to_ods(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage and cleanse the four entities; rows cleansed and score total per ODS table."""
    p = _pipeline(spark, as_of, warehouse=warehouse)
    p.source_to_staging(read_raw_tables(spark, source_dir))
    p.staging_to_ods()
    return cl.cleansing_counts(p._layer("ods"))


def populate_dq_audit(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    run_id: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Stage, cleanse and audit; the run's stored findings."""
    p = _pipeline(spark, as_of, run_id, warehouse)
    p.source_to_staging(read_raw_tables(spark, source_dir))
    p.staging_to_ods()
    p.populate_dq_audit()
    return p.findings()


def build_audit_summary(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    run_id: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Stage, cleanse, audit and summarize; the run's stored summary rows."""
    p = _pipeline(spark, as_of, run_id, warehouse)
    p.source_to_staging(read_raw_tables(spark, source_dir))
    p.staging_to_ods()
    p.populate_dq_audit()
    return p.build_audit_summary()


def load_ods_to_dwh(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild dimensions and fact; rows, unmatched rows and amount per table."""
    p = _pipeline(spark, as_of, warehouse=warehouse)
    p.source_to_staging(read_raw_tables(spark, source_dir))
    p.staging_to_ods()
    p.load_ods_to_dwh()
    wh = p.wh
    dims = [
        wh.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"),
            "row_count",
            F.lit(0).cast("bigint").alias("unmatched_rows"),
            F.lit(None).cast("decimal(24,2)").alias("amount_total"),
        )
        for t in ("dim_customer", "dim_product")
    ]
    fact = wh.read("fact_sales").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("customer_key").isNull() | F.col("product_key").isNull()).alias("unmatched_rows"),
        F.sum("amount").cast("decimal(24,2)").alias("amount_total"),
    ).select(F.lit("fact_sales").alias("table_name"), "row_count", "unmatched_rows", "amount_total")
    return dims[0].unionByName(dims[1]).unionByName(fact)


def load_dwh_to_dm(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the three marts; rows per mart."""
    p = _pipeline(spark, as_of, warehouse=warehouse)
    p.source_to_staging(read_raw_tables(spark, source_dir))
    p.staging_to_ods()
    p.load_ods_to_dwh()
    p.load_dwh_to_dm()
    return table_counts(p.wh, ["dm_finance_sales", "dm_marketing_customers", "dm_hr_suppliers"])


def run_full_load(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    run_id: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """The whole load, audit after cleansing; the run's quality summary."""
    p = _pipeline(spark, as_of, run_id, warehouse)
    return p.run(read_raw_tables(spark, source_dir))


def run_full_load_audit_first(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    run_id: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """The whole load with the audit before cleansing, against the prior ODS."""
    p = _pipeline(spark, as_of, run_id, warehouse)
    return p.run(read_raw_tables(spark, source_dir), audit_first=True)


def rerun_full_load(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    run_id: str | None = None,
) -> DataFrame:
    """Restart the whole load in an existing warehouse with the same run id.

    Without a warehouse, a new one gets a load that stops after the audit, which is
    then restarted.

    Every stage replaces whole tables or exactly this run's partition, so the
    result equals one uninterrupted run whatever an earlier attempt left.
    """
    raw = read_raw_tables(spark, source_dir)
    if warehouse is None:
        warehouse = Warehouse.in_shared_folder(spark)
        Pipeline(warehouse, as_of, run_id).run(raw, stop_after="POPULATE_DQ_AUDIT")
    return Pipeline(warehouse, as_of, run_id).run(raw)


def incremental_load(
    spark: SparkSession,
    source_dir: str,
    since: datetime = EARLIER_LOAD,
    as_of: datetime = LOG_AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Add the raw rows that a loaded warehouse lacks; sizes before and after.

    Without a warehouse, a new one first gets the rows created before ``since``; rows
    without a creation time are then among the added ones.
    """
    raw = read_raw_tables(spark, source_dir)
    if warehouse is None:
        first = _pipeline(spark, since)
        created_before = F.coalesce(F.col("created_timestamp") < st.run_time(since), F.lit(False))
        first.run({name: df.where(created_before) for name, df in raw.items()})
        warehouse = first.wh
    before = materialize(layer_sizes(warehouse, warehouse.last_run("data_quality_audit") or ""))
    load = Pipeline(warehouse, as_of)
    load.extend(load.not_yet_staged(raw))
    before = before.select("table_name", F.col("row_count").alias("rows_before"))
    return (
        layer_sizes(warehouse, load.run_id)
        .join(F.broadcast(before), "table_name")
        .select("table_name", "rows_before", F.col("row_count").alias("rows_after"), "unmatched_rows")
    )


def report_loaded_warehouse(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    run_id: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load a warehouse; the run's stored issues by type beside each entity's quality."""
    p = _pipeline(spark, as_of, run_id, warehouse)
    p.run(read_raw_tables(spark, source_dir))
    return rp.run_report(p.findings(), p.summary())


def publish_sql_catalog(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    run_id: str | None = None,
    warehouse: Warehouse | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Load a warehouse, and name its tables and quality reports in databases for SQL.

    The databases' names start with ``prefix``, by default one of the warehouse's own.
    """
    p = _pipeline(spark, as_of, run_id, warehouse)
    p.run(read_raw_tables(spark, source_dir))
    published = catalog.publish(p.wh, source_dir, catalog.default_prefix(p.wh) if prefix is None else prefix)
    return catalog.published_sizes(spark, published)


def erase_customers(
    spark: SparkSession,
    source_dir: str,
    customer_ids: tuple[str, ...] = ("C3", "C12", "C45"),
    as_of: datetime = DEFAULT_AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Erase customers from every layer of a warehouse; rows removed and changed per table.

    Without a warehouse, a new one is loaded first.
    """
    if warehouse is None:
        p = _pipeline(spark, as_of)
        p.run(read_raw_tables(spark, source_dir))
        warehouse = p.wh
    return erasure.erase_customers(warehouse, customer_ids)


# -- star schema and marts ------------------------------------------------------------
def _dims(spark, source_dir, as_of):
    dc = star.dim_customer(_ods(spark, source_dir, "customers", as_of))
    dp = star.dim_product(_ods(spark, source_dir, "products", as_of))
    return dc, dp


def _stored(spark, df: DataFrame, table: str, warehouse=None) -> DataFrame:
    wh = warehouse or Warehouse.in_shared_folder(spark)
    return wh.refresh(df, table)


def dim_customer(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """The customer dimension (one row per cleansed customer row)."""
    return _stored(spark, star.dim_customer(_ods(spark, source_dir, "customers", as_of)), "dim_customer", warehouse)


def dim_product(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """The product dimension (one row per cleansed product row)."""
    return _stored(spark, star.dim_product(_ods(spark, source_dir, "products", as_of)), "dim_product", warehouse)


def _fact(spark, source_dir, as_of, warehouse=None, strict=False):
    wh = warehouse or Warehouse.in_shared_folder(spark)
    dc, dp = _dims(spark, source_dir, as_of)
    dc = wh.refresh(dc, "dim_customer")
    dp = wh.refresh(dp, "dim_product")
    blocks = star.fact_blocks(_ods(spark, source_dir, "transactions", as_of), dc, dp, strict)
    return wh, wh.refresh_from_files(star.fact_files(blocks), "fact_sales")[0]


def fact_sales(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """The sales fact with surrogate keys, parsed sale date and line amount."""
    return _fact(spark, source_dir, as_of, warehouse, strict)[1]


def dm_finance_sales(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Finance mart: a full copy of the sales fact."""
    wh, _ = _fact(spark, source_dir, as_of, warehouse)
    return star.mart_finance_sales(wh)[0]


def dm_marketing_customers(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Marketing mart: a full copy of the customer dimension."""
    wh = warehouse or Warehouse.in_shared_folder(spark)
    dc = wh.refresh(star.dim_customer(_ods(spark, source_dir, "customers", as_of)), "dim_customer")
    return wh.refresh(star.mart_marketing_customers(dc), "dm_marketing_customers")


def dm_hr_suppliers(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """HR mart: a full copy of the cleansed suppliers."""
    wh = warehouse or Warehouse.in_shared_folder(spark)
    ods = wh.refresh(_ods(spark, source_dir, "suppliers", as_of), "ods_suppliers")
    return wh.refresh(star.mart_hr_suppliers(ods), "dm_hr_suppliers")


def _report_inputs(spark, source_dir, as_of, build=star.fact_rows):
    dc, dp = map(materialize, _dims(spark, source_dir, as_of))
    fact = build(_ods(spark, source_dir, "transactions", as_of), dc, dp)
    return fact, dc, dp


def daily_revenue(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Finance: sales, units and revenue per sale date."""
    fact, _, _ = _report_inputs(spark, source_dir, as_of, star.counted_sales)
    return mt.daily_revenue(fact)


def revenue_by_category(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Revenue, units and sales per product category."""
    fact, _, dp = _report_inputs(spark, source_dir, as_of, star.counted_sales)
    return mt.revenue_by_category(fact, dp)


def revenue_by_state(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Revenue, units and distinct buyers per customer state."""
    fact, dc, _ = _report_inputs(spark, source_dir, as_of, star.counted_sales)
    return mt.revenue_by_state(fact, dc)


def product_popularity(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Marketing: the twenty products with the most units sold."""
    fact, _, dp = _report_inputs(spark, source_dir, as_of, star.counted_sales)
    return mt.product_popularity(fact, dp)


def unmatched_sales_by_month(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per sale month, fact rows lacking a customer or product match."""
    fact, _, _ = _report_inputs(spark, source_dir, as_of, star.counted_sales)
    return mt.unmatched_sales_by_month(fact)


def approx_amount_quantiles(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Finance: per sale month, p50/p90/p99 of sale amounts."""
    fact, _, _ = _report_inputs(spark, source_dir, as_of, star.counted_sales)
    return mt.approx_amount_quantiles(fact)


def customer_segmentation(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Marketing: customers grouped into value and frequency segments."""
    fact, dc, _ = _report_inputs(spark, source_dir, as_of, star.counted_sales)
    return mt.customer_segmentation(fact, dc)


# -- reports over stored control tables -------------------------------------------------
def _control(spark, source_dir, table, warehouse=None) -> DataFrame:
    """A control table of the source folder, or of a loaded warehouse where one is given."""
    return read_table(spark, source_dir, table) if warehouse is None else warehouse.read(table)


def issues_by_type(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stored findings per run, entity, issue type and severity."""
    return rp.issues_by_type(_control(spark, source_dir, "data_quality_audit", warehouse))


def quality_trend(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stored findings per run and entity with the run's first finding time."""
    return rp.quality_trend(_control(spark, source_dir, "data_quality_audit", warehouse))


def latest_summary(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per entity, the summary rows with the latest audit timestamp, ties kept."""
    return rp.latest_summary(_control(spark, source_dir, "data_quality_summary", warehouse))


def quality_percentage_trend(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Each entity's clean percentage across runs and its change."""
    return rp.quality_percentage_trend(_control(spark, source_dir, "data_quality_summary", warehouse))


def worst_records(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per entity, the ten records with the most stored findings."""
    return rp.worst_records(_control(spark, source_dir, "data_quality_audit", warehouse))


def issues_by_field(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stored findings and distinct flagged records per run, entity and field."""
    return rp.issues_by_field(_control(spark, source_dir, "data_quality_audit", warehouse))


def flagged_records_over_runs(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None, runs: int = 30
) -> DataFrame:
    """Distinct records that each entity's last ``runs`` audit runs flagged, estimated.

    One small result per run is stored as ``flagged_records_by_run``; other ranges of runs
    follow from it through :func:`~stratum.operators.reports.flagged_over_runs`.
    """
    by_run = rp.flagged_by_run(_control(spark, source_dir, "data_quality_audit", warehouse))
    wh = warehouse or Warehouse.in_shared_folder(spark)
    return rp.flagged_over_runs(wh.refresh(by_run, "flagged_records_by_run"), runs)


def field_issue_rates(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Share of staged rows flagged per stored run, entity and field."""
    return rp.field_issue_rates(
        _control(spark, source_dir, "data_quality_audit", warehouse),
        _control(spark, source_dir, "data_quality_summary", warehouse),
    )


def supplier_quality(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Suppliers with doubtful e-mails or blank names per city."""
    return rp.supplier_quality(_ods(spark, source_dir, "suppliers", as_of))


def issue_churn(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stored findings new, persisting and resolved since each entity's previous run."""
    return rp.issue_churn(_control(spark, source_dir, "data_quality_audit", warehouse))


def summary_reconciliation(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per stored run and entity, the summary's issue counts against the stored findings."""
    return rp.summary_reconciliation(
        _control(spark, source_dir, "data_quality_audit", warehouse),
        _control(spark, source_dir, "data_quality_summary", warehouse),
    )


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per arrival day, raw transactions that arrived after later-stored rows."""
    return rp.late_arrivals(read_raw(spark, source_dir, "transactions"))


def read_audit_run(
    spark: SparkSession, source_dir: str, run_id: str | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stored findings of one run (text comparison), or of all runs."""
    df = _control(spark, source_dir, "data_quality_audit", warehouse)
    if run_id is not None:
        df = df.where(F.col("audit_run_id") == F.lit(run_id))
    return df


def replace_audit_run(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    run_id: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Merge one run's fresh findings into the stored history, replacing that run."""
    p = _pipeline(spark, as_of, run_id, warehouse)
    p.wh.import_runs(read_table(spark, source_dir, "data_quality_audit"), "data_quality_audit")
    p.source_to_staging(read_raw_tables(spark, source_dir))
    p.staging_to_ods()
    p.populate_dq_audit()
    return p.wh.read_runs("data_quality_audit").select(
        "audit_run_id",
        "table_name",
        "record_id",
        "field_name",
        "issue_type",
        "original_value",
        "cleaned_value",
        "severity_level",
        "audit_timestamp",
        "process_name",
    )


def run_log(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """One row per stage execution with its final status and times."""
    return rl.run_log(_control(spark, source_dir, "etl_control_log", warehouse))


def stalled_executions(
    spark: SparkSession, source_dir: str, as_of: datetime = LOG_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Executions that started and never logged completion or failure."""
    return rl.stalled_executions(_control(spark, source_dir, "etl_control_log", warehouse), as_of)


def stage_durations(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per stage, executions by final status and durations of completed ones."""
    return rl.stage_durations(_control(spark, source_dir, "etl_control_log", warehouse))


def stage_throughput(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rows processed per second per stage over completed executions."""
    return rl.stage_throughput(_control(spark, source_dir, "etl_control_log", warehouse))


# -- layer reports -------------------------------------------------------------------
def score_distribution(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cleansed rows per entity and quality score."""
    staged = st.stage_all(read_raw_tables(spark, source_dir), as_of)
    return rp.score_distribution(cl.cleanse_all(staged, as_of))


def duplicate_business_keys(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Business keys held by more than one staged row of an entity."""
    return rp.duplicate_business_keys(st.stage_all(read_raw_tables(spark, source_dir), as_of))


def quarantine_overwide_raw(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None, strict: bool = False
) -> DataFrame:
    """Raw values longer than their declared width, written to a quarantine table.

    The table keeps each value in full beside its place; the result lists the places.
    With ``strict`` the load fails when any value is too long.
    """
    raw = read_raw_tables(spark, source_dir)
    hits = rp.overwide_values(raw)
    if strict:
        first = hits.limit(1).collect()
        if first:
            r = first[0]
            raise ValueError(
                f"{r.table_name}.{r.column_name} of row {r.id} is {r.value_length} characters, "
                f"above {r.declared_width}"
            )
    wh = warehouse or Warehouse.in_shared_folder(spark)
    return wh.refresh(hits, "quarantine_raw_values").drop("value")


def profile_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, blank, padded and distinct values of every raw text column."""
    return profile.profile_columns(read_raw_tables(spark, source_dir))


def _arrived(spark, source_dir, entity, as_of):
    return cl.CLEANSERS[entity](versions.by_arrival(_staged(spark, source_dir, entity, as_of)), as_of)


def deduplicated_sales(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Finance: each transaction once, in its latest version."""
    return versions.deduplicated_sales(
        _arrived(spark, source_dir, "transactions", as_of),
        _ods(spark, source_dir, "customers", as_of),
        _ods(spark, source_dir, "products", as_of),
    )


def customer_history(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every version of each customer with the period it was valid."""
    return versions.customer_history(_arrived(spark, source_dir, "customers", as_of))


def point_in_time_sales(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each sale with its customer's attributes as they were on the sale date."""
    history = materialize(customer_history(spark, source_dir, as_of))
    return versions.point_in_time_sales(materialize(deduplicated_sales(spark, source_dir, as_of)), history)


def revenue_reconciliation(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Finance: revenue per month, split by how far it rests on repeats, caps and defaults."""
    return reconciliation.revenue_reconciliation(
        _staged(spark, source_dir, "transactions", as_of),
        _ods(spark, source_dir, "customers", as_of),
        _ods(spark, source_dir, "products", as_of),
        as_of,
    )
