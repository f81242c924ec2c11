"""The warehouse load from raw tables to marts, with the audit and the stage log.

Stages, in the default order::

    SOURCE_TO_STAGING   raw -> staging_<entity>            (full refresh)
    STAGING_TO_ODS      staging -> ods_<entity>            (full refresh)
    POPULATE_DQ_AUDIT   staging vs ODS -> findings         (this run's partition)
    (summary)           findings -> data_quality_summary   (this run's partition, not logged)
    ODS_TO_DWH          ODS -> dim_customer, dim_product, fact_sales
    DWH_TO_DM           fact, dimension, ODS suppliers -> three marts

Each logged stage appends a RUNNING event, then COMPLETED with its end time and
rows written, or FAILED with the error message (and the error is re-raised).
Every stage reads its inputs back from the stored layer below it, so each
stage's lineage starts at stored files and a lost executor never recomputes
earlier stages. All writes replace whole tables or exactly one run's
partition, so rerunning with the same run id -- after a stop at any stage --
leaves the same tables as one uninterrupted run. There is no cross-table
transaction: a stop between stages leaves the earlier stages' tables written.

``audit_first=True`` runs the audit before cleansing, against the operational
store as it stood before this run (empty on a first run).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.entities import ENTITIES
from stratum.operators import audit as au
from stratum.operators import cleanse as cl
from stratum.operators import staging as st
from stratum.operators import star
from stratum.operators import summary as sm
from stratum.operators.runlog import run_log
from stratum.sources.schemas import FINDING_COLUMNS, SUMMARY_COLUMNS
from stratum.sources.warehouse import Warehouse

STAGE_ORDER = (
    "SOURCE_TO_STAGING",
    "STAGING_TO_ODS",
    "POPULATE_DQ_AUDIT",
    "BUILD_AUDIT_SUMMARY",
    "ODS_TO_DWH",
    "DWH_TO_DM",
)
AUDIT_FIRST_ORDER = (
    "SOURCE_TO_STAGING",
    "POPULATE_DQ_AUDIT",
    "STAGING_TO_ODS",
    "BUILD_AUDIT_SUMMARY",
    "ODS_TO_DWH",
    "DWH_TO_DM",
)


def run_id_for(as_of: datetime) -> str:
    """Audit run id of a run time: ``yyyyMMddHHmmss`` in UTC."""
    return st.as_utc(as_of).strftime("%Y%m%d%H%M%S")


class Pipeline:
    """One load run into a :class:`Warehouse` as of a given instant."""

    def __init__(
        self,
        warehouse: Warehouse,
        as_of: datetime,
        run_id: str | None = None,
        strict: bool = False,
    ):
        self.wh = warehouse
        self.spark: SparkSession = warehouse.spark
        self.as_of = st.as_utc(as_of)
        self.run_id = run_id or run_id_for(self.as_of)
        self.strict = strict

    # -- logging ---------------------------------------------------------------
    def _logged(self, process_name: str, work) -> int:
        start = datetime.now(timezone.utc)
        self.wh.log_event(process_name, "RUNNING", start)
        try:
            rows = work()
        except Exception as exc:
            self.wh.log_event(
                process_name,
                "FAILED",
                start,
                end_time=datetime.now(timezone.utc),
                error_message=f"{type(exc).__name__}: {exc}",
            )
            raise
        self.wh.log_event(
            process_name, "COMPLETED", start, end_time=datetime.now(timezone.utc), records_processed=rows
        )
        return rows

    def _layer(self, prefix: str) -> dict[str, DataFrame]:
        return {name: self.wh.read(f"{prefix}_{name}") for name in ENTITIES}

    def _cleanse(self, name: str, staged: DataFrame) -> DataFrame:
        if name in ("products", "transactions"):
            return cl.CLEANSERS[name](staged, self.as_of, self.strict)
        return cl.CLEANSERS[name](staged, self.as_of)

    # -- stages -------------------------------------------------------------------
    def source_to_staging(self, raw: dict[str, DataFrame]) -> int:
        def work():
            total = 0
            for name, e in ENTITIES.items():
                total += self.wh.refresh_counted(st.stage(raw[name], e, self.as_of), e.staging_table)[1]
            return total

        return self._logged("SOURCE_TO_STAGING", work)

    def staging_to_ods(self) -> int:
        def work():
            staged = self._layer("staging")
            total = 0
            for name, e in ENTITIES.items():
                total += self.wh.refresh_counted(self._cleanse(name, staged[name]), e.ods_table)[1]
            return total

        return self._logged("STAGING_TO_ODS", work)

    def populate_dq_audit(self) -> int:
        def work():
            findings = au.audit_all(self._layer("staging"), self._layer("ods"), self.run_id, self.as_of)
            return self.wh.replace_run(findings, "data_quality_audit", self.run_id)

        return self._logged("POPULATE_DQ_AUDIT", work)

    def build_audit_summary(self) -> DataFrame:
        findings = self.wh.read_runs("data_quality_audit", self.run_id)
        summary = sm.quality_summary(self._layer("staging"), findings, self.run_id, self.as_of)
        self.wh.replace_run(summary, "data_quality_summary", self.run_id)
        return self.summary()

    def load_ods_to_dwh(self) -> int:
        def work():
            ods = self._layer("ods")
            dc, n_dc = self.wh.refresh_counted(star.dim_customer(ods["customers"]), "dim_customer")
            dp, n_dp = self.wh.refresh_counted(star.dim_product(ods["products"]), "dim_product")
            fact = star.fact_files(star.fact_blocks(ods["transactions"], dc, dp, self.strict))
            _, n_fact = self.wh.refresh_from_files(fact, "fact_sales")
            return n_dc + n_dp + n_fact

        return self._logged("ODS_TO_DWH", work)

    def load_dwh_to_dm(self) -> int:
        def work():
            marts = (
                (star.mart_marketing_customers(self.wh.read("dim_customer")), "dm_marketing_customers"),
                (star.mart_hr_suppliers(self.wh.read("ods_suppliers")), "dm_hr_suppliers"),
            )
            _, n_finance = star.mart_finance_sales(self.wh)
            return n_finance + sum(self.wh.refresh_counted(df, table)[1] for df, table in marts)

        return self._logged("DWH_TO_DM", work)

    # -- results ------------------------------------------------------------------
    def summary(self) -> DataFrame:
        return self.wh.read_runs("data_quality_summary", self.run_id).select(*SUMMARY_COLUMNS)

    def findings(self) -> DataFrame:
        return self.wh.read_runs("data_quality_audit", self.run_id).select(
            *FINDING_COLUMNS[:-1], "audit_timestamp", "process_name"
        )

    def run(
        self,
        raw: dict[str, DataFrame],
        audit_first: bool = False,
        stop_after: str | None = None,
    ) -> DataFrame:
        """Run the stages in order (optionally stopping after one); return the summary."""
        order = AUDIT_FIRST_ORDER if audit_first else STAGE_ORDER
        if stop_after is not None and stop_after not in order:
            raise ValueError(f"unknown stage {stop_after}")
        steps = {
            "SOURCE_TO_STAGING": lambda: self.source_to_staging(raw),
            "STAGING_TO_ODS": self.staging_to_ods,
            "POPULATE_DQ_AUDIT": self.populate_dq_audit,
            "BUILD_AUDIT_SUMMARY": self.build_audit_summary,
            "ODS_TO_DWH": self.load_ods_to_dwh,
            "DWH_TO_DM": self.load_dwh_to_dm,
        }
        for stage in order:
            steps[stage]()
            if stage == stop_after:
                break
        return self.summary()

    def not_yet_staged(self, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Raw rows that no other load has staged; rows without a key come back, to be dropped again."""
        return {n: df.join(self.wh.staged_before(ENTITIES[n].staging_table, self.run_id), "id", "left_anti") for n, df in raw.items()}

    def covering_run(self) -> str | None:
        """An earlier run whose findings cover all rows in the store, if there surely is one.

        That is the last audited run, unless rows were staged or cleansed after its audit,
        by a load or a stream, or it is this run itself.
        """
        run_id = self.wh.last_run("data_quality_audit")
        log = run_log(self.wh.read("etl_control_log"))
        finished = (F.col("status") == "COMPLETED") | (F.col("process_name") != "POPULATE_DQ_AUDIT")
        latest = {r.process_name: r.at for r in log.where(finished).groupBy("process_name").agg(F.max("start_time").alias("at")).collect()}
        audited = latest.get("POPULATE_DQ_AUDIT")
        loads = [latest[stage] for stage in ("SOURCE_TO_STAGING", "STAGING_TO_ODS") if stage in latest]
        streamed = [b for e in ENTITIES.values() for t in (e.staging_table, e.ods_table) for b in self.wh.batches(t) if not b.startswith("run-")]
        if run_id == self.run_id or audited is None or streamed or any(at > audited for at in loads):
            return None
        return run_id

    def audit_new_rows(self, since_run: str) -> int:
        """Audit after rows were added to a store that ``since_run`` had audited.

        Only keys that the new rows touch are compared again; see :func:`audit_changes`.
        """

        def work():
            new = [
                {n: self.wh.read_batch(f"{layer}_{n}", "run", self.run_id) for n in ENTITIES} for layer in ("staging", "ods")
            ]
            earlier = self.wh.read_runs("data_quality_audit", since_run)
            findings = au.audit_changes(self._layer("staging"), self._layer("ods"), *new, earlier, self.run_id, self.as_of)
            return self.wh.replace_run(findings, "data_quality_audit", self.run_id)

        return self._logged("POPULATE_DQ_AUDIT", work)

    def extend(self, new_raw: dict[str, DataFrame]) -> DataFrame:
        """Add raw rows that no earlier load covered; return the run's summary.

        Only the new rows are staged and cleansed, and only the keys they touch are audited
        again where an earlier run covers the rest. Dimensions, fact and marts follow from
        the whole operational store, since new customers and products also complete
        earlier sales. Repeating a run replaces the rows it added.
        """
        since_run = self.covering_run()

        def added(df: DataFrame, table: str) -> int:
            self.wh.append_batch(df, table, "run", self.run_id)
            return self.wh.read_batch(table, "run", self.run_id).count()

        self._logged(
            "SOURCE_TO_STAGING",
            lambda: sum(added(st.stage(new_raw[n], e, self.as_of), e.staging_table) for n, e in ENTITIES.items()),
        )
        self._logged(
            "STAGING_TO_ODS",
            lambda: sum(
                added(self._cleanse(n, self.wh.read_batch(e.staging_table, "run", self.run_id)), e.ods_table)
                for n, e in ENTITIES.items()
            ),
        )
        if since_run is None:
            self.populate_dq_audit()
        else:
            self.audit_new_rows(since_run)
        self.build_audit_summary()
        self.load_ods_to_dwh()
        self.load_dwh_to_dm()
        return self.summary()


def layer_sizes(wh: Warehouse, run_id: str) -> DataFrame:
    """Rows of every layer table and of one run's findings, and sales without a match."""
    layers = [t for e in ENTITIES.values() for t in (e.staging_table, e.ods_table)]
    layers += ["dim_customer", "dim_product", "dm_marketing_customers", "dm_hr_suppliers"]
    none = F.lit(0).cast("bigint").alias("unmatched_rows")
    sizes = table_counts(wh, layers).select("*", none)
    for table in ("fact_sales", "dm_finance_sales"):
        unmatched = F.count_if(F.col("customer_key").isNull() | F.col("product_key").isNull())
        sales = wh.read(table).agg(F.count(F.lit(1)).alias("row_count"), unmatched.alias("unmatched_rows"))
        sizes = sizes.unionByName(sales.withColumn("table_name", F.lit(table)))
    findings = wh.read_runs("data_quality_audit", run_id).agg(F.count(F.lit(1)).alias("row_count"))
    return sizes.unionByName(findings.select(F.lit("data_quality_audit").alias("table_name"), "row_count", none))


def table_counts(wh: Warehouse, tables: list[str]) -> DataFrame:
    """Row count of each stored table."""
    parts = [
        wh.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_pipeline(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    warehouse_root: str,
    as_of: datetime,
    run_id: str | None = None,
    audit_first: bool = False,
) -> DataFrame:
    """Run the whole load from ``raw`` into the warehouse at ``warehouse_root``."""
    return Pipeline(Warehouse(spark, warehouse_root), as_of, run_id).run(raw, audit_first=audit_first)


# Standing views of the audit: name -> report over the stored findings or summary.
AUDIT_VIEWS = {
    "vw_dq_issues_by_type": ("data_quality_audit", "issues_by_type"),
    "vw_dq_trend": ("data_quality_audit", "quality_trend"),
    "vw_dq_latest_summary": ("data_quality_summary", "latest_summary"),
}


def register_views(warehouse: Warehouse) -> list[str]:
    """Register the standing audit reports as temporary views of the session."""
    from stratum.operators import reports

    for view, (table, report) in AUDIT_VIEWS.items():
        getattr(reports, report)(warehouse.read_runs(table)).createOrReplaceTempView(view)
    return list(AUDIT_VIEWS)
