"""Reports over stored findings, summaries and layer tables.

``issues_by_type``, ``quality_trend`` and ``latest_summary`` are the three
standing views of the audit. The others follow quality over time, find the
most-flagged records, show how scores spread and expose duplicate keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.entities import ENTITIES
from stratum.functions import match_key
from stratum.functions.text import EMAIL
from stratum.plans.joins import MAX_BROADCAST_ROWS, bounded, materialize
from stratum.plans.ranking import max_before, number_rows, top_k

# Largest number of distinct table names whose latest timestamps are broadcast.
MAX_TABLE_NAMES = 100_000


def issues_by_type(findings: DataFrame) -> DataFrame:
    """Findings per run, entity, issue type and severity."""
    return findings.groupBy("audit_run_id", "table_name", "issue_type", "severity_level").agg(
        F.count(F.lit(1)).alias("issues")
    )


def quality_trend(findings: DataFrame) -> DataFrame:
    """Findings per run and entity, with the run's earliest finding time."""
    return findings.groupBy("audit_run_id", "table_name").agg(
        F.count(F.lit(1)).alias("issues_found"), F.min("audit_timestamp").alias("run_timestamp")
    )


def latest_summary(summary: DataFrame) -> DataFrame:
    """Per entity, every summary row carrying its latest audit timestamp (ties kept)."""
    valid = summary.where(F.col("table_name").isNotNull() & F.col("audit_timestamp").isNotNull())
    latest = valid.groupBy("table_name").agg(F.max("audit_timestamp").alias("audit_timestamp"))
    latest, fits = bounded(latest, MAX_TABLE_NAMES)
    return valid.join(
        F.broadcast(latest) if fits else latest, ["table_name", "audit_timestamp"], "left_semi"
    ).select(*summary.columns)


def quality_percentage_trend(summary: DataFrame) -> DataFrame:
    """Each entity's clean percentage per run and its change from the previous run.

    Runs are numbered per entity with the distributed numbering (ranges of
    the audit timestamp), and the previous run is found with an equi-join on
    (entity, run number - 1), so no entity's history is gathered in one task.
    """
    valid = summary.where(F.col("table_name").isNotNull() & F.col("audit_timestamp").isNotNull())
    numbered = number_rows(
        valid.select("table_name", "audit_run_id", "audit_timestamp", "id", "data_quality_percentage"),
        ["audit_timestamp", "audit_run_id", "id"],
        "run_number",
        partition_by=["table_name"],
    )
    previous = numbered.select(
        "table_name",
        (F.col("run_number") + 1).alias("run_number"),
        F.col("data_quality_percentage").alias("_previous"),
    )
    pct = F.col("data_quality_percentage")
    return numbered.join(previous, ["table_name", "run_number"], "left").select(
        "table_name",
        "audit_run_id",
        "audit_timestamp",
        F.col("run_number").cast("int").alias("run_number"),
        pct,
        (pct - F.col("_previous")).cast("decimal(6,2)").alias("change_from_previous"),
    )


def worst_records(findings: DataFrame, k: int = 10) -> DataFrame:
    """Per entity, the ``k`` record keys with the most findings (ties by key)."""
    counts = (
        findings.where(F.col("table_name").isNotNull() & F.col("record_id").isNotNull())
        .groupBy("table_name", match_key("record_id").alias("record_key"))
        .agg(F.count(F.lit(1)).alias("findings"))
    )
    ranked = top_k(
        counts,
        k,
        [F.col("findings").desc(), F.col("record_key").asc()],
        spread_by=F.col("record_key"),
        group_by=["table_name"],
    )
    return ranked.select("table_name", "rank", "record_key", "findings")


def score_distribution(ods: dict[str, DataFrame]) -> DataFrame:
    """Cleansed rows per entity and quality score, with the entity share."""
    parts = [
        df.groupBy(F.col("data_quality_score").cast("int").alias("score"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "score", "rows")
        for name, df in ods.items()
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    # One total per entity: a four-row side, broadcast.
    totals = counts.groupBy("table_name").agg(F.sum("rows").alias("_total"))
    return counts.join(F.broadcast(totals), "table_name").select(
        "table_name", "score", "rows", (F.col("rows") / F.col("_total")).cast("double").alias("share")
    )


def duplicate_business_keys(staged: dict[str, DataFrame]) -> DataFrame:
    """Business keys held by two or more staged rows, compared trimmed and without case.

    Keys are counted first; while the repeated ones are few enough to broadcast, only
    their rows are compared in full. Those are counted in two aggregations -- first
    per (key, business values), then per key -- so identical rows collapse map-side
    and NULLs count as values.
    """
    parts = []
    for name, df in staged.items():
        e = ENTITIES[name]
        cols = e.business_columns
        keyed = df.withColumn("record_key", match_key(e.key)).where(F.col("record_key") != "")
        repeated = keyed.groupBy("record_key").count().where("count >= 2").select("record_key")
        repeated, few = bounded(repeated, MAX_BROADCAST_ROWS)
        if few:
            keyed = keyed.join(F.broadcast(repeated), "record_key", "left_semi")
        per_value = keyed.groupBy("record_key", *cols).agg(F.count(F.lit(1)).alias("_n"))
        per_key = per_value.groupBy("record_key").agg(
            F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        parts.append(
            per_key.where(F.col("rows") >= 2).select(
                F.lit(name).alias("table_name"), "record_key", "rows", "distinct_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def overwide_values(raw: dict[str, DataFrame]) -> DataFrame:
    """One row per raw value longer than its declared width (NULL is never too long).

    Each raw table is scanned once; the per-column checks are unpivoted with a
    single ``inline`` of the offending columns.
    """
    parts = []
    for name, df in raw.items():
        e = ENTITIES[name]
        hits = F.filter(
            F.array(
                *[
                    F.when(
                        F.char_length(c) > w,
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.char_length(c).cast("int").alias("value_length"),
                            F.lit(w).cast("int").alias("declared_width"),
                            F.col(c).alias("value"),
                        ),
                    )
                    for c, w in e.columns
                ]
            ),
            lambda x: x.isNotNull(),
        )
        parts.append(
            df.select("id", F.explode(hits).alias("h")).select(
                F.lit(e.raw_table).alias("table_name"),
                "id",
                "h.column_name",
                "h.value_length",
                "h.declared_width",
                "h.value",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def issues_by_field(findings: DataFrame) -> DataFrame:
    """Per run, entity and field: findings and distinct records flagged.

    Two aggregations -- per (run, entity, field, record key), then per field --
    so the distinct count never gathers one field's records in one task.
    """
    per_record = findings.groupBy(
        "audit_run_id", "table_name", "field_name", match_key("record_id").alias("_rk")
    ).agg(F.count(F.lit(1)).alias("_n"))
    return per_record.groupBy("audit_run_id", "table_name", "field_name").agg(
        F.sum("_n").cast("bigint").alias("issues"),
        F.count("_rk").cast("bigint").alias("records_flagged"),
    )


def issue_churn(findings: DataFrame) -> DataFrame:
    """Per stored run and entity: findings new, persisting and resolved since the
    entity's previous run.

    A finding is identified by (record key, field, issue type), compared as
    distinct values. An entity's runs are ordered by their earliest finding
    time, then run id. ``resolved_issues`` counts findings of the previous run
    that this run no longer has; the first run of an entity has none.
    """
    valid = findings.where(F.col("table_name").isNotNull() & F.col("audit_run_id").isNotNull())
    identity = ["_rk", "field_name", "issue_type"]
    ids = valid.select(
        "audit_run_id", "table_name", match_key("record_id").alias("_rk"), "field_name", "issue_type"
    ).distinct()
    runs = valid.groupBy("audit_run_id", "table_name").agg(F.min("audit_timestamp").alias("_first"))
    runs = number_rows(runs, ["_first", "audit_run_id"], "run_number", partition_by=["table_name"])
    runs, fits = bounded(runs, MAX_TABLE_NAMES)
    runs_side = F.broadcast(runs) if fits else runs
    numbered = ids.join(runs_side.select("audit_run_id", "table_name", "run_number"), ["audit_run_id", "table_name"])
    keys = ["table_name", "run_number", *identity]
    current = numbered.select(*keys, F.lit(True).alias("_now"))
    previous = numbered.select(
        F.col("table_name").alias("p_table_name"),
        (F.col("run_number") + 1).alias("p_run_number"),
        *[F.col(k).alias(f"p_{k}") for k in identity],
        F.lit(True).alias("_before"),
    )
    # One full outer join classifies every identity: only now (new), both
    # (persisting) or only in the previous run (resolved).
    match = [F.col(k).eqNullSafe(F.col(f"p_{k}")) for k in keys]
    both = current.join(previous, match, "full_outer").select(
        F.coalesce("table_name", "p_table_name").alias("table_name"),
        F.coalesce("run_number", "p_run_number").alias("run_number"),
        "_now",
        "_before",
    )
    now, before = F.col("_now").isNotNull(), F.col("_before").isNotNull()
    per_run = both.groupBy("table_name", "run_number").agg(
        F.count_if(now).alias("findings"),
        F.count_if(now & ~before).alias("new_issues"),
        F.count_if(now & before).alias("persisting_issues"),
        F.count_if(~now & before).alias("resolved_issues"),
    )
    out = runs_side.select("audit_run_id", "table_name", "run_number").join(
        per_run, ["table_name", "run_number"], "left"
    )
    return out.select(
        "audit_run_id",
        "table_name",
        F.col("run_number").cast("int").alias("run_number"),
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("findings", "new_issues", "persisting_issues", "resolved_issues")
        ],
    )


def late_arrivals(raw_transactions: DataFrame) -> DataFrame:
    """Per arrival day (UTC): rows, rows that arrived late and the largest delay.

    A row is late when its ``created_timestamp`` is earlier than that of some
    row stored before it (a smaller id); the delay is the gap to the latest
    such time. This sizes how late a streaming load must accept rows.
    """
    prior = max_before(raw_transactions.select("id", "created_timestamp"), "id", "created_timestamp", "_prior")
    delay = F.unix_seconds("_prior") - F.unix_seconds("created_timestamp")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_timestamp") / 86400).cast("int"))
    return (
        prior.where(F.col("created_timestamp").isNotNull())
        .groupBy(day.alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(delay > 0).alias("late_rows"),
            F.max(F.when(delay > 0, delay)).cast("bigint").alias("max_delay_seconds"),
        )
    )


def summary_reconciliation(findings: DataFrame, summary: DataFrame) -> DataFrame:
    """Per stored run and entity: the summary's issue counts against the findings.

    Summary rows name entities ``staging_<entity>``, findings ``<entity>``.
    Both sides are aggregated to one row per (run, entity) before a full
    outer join, so a run present on one side only still shows. ``difference``
    is findings minus summary issues (NULL when either side is missing).
    """
    per_run = (
        findings.where(F.col("audit_run_id").isNotNull() & F.col("table_name").isNotNull())
        .groupBy("audit_run_id", F.col("table_name").alias("entity"))
        .agg(
            F.count(F.lit(1)).alias("finding_rows"),
            F.count_if(F.col("severity_level") == "CRITICAL").alias("finding_critical"),
        )
    )
    stated = (
        summary.where(F.col("audit_run_id").isNotNull() & F.col("table_name").isNotNull())
        .groupBy("audit_run_id", F.regexp_replace("table_name", "^staging_", "").alias("entity"))
        .agg(
            F.sum("issues_found").cast("bigint").alias("summary_issues"),
            F.sum("critical_issues").cast("bigint").alias("summary_critical"),
            F.count(F.lit(1)).alias("summary_rows"),
        )
    )
    joined = per_run.join(stated, ["audit_run_id", "entity"], "full_outer")
    return joined.select(
        "audit_run_id",
        F.col("entity").alias("table_name"),
        F.col("summary_rows").cast("bigint"),
        "summary_issues",
        F.col("finding_rows").cast("bigint"),
        (F.col("finding_rows") - F.col("summary_issues")).cast("bigint").alias("difference"),
        "summary_critical",
        F.col("finding_critical").cast("bigint"),
    )


def supplier_quality(suppliers: DataFrame) -> DataFrame:
    """Per city of the cleansed suppliers, how many have a doubtful e-mail or no name.

    Suppliers are counted once per city, by key without case, however often they were
    sent. A default that the raw row already held counts like one set by the cleansing.
    """
    key = F.lower("supplier_id")

    def count(condition: Column) -> Column:
        return F.count_distinct(F.when(condition, key))

    return suppliers.groupBy("city").agg(
        F.count_distinct(key).alias("suppliers"),
        count(~F.col("email").rlike(EMAIL)).alias("malformed_email"),
        count(F.col("email") == "unknown@company.com").alias("defaulted_email"),
        count(F.col("supplier_name") == "UNKNOWN").alias("blank_name"),
    )


def field_issue_rates(findings: DataFrame, summaries: DataFrame) -> DataFrame:
    """Share of staged rows that each field rule flagged, per stored run and entity.

    Every run of an entity lists all fields the entity ever had findings for, so a clean
    field shows as 0. Staged rows come from the run's summary (the newest if there are
    several); without one the share is NULL.
    """
    known = findings.where("audit_run_id is not null and table_name is not null and field_name is not null")
    flagged = known.groupBy("table_name", "audit_run_id", "field_name").agg(
        F.count_distinct(F.lower("record_id")).alias("flagged_records")
    )
    flagged = materialize(flagged)
    staged = summaries.where("audit_run_id is not null and startswith(table_name, 'staging_')")
    staged = staged.groupBy(F.expr("substring(table_name, 9)").alias("table_name"), "audit_run_id").agg(
        F.max(F.struct("id", "total_records"))["total_records"].alias("staged_rows")
    )
    runs = flagged.select("table_name", "audit_run_id").union(staged.select("table_name", "audit_run_id")).distinct()
    fields = flagged.select("table_name", "field_name").distinct()
    keys = ["table_name", "audit_run_id"]
    rates = runs.join(fields, "table_name").join(flagged, [*keys, "field_name"], "left").join(staged, keys, "left")
    n = F.coalesce("flagged_records", F.lit(0))
    return rates.select(
        "audit_run_id",
        "table_name",
        "field_name",
        n.alias("flagged_records"),
        "staged_rows",
        F.when(F.col("staged_rows") != 0, n / F.col("staged_rows")).alias("flagged_share"),
    )


def run_report(findings: DataFrame, summary: DataFrame) -> DataFrame:
    """One run's issues by type and severity beside each entity's size and quality.

    An entity without findings has one row with 0 issues and no type.
    """
    entities = summary.select(
        "audit_run_id",
        F.regexp_replace("table_name", "^staging_", "").alias("table_name"),
        "total_records",
        "data_quality_percentage",
    )
    issues = issues_by_type(findings)
    return entities.join(issues, ["audit_run_id", "table_name"], "left").select(
        "audit_run_id",
        "table_name",
        "issue_type",
        "severity_level",
        F.coalesce("issues", F.lit(0)).alias("issues"),
        "total_records",
        "data_quality_percentage",
    )


# Precision of the stored sketches: 0.8 % standard error, 16 KB each at most.
RUN_SKETCH_LG_K = 14


def flagged_by_run(findings: DataFrame) -> DataFrame:
    """Per run and entity: findings, and a sketch of the records they name, ignoring case.

    The sketches can be united, so this small table answers for any set of runs.
    """
    named = findings.where("audit_run_id is not null and table_name is not null and record_id is not null")
    return named.groupBy("table_name", "audit_run_id").agg(
        F.count(F.lit(1)).alias("findings"), F.hll_sketch_agg(F.lower("record_id"), RUN_SKETCH_LG_K).alias("records")
    )


def flagged_over_runs(by_run: DataFrame, runs: int = 30) -> DataFrame:
    """For each run and entity, findings and distinct flagged records of its last ``runs`` runs.

    ``by_run`` comes from :func:`flagged_by_run`. Spans of sketches double in length until
    two of them, which may overlap, cover the range.
    """
    in_order = Window.partitionBy("table_name").orderBy("audit_run_id")

    def united(rows: DataFrame, back: int) -> DataFrame:
        earlier = F.coalesce(F.lag("records", back).over(in_order), F.col("records"))
        return rows.withColumn("_earlier", earlier).withColumn("records", F.hll_union("records", "_earlier")).drop("_earlier")

    covered = in_order.rowsBetween(1 - runs, Window.currentRow)
    rows = by_run.select(
        "*", F.count(F.lit(1)).over(covered).alias("runs"), F.sum("findings").over(covered).alias("total")
    )
    span = 1
    while span < runs:
        step = min(span, runs - span)
        rows, span = united(rows, step), span + step
    estimate = F.hll_sketch_estimate("records").alias("flagged_records")
    return rows.select("table_name", "audit_run_id", "runs", F.col("total").alias("findings"), estimate)
