"""The stage log: append-only events folded into one row per execution.

Each stage logs a RUNNING event when it starts and a COMPLETED or FAILED event
with the same process name and start time when it ends. An execution is a
distinct (process_name, start_time); events with the same pair are one
execution. Its final status is FAILED if any event failed, else COMPLETED if
any completed, else RUNNING (started and never finished).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.operators.staging import as_utc

STAGES = ("SOURCE_TO_STAGING", "STAGING_TO_ODS", "POPULATE_DQ_AUDIT", "ODS_TO_DWH", "DWH_TO_DM")


def run_log(events: DataFrame) -> DataFrame:
    status = F.col("status")
    ended = status.isin("COMPLETED", "FAILED")
    msg = F.col("error_message")
    return (
        events.where(F.col("process_name").isNotNull() & F.col("start_time").isNotNull())
        .groupBy("process_name", "start_time")
        .agg(
            F.count_if(status == "FAILED").alias("_failed"),
            F.count_if(status == "COMPLETED").alias("_completed"),
            F.max(F.when(ended, F.col("end_time"))).alias("end_time"),
            F.max("records_processed").alias("records_processed"),
            # Longest message first, then the smaller text.
            F.min(F.when(msg.isNotNull(), F.struct((-F.char_length(msg)).alias("l"), msg.alias("m")))).alias(
                "_msg"
            ),
            F.count(F.lit(1)).alias("events"),
        )
        .select(
            "process_name",
            "start_time",
            F.when(F.col("_failed") > 0, F.lit("FAILED"))
            .when(F.col("_completed") > 0, F.lit("COMPLETED"))
            .otherwise(F.lit("RUNNING"))
            .alias("status"),
            "end_time",
            F.col("records_processed").cast("bigint"),
            F.col("_msg.m").alias("error_message"),
            F.col("events").cast("bigint"),
        )
    )


def stalled_executions(events: DataFrame, as_of: datetime) -> DataFrame:
    """Executions still RUNNING, with whole hours open up to ``as_of``."""
    now = int(as_utc(as_of).timestamp())
    return (
        run_log(events)
        .where(F.col("status") == "RUNNING")
        .select(
            "process_name",
            "start_time",
            F.floor((F.lit(now) - F.unix_seconds("start_time")) / 3600).cast("bigint").alias("hours_open"),
        )
    )


def stage_durations(events: DataFrame) -> DataFrame:
    """Per stage: executions by final status and durations of completed ones."""
    done = (F.col("status") == "COMPLETED") & F.col("end_time").isNotNull()
    secs = F.when(done, F.unix_seconds("end_time") - F.unix_seconds("start_time"))
    return (
        run_log(events)
        .groupBy("process_name")
        .agg(
            F.count(F.lit(1)).alias("executions"),
            F.count_if(F.col("status") == "COMPLETED").alias("completed"),
            F.count_if(F.col("status") == "FAILED").alias("failed"),
            F.count_if(F.col("status") == "RUNNING").alias("running"),
            F.min(secs).cast("bigint").alias("min_seconds"),
            F.max(secs).cast("bigint").alias("max_seconds"),
            F.avg(secs).cast("double").alias("avg_seconds"),
        )
    )


def stage_throughput(events: DataFrame) -> DataFrame:
    """Per stage, rows processed per second over completed executions.

    Only executions that completed with a row count and an end time after
    their start count; ``rows_per_second`` is total rows over total seconds.
    """
    secs = F.unix_seconds("end_time") - F.unix_seconds("start_time")
    done = run_log(events).where(
        (F.col("status") == "COMPLETED")
        & F.col("records_processed").isNotNull()
        & F.col("end_time").isNotNull()
        & (secs > 0)
    )
    return done.groupBy("process_name").agg(
        F.count(F.lit(1)).alias("executions"),
        F.sum("records_processed").cast("bigint").alias("records"),
        F.sum(secs).cast("bigint").alias("seconds"),
        (F.sum("records_processed") / F.sum(secs)).cast("double").alias("rows_per_second"),
    )
