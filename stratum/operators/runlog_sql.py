"""Reference SQL (DuckDB dialect) for the stage-log fold and its reports."""

RUN_LOG_SQL = """
SELECT process_name, start_time,
       CASE WHEN count(*) FILTER (WHERE status = 'FAILED') > 0 THEN 'FAILED'
            WHEN count(*) FILTER (WHERE status = 'COMPLETED') > 0 THEN 'COMPLETED' ELSE 'RUNNING' END AS status,
       max(end_time) FILTER (WHERE status IN ('COMPLETED', 'FAILED')) AS end_time,
       max(records_processed)::BIGINT AS records_processed,
       arg_min(error_message, (-length(error_message), error_message)) FILTER (WHERE error_message IS NOT NULL)
         AS error_message,
       count(*)::BIGINT AS events
FROM etl_control_log
WHERE process_name IS NOT NULL AND start_time IS NOT NULL
GROUP BY process_name, start_time
"""

STALLED_EXECUTIONS_SQL = f"""
SELECT process_name, start_time,
       CAST(floor((epoch(TIMESTAMPTZ '2024-07-01 00:00:00+00') - epoch(start_time)) / 3600) AS BIGINT) AS hours_open
FROM ({RUN_LOG_SQL}) WHERE status = 'RUNNING'
"""

STAGE_DURATIONS_SQL = f"""
SELECT process_name, count(*)::BIGINT AS executions,
       count(*) FILTER (WHERE status = 'COMPLETED')::BIGINT AS completed,
       count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed,
       count(*) FILTER (WHERE status = 'RUNNING')::BIGINT AS running,
       min(epoch(end_time) - epoch(start_time)) FILTER (WHERE status = 'COMPLETED' AND end_time IS NOT NULL)::BIGINT
         AS min_seconds,
       max(epoch(end_time) - epoch(start_time)) FILTER (WHERE status = 'COMPLETED' AND end_time IS NOT NULL)::BIGINT
         AS max_seconds,
       avg(epoch(end_time) - epoch(start_time)) FILTER (WHERE status = 'COMPLETED' AND end_time IS NOT NULL)::DOUBLE
         AS avg_seconds
FROM ({RUN_LOG_SQL}) GROUP BY process_name
"""

STAGE_THROUGHPUT_SQL = f"""
SELECT process_name, count(*)::BIGINT AS executions, sum(records_processed)::BIGINT AS records,
       sum(epoch(end_time) - epoch(start_time))::BIGINT AS seconds,
       (sum(records_processed) / sum(epoch(end_time) - epoch(start_time)))::DOUBLE AS rows_per_second
FROM ({RUN_LOG_SQL})
WHERE status = 'COMPLETED' AND records_processed IS NOT NULL AND end_time IS NOT NULL
  AND epoch(end_time) - epoch(start_time) > 0
GROUP BY process_name
"""
