"""Incremental loads with Structured Streaming.

Raw files are read as they land. Row-wise stages (staging, cleansing, the
referential audit against a fixed store) append to Parquet through Spark's
file sink, whose commit log makes every micro-batch land exactly once, across
stops and restarts. Stateful results (the stage-execution fold, revenue per
sale date) keep their state in the checkpointed state store; each micro-batch's
changed rows are written under the batch id, so a replayed batch overwrites
its own output, and the current result is the latest change of every key.
"""
