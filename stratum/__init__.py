"""stratum: a layered retail warehouse load with a data-quality audit, on Spark.

Raw, all-text customer, product, transaction and supplier records move through
staging, cleansing and scoring into a star schema and three departmental marts.
Each run records field-level and referential findings, a per-entity quality
summary and a stage log. Every step is a DataFrame transformation built from
Spark's own expressions, so Catalyst plans it and the same code runs on a laptop
or a cluster.

Sub-packages:

* ``functions`` -- column expressions: trimming, blank tests, repairs, scores.
* ``sources``   -- fixed schemas, raw readers and the warehouse storage layout.
* ``operators`` -- staging, cleansing, audit rules, summaries, star schema, marts,
  reports and the stage-log fold.
* ``plans``     -- join and ranking strategies that stay safe under skew, the
  pipeline runner and the packaged jobs.
* ``streaming`` -- the incremental (Structured Streaming) variants of the loads.
"""

__version__ = "0.1.0"
