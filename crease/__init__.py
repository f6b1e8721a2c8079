"""Ball-by-ball Twenty20 cricket analytics on Apache Spark.

The package turns two raw tables (matches and deliveries) into cleaned
staging tables, a per-delivery game-state table and a set of leaderboards,
checks and live-feed jobs.  Every transformation is a DataFrame function
built from Spark's own operators, so the same code runs on a laptop and on
a cluster.

Layout:

* ``crease.sources``   – declared schemas, raw readers, CSV ingest, table store
* ``crease.functions`` – column helpers (exact rounding, ranking, cricket rules)
* ``crease.plans``     – the model graph: staging, context, the five marts, build job
* ``crease.operators`` – scorecards, season tables, checks, sketches, graph, models
* ``crease.streaming`` – Structured Streaming jobs over the live ball feed
* ``crease.jobs``      – one ``(spark, data_dir) -> DataFrame`` entry per query
"""

__all__ = ["jobs"]
