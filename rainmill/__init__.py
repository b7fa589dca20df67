"""rainmill: irrigation telemetry analytics on Spark.

Soil sensors report to zone topics, each zone has one sprinkler, a controller
scores zones from soil readings and the weather and switches sprinklers, and
every message and state change lands in append-only logs.  This package turns
those logs into typed tables, control decisions, command audits, fleet
bookkeeping and water-usage reports, as DataFrame plans that run the same way
on a laptop and on a large cluster.

Layout:
  sources/    table readers with declared schemas, last-write-wins storage
  functions/  column expressions (JSON payload fields, device ids, times)
  operators/  DataFrame -> DataFrame building blocks
  plans/      whole jobs: (spark, base_dir, ...) -> DataFrame
  streaming/  the continuous versions of the ingest, control and audit jobs
"""

__version__ = "0.1.0"
