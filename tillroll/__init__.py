"""Retail receipt analytics on Spark.

The package turns raw receipt headers, receipt lines, stores and products into
business marts, customer profiles, store panels and A/A experiment designs.
Every building block is a ``DataFrame -> DataFrame`` function, so blocks compose
with ``DataFrame.transform`` and Catalyst sees one logical plan per job.

Layout:

- ``sources``: reading the four warehouse tables with their declared types, and
  the Parquet/JSON sinks.
- ``functions``: column expressions (channel codes, ISO week, weekday, margin).
- ``operators``: filters, joins, aggregations, windows, data-quality checks,
  repeatable sampling, store matching and experiment statistics.
- ``plans``: the end-to-end jobs built from the operators, plus the incremental
  (cutoff-driven) versions of the marts.
- ``streaming``: the same marts maintained by Structured Streaming queries.
"""

__version__ = "0.1.0"
