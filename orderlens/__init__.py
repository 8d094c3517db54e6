"""orderlens: marketplace order analytics on Apache Spark.

The library turns the raw tables of an online marketplace (orders, customers,
zip-code geography, order items, payments, reviews, products, sellers and
category names) into a one-row-per-order master table, and computes data
quality reports, delivery and revenue KPIs, exploratory summaries and
statistical tests from it.  Every step is a lazy Spark DataFrame plan, so the
same code runs on a laptop and on a cluster.

Layout:

- ``orderlens.sources``: declared raw schemas, readers, the load rule, sinks.
- ``orderlens.functions``: column-level helpers (text, timestamps, rounding,
  probability distributions).
- ``orderlens.operators``: generic DataFrame operators (exact quantiles,
  histograms, rollups, profiles, correlations, ranks, regression).
- ``orderlens.plans``: the marketplace jobs built from those operators.
- ``orderlens.streaming``: the incremental monthly KPI job.
- ``orderlens.queries``: one ``(spark, input_dir) -> DataFrame`` function per
  named query.
"""

__version__ = "0.1.0"
