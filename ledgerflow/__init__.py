"""ledgerflow: invoice processing and sales analytics on Spark DataFrames.

Sub-packages:
  sources    typed scans of the normalized tables and the document collections, sinks, views
  functions  column-level helpers: money rounding, collated text, row keys, ordered scans, ids
  operators  DataFrame-in / DataFrame-out operators: reports, billing, stock, quality, maintenance
  plans      jobs bound to a folder of tables: ``job(spark, root) -> DataFrame``
  streaming  Structured Streaming jobs for invoice requests and change feeds
"""

__version__ = "0.1.0"
