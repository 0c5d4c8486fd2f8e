"""Cartwheel: marketplace analytics on Apache Spark.

Transforms raw marketplace extracts into cleaned tables, summaries, quality reports, forecasts and
exports. Each subpackage provides DataFrame transformations and a ``queries`` module that runs them
on a directory of Parquet extracts.
"""

__version__ = "0.1.0"
