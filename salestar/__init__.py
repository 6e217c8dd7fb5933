"""salestar: a Spark-native retail sales warehouse.

The package cleans raw order-line feeds, models them as a star schema,
validates and loads warehouse tables, computes sales reports and dashboard
measures, backtests daily sales forecasts, and runs the store chain's
profit model -- all as Spark DataFrame / SQL / MLlib / Structured Streaming
jobs.

Layout:

* ``sources``   -- declared schemas, readers and writers (Parquet, CSV drops, JDBC)
* ``functions`` -- column expressions (text cleaning, date and number parsing, calendar)
* ``operators`` -- DataFrame-in, DataFrame-out building blocks (cleaning, keys,
  dimensions, quality checks, reports, measures, forecasting, store model)
* ``plans``     -- end-to-end jobs over a folder of input tables
* ``streaming`` -- Structured Streaming jobs over arriving drop files
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
