"""scorewell: tabular salary prediction and prediction scoring on Spark.

The library enriches salary rows from cost-of-living and country tables,
fits leakage-safe feature transforms, trains linear, tree, neural,
distilled and stacked regressors, checks captured exercise answers, and
turns many entrants' prediction uploads into error metrics, leaderboards,
grades and pass rates. Every job is a Spark DataFrame plan; fitted state
that reaches the driver is always a small, bounded summary (a few medians,
a Gram matrix, network weights), never data rows.

Layout:

* ``sources``   - declared-schema readers and CSV / Parquet sinks
* ``functions`` - Column -> Column building blocks (metrics, vectors, grades)
* ``operators`` - DataFrame -> DataFrame operators and fitted transforms
* ``plans``     - end-to-end jobs taking ``(spark, data_dir)``
* ``streaming`` - Structured Streaming jobs over prediction uploads
"""

__version__ = "0.1.0"
