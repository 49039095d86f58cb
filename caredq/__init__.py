"""caredq: data-quality checks and claims analytics for hospital tables, on Spark.

Every operator is a plain function over DataFrames built from Spark's own column
functions, so the same code runs on a laptop session or a large cluster.

Subpackages:

* ``functions`` - column expressions: date parsing, rounding, text clean-up.
* ``sources``   - reading, ingesting and writing tables, logs and exports.
* ``operators`` - profiling, quality checks, scores, claims analytics,
  relationship joins, run-log analytics and SQL audits.
* ``plans``     - ready-made jobs that read a warehouse folder and return a result.
* ``streaming`` - incremental versions of jobs that watch a folder of new files.
"""

__version__ = "0.1.0"
