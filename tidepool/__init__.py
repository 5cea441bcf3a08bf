"""tidepool: Spark-native data jobs for tables and text.

Operators take and return DataFrames and are built from Spark SQL
expressions, joins, windows and MLlib, so that the same code runs on a
laptop session and on a cluster.  Sub-packages:

* ``sources``   - schema-checked table readers, HTML extraction, stores
* ``functions`` - reusable Column expressions (strip, entities, hashing)
* ``operators`` - DataFrame -> DataFrame operators, one module per domain
* ``plans``     - whole jobs of ``(spark, tables_dir)`` that read tables,
                  compose operators and write results
* ``streaming`` - incremental versions of jobs on Structured Streaming
"""

__version__ = "0.1.0"
