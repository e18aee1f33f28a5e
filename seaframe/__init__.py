"""seaframe: ocean profiling-float analytics as Spark DataFrame and Structured Streaming jobs.

The package is organised by what the code does:

* ``sources``   - reading and writing the stored tables, upload parsing, exports.
* ``functions`` - column expressions (region rules, geodesy, lenient parsing, rounding).
* ``operators`` - DataFrame-to-DataFrame operators (filters, joins, aggregates, forecasts...).
* ``plans``     - whole jobs over a folder of tables, each taking ``(spark, root)``.
* ``streaming`` - incremental jobs built on Structured Streaming.
"""

__version__ = "0.1.0"
