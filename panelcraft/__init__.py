"""Survey microdata and panel analytics on Spark.

The package turns person-level survey records into group counts, conditional
shares, period-over-period changes and unit-by-period feature panels, and fits
linear trends and two-way fixed-effects regressions on them.  Every pass over
the records runs on Spark; only fixed-size summaries (a cross-product matrix, a
handful of regression statistics) reach the driver.

Layout:

``sources``    reading and validating delivered extracts and lookup tables
``functions``  column expressions: three-valued flags, recodes, shares, means
``operators``  general DataFrame operators: series changes, joins, record
               versions, panel checks, regressions
``plans``      the health-insurance coverage analyses built from them
``streaming``  Structured Streaming ingest and running counts
``runs``       one function per named analysis, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
