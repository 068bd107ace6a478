"""bizlens: business analytics on Spark DataFrames.

Shop sales metrics, help-desk export cleaning and service-level reporting,
review text classification and its evaluation, credit default scoring,
A/B-test statistics and risk slices over scored applications.

Layout:

* ``sources``    reading and writing tables (Parquet, CSV) under declared schemas
* ``functions``  Column-level building blocks (exact rounding, text, dates, statistics)
* ``operators``  DataFrame -> DataFrame operators, one module per domain
* ``plans``      end-to-end jobs over a folder of tables, ``job(spark, root)``
* ``streaming``  Structured Streaming versions of the incremental reports
"""

__version__ = "0.1.0"
