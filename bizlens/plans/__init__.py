"""End-to-end jobs over a folder of tables.

Each job has the signature ``job(spark, root, **params) -> DataFrame``: it reads the
tables it needs from ``root`` (one ``<table>.parquet`` dataset per table), runs the
operators, and returns the result lazily. Jobs that publish tables or models write
below the shared folder of ``spark.checkpoint.dir``.
"""
