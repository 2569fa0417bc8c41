"""Entry points for all jobs and reports, each taking a SparkSession and a data directory.

The data directory contains one ``<table>.parquet`` per table and is never modified. Jobs that
write output accept ``warehouse_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Default timestamps and keys match the sample data.
"""
