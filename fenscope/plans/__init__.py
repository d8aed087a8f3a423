"""Runnable jobs that read sources, apply operators and return a result.

Every job takes a SparkSession and a data directory and returns a DataFrame. Jobs that also write
take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The files in
``sql/`` are DuckDB reference queries defining the expected output of the job of the same name.
"""
