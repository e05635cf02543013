"""The jobs: feature tables, model training, ranking and reports.

Builders take and return DataFrames.  Functions named ``run_*`` take a
``SparkSession`` and a folder of raw Parquet tables and return the result
DataFrame of one job.
"""
