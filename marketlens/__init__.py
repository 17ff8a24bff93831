"""marketlens: job-marketplace reports, shop marts and keyword-rule jobs on Spark.

Every job is a DataFrame plan. Pure transformations take and return DataFrames;
thin runner functions named after each report take ``(spark, source)`` where
``source`` is a folder holding one Parquet file per input table.
"""

__version__ = "0.1.0"
