"""Tillhouse: a retail sales warehouse on PySpark.

Most modules have two layers. Transformations take and return DataFrames. Jobs take
``(spark, data_dir)``, read the Parquet tables in that directory and return the result.
"""

__version__ = "0.1.0"
