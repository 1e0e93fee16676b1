"""PySpark analytics for an online-course platform.

Every job is a function ``job(spark, source, **options) -> DataFrame``. ``source`` is a folder of Parquet exports, a
warehouse folder written by a load job, or a mapping from table name to DataFrame.
"""
