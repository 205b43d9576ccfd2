"""Entry points that run each job and report against a folder of Parquet tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Those that write output also
take ``out_dir``, which defaults to a scratch folder kept for the lifetime of the application.
The ``*_sql`` modules define equivalent DuckDB SQL queries, and the tests compare the results.
"""
