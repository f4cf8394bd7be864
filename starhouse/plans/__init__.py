"""Warehouse jobs and analytic queries.

Each question has a DataFrame-level function (tables in, result out) and a ``run_*`` function
taking ``(spark, data_dir)`` that reads the raw tables from ``data_dir`` and runs it.
"""
