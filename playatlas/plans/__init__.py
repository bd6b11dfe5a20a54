"""Batch jobs.

A job is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. Jobs that write output also
take ``out_dir``, which defaults to scratch space. Each package's ``sql`` module holds simple, unoptimized
DuckDB reference queries, which the tests compare the job results against.
"""
