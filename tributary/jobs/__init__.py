"""Runnable jobs, with one package per source family.

A job is a function of ``(spark, data_dir)`` that reads the landing zone in ``data_dir`` and
returns a DataFrame. Jobs that write tables also take ``target``, the output directory. Rerunning
a job with the same ``target`` resumes where it stopped. Without a ``target``, the job starts from
scratch in a new directory under ``spark.checkpoint.dir``.

Each package's ``sql`` module holds DuckDB SQL reference queries that tests compare the jobs with.
"""
