"""Batch jobs.

A job is a function of ``(spark, data_dir)`` that returns its result. Jobs that write tables also
take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Most jobs have
an adjacent ``.sql`` file with a plain SQL reference implementation that the tests compare against.
"""
