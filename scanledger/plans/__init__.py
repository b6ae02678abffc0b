"""Batch jobs and reports, grouped by subject.

Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take an
``output_dir``, by default a new directory under ``spark.checkpoint.dir``, and return their output as read back.
A ``.sql`` file of the same name specifies the result in plain SQL; see ``scanledger.specs``.
"""
