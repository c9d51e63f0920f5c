"""Batch jobs that write their results to storage.

A job takes ``(spark, data_dir, output_dir=...)``, writes under the output directory and returns its main result as
read back from there. By default it uses a new directory under the session's shared directory. Every job is safe to
rerun after an interruption.
"""
