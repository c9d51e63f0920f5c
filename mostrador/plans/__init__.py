"""Business logic expressed as logical plans.

Each module defines DataFrame transformations, which keep monetary values as decimals, followed by queries: functions
of ``(spark, data_dir)`` that apply them to an input directory and return non-decimal numeric columns. Writing the
results is left to :mod:`mostrador.jobs`.
"""
