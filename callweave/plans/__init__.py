"""Batch jobs that apply operators to tables.

Every job is called as ``job(spark, source, target=None, **options)`` and returns its result as a
DataFrame. ``source`` is the directory of exported tables. ``target`` is the output directory; reports
given a target also read the output of earlier jobs from it. Without a target, a job that writes does
a dry run in a scratch directory. Each module lists its jobs in ``__all__``.
"""
