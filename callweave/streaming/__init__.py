"""Streaming jobs, called the same way as the batch jobs in ``callweave.plans``.

By default a job processes the files that have arrived since its last run, then returns its current
result. With a trigger interval in ``every``, such as ``"1 minute"``, it keeps running.
``files_per_batch`` limits the size of a micro-batch.
"""
