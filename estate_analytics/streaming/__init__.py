"""Structured Streaming jobs that incrementally update tables as files arrive.

Rows may arrive months late and must still be counted, so no job sets a watermark. Each job updates
its table instead, and the result is independent of arrival order and batch size.

A job processes the available data in micro-batches of at most ``files_per_batch`` files and returns
its table. Rerun it with the same ``output`` to resume. With a trigger ``interval`` such as
``"1 minute"``, it runs until stopped.
"""
