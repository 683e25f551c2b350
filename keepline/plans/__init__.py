"""Batch jobs. Each takes a session and an input folder and returns its main table.

Jobs that publish files also take an output folder; without one they write to a new folder under
``spark.checkpoint.dir``. The ``.sql`` file next to a job is its plain SQL reference implementation.
"""
