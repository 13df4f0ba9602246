"""Batch jobs, organized by domain.

A function taking ``(spark, data_dir)`` is a query over the standard tables in that directory. Jobs that
write data take an ``output`` directory, which defaults to a new one under the checkpoint directory.
A ``.sql`` file with the same name defines the query's expected result in plain SQL.
"""
