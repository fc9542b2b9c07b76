"""Batch jobs.

Each job takes a Spark session and ``data``, its input locations (see ``sources.inputs.Inputs``),
and returns its main result. Jobs that write data also take an ``output`` directory, which defaults
to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module is a DuckDB SQL reference implementation of the corresponding job module.
The tests compare job results against it.
"""
