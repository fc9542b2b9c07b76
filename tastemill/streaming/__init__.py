"""Streaming jobs.

Each job monitors an input for new files and updates tables under ``output``, where it also stores
its checkpoint. By default a job processes all available data and returns its table; restarting it
with the same ``output`` resumes from the checkpoint. See ``runner.TriggerSettings`` to keep a job
running.

No job sets a watermark, since events may be weeks late and must not be dropped. Unbounded state
is therefore stored in RocksDB, on the executors' disks.
"""
