"""Structured Streaming versions of the mention and sales jobs.

Every stream keeps its progress and state in a checkpoint folder and writes
through an exactly-once path: a file sink (whose log lists committed files)
or a ``foreachBatch`` upsert that overwrites one folder per micro-batch id,
so a replayed batch rewrites the same rows.  Stopping and restarting a
stream with the same checkpoint neither loses nor repeats input rows.
"""
