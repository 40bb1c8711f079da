"""Structured Streaming jobs over delivered lines and request logs.

Sources are Parquet file streams; every query keeps its progress in a
checkpoint under the run root, so a restarted query resumes where it
stopped.  Sinks are exactly-once: either Spark's file sink (whose commit
log names the files of every batch) or ``foreachBatch`` writers that key
their output by batch id and skip a batch they already committed.
"""
