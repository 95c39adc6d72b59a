"""Structured Streaming jobs over access-log and text-line streams.

Every job takes a streaming DataFrame (``spark.readStream...``), a sink
folder and a checkpoint folder, and returns the started query.  Restarting
a job with the same checkpoint folder resumes where it stopped; sinks are
written so that a micro-batch replayed after a failure replaces its own
output instead of adding to it.
"""
