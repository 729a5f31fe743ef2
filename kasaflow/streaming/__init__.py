"""Structured Streaming variants of the batch jobs.

Staging lines and workbook arrivals are read as append-only file streams;
every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off without reading a file twice.  Sinks are either
the exactly-once file sink or ``foreachBatch`` writes keyed by batch id,
which a replayed batch overwrites rather than repeats.
"""
