"""Structured Streaming twins of the batch jobs.

Each reads the request log (or the order lines) as a stream with its
declared schema, keeps its progress and state in a checkpoint folder under
the session's work folder, and writes through ``foreachBatch`` sinks that
are idempotent per batch id, so replaying a batch after a crash publishes
nothing twice. Event time is the log's ``ts``; the watermark allows for
events arriving up to ``LATENESS`` after their time, so none is dropped
for being late.
"""
