"""Structured Streaming versions of the incremental jobs.

Each job reads a table's files as a stream with a declared schema, keeps its
exactly-once guarantees in a checkpoint, and writes micro-batch results into
a table folder, one sub-folder per batch id.  A batch replayed after a
restart finds its folder already committed and is skipped, so no row is lost
or written twice.
"""
