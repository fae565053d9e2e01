"""Structured Streaming jobs: files arrive in a folder and are processed once each.

All streams read a file source with a checkpoint, so a restart resumes where
the last committed micro-batch ended and a rerun with no new files adds
nothing.  Sinks are file tables (exactly-once through the sink's log).
Per-batch results use a processing-time stamp with a zero watermark: a
batch's groups are emitted as soon as the batch is done and their state is
then dropped, so nothing accumulates across batches.
"""
