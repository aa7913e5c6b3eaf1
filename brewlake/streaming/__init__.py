"""Structured Streaming versions of the ingest and bronze jobs.

Every job checkpoints its progress under a checkpoint folder, and every
sink is exactly-once: either Spark's file sink, or a ``foreachBatch`` that
publishes each micro-batch once under its batch id (a replayed batch after
a restart finds its output committed and skips it)."""
