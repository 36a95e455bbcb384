"""Structured Streaming: change-stream sources, per-consumer positions and
replay-safe ``foreachBatch`` consumers."""
