"""Structured Streaming jobs.

Each job takes a streaming DataFrame with the source's columns (a Kafka
subscription, or a file stream of landed rows with the same columns), a sink
folder and a checkpoint folder. Progress lives in the checkpoint, so a
stopped query restarts where it left off; sinks are idempotent per micro-batch
so a replayed batch never repeats rows.
"""

__all__ = []
