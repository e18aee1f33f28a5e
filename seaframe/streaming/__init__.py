"""Incremental jobs on Structured Streaming.

Every job keeps its progress in a checkpoint folder and writes each micro-batch to an output
folder named by batch id. A batch replayed after a restart writes a second attempt of the same
batch, and readers keep exactly one attempt per batch, so no row is added twice and nothing is
deleted. Keyed results are upserted as per-batch increments; readers take, per key, the row of the
latest batch, starting from the newest compacted snapshot when one exists.
"""
