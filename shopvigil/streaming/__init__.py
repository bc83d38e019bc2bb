"""Continuous forms of ingest, ranking and detection.

Each job reads a streaming DataFrame (files landing in a folder, or the
message topic), keeps its progress and state under a checkpoint folder, and
writes every micro-batch idempotently: output of batch ``k`` goes to its own
``batch_id=k`` folder and is overwritten if the batch is replayed after a
failure, so a stop and restart at any point neither loses nor repeats rows.
"""
