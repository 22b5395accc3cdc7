"""Structured Streaming jobs: each micro-batch goes through one foreachBatch function.

Every output of a batch is written under that batch's id with dynamic partition
overwrite, so a replayed batch rewrites the same partitions with the same rows
and a restart from the checkpoint neither loses nor doubles anything.
"""
