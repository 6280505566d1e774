"""Structured Streaming jobs: continuous landing and fraud alerts, restartable from a checkpoint.

Each job is a ``foreachBatch`` sink keyed by the micro-batch id: every output
of a batch goes to partitions named by that id and is written with dynamic
partition overwrite, so a batch replayed after a failure rewrites exactly its
own output and nothing is lost or doubled.
"""
