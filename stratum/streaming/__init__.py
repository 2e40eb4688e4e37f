"""Structured Streaming versions of the layer steps.

Each stream processes micro-batches with ``foreachBatch`` and writes sinks
that are idempotent per batch: outputs are replaced by load date (batches hold
whole load dates) or written to a folder named for the batch. A query restarted
from its checkpoint re-runs an unfinished batch without copying rows. State
carried across batches (order ids seen, product winners, open gold groups) is
kept as tables next to the checkpoint, so it survives executor and driver loss.
"""
