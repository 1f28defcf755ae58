"""Structured Streaming jobs: log files and order-line exports processed as they arrive.

Every job keeps its progress (and any counts or seen keys) in a checkpoint
folder, so a stopped job resumes without losing or repeating input. Outputs
are written either by file sinks or by ``foreachBatch`` writers that replace
a folder named after the micro-batch id, which makes a replayed batch
idempotent.
"""
