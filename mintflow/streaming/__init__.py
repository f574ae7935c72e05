"""Structured Streaming jobs that keep the daily tables current as chain facts arrive.

No job uses a watermark, so late rows are never dropped.  Progress lives in
the checkpoint folder of each query; results are written per micro-batch,
keyed by batch id, so a restart that replays a batch writes the same files.
"""
