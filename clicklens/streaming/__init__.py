"""Structured Streaming jobs over the ad-click feed and text lines.

Sinks are idempotent per micro-batch: ``foreachBatch`` writes only folders
tagged with its own batch id (overwriting them), so a batch replayed after a
failure rewrites the same rows. Progress lives in the query's checkpoint.
"""
