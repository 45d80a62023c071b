"""Structured Streaming jobs.

Every stream reads export files with a declared schema and applies, to each micro-batch, the same
transformation as the batch report. Sinks are idempotent tables keyed by the row's identity, so
a restart from the checkpoint (which may replay the last micro-batch) adds nothing twice.
Aggregates are kept as tables and recomputed for the keys a micro-batch touches, so late rows
correct earlier results instead of being dropped.
"""
