"""Structured Streaming forms of the lifecycle, query, log and pipeline jobs.

Streams reuse the batch operators' column expressions. Sinks are written so
that a micro-batch that is run again after a failure or restart replaces its
own output instead of adding to it.
"""
