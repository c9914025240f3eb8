"""Structured Streaming jobs. Each can be stopped at any time and resumed without losing or duplicating rows.

Results do not depend on micro-batch boundaries or on the relative progress of feeds and shards. Each feed must
arrive in order; a job fails if late rows would invalidate output it has already written.
"""
