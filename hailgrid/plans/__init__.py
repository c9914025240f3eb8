"""Batch jobs: each reads its inputs, applies operators, writes tables under ``output`` and returns the main one.

Rerunning a job overwrites its tables (see ``sources.tables.new_run``). Incremental loads are idempotent: rerunning
one leaves its table unchanged.
"""
