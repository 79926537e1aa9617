"""Idempotent batch jobs that write to the warehouse. All are safe to rerun after an interruption.

Each takes the raw table ``source`` and the ``warehouse`` directory, and returns the data it wrote.
"""
