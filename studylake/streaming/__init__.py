"""Structured Streaming jobs.

Each job is a class with ``start``, which takes streams of lines, and ``result``, which reads the
stored output. Results are independent of micro-batch boundaries and restarts.
``queries`` runs the jobs on the archived lines in a folder of tables.
"""
