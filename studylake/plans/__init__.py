"""Batch jobs, organized into one package per subject area.

In each package, ``queries`` runs the jobs end to end on a directory of tables, and ``sql`` provides
equivalent reference queries for the tests. The other modules implement the jobs, which take
DataFrames and storage locations.
"""
