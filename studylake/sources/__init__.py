"""Data sources and sinks: tables, files, the lake, snapshots and databases."""
