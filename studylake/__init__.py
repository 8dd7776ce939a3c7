"""PySpark batch, streaming and machine learning jobs for a study site's clickstream."""

__version__ = "0.1.0"
