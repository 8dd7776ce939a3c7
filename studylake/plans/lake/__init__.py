"""Clickstream ingestion and data lake maintenance."""
