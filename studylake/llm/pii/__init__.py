"""Detect and redact PII using a classifier trained with weak supervision."""
