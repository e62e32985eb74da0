"""Reusable column expressions: exact numeric helpers and calendar helpers."""
