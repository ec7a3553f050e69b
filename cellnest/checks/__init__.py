"""Distributed data checks: schema validation, inference and reconciliation."""
