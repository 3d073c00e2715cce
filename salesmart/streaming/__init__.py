"""Structured Streaming jobs: incremental loads, alerts, monitors and approvals."""
