"""Batch jobs: read the warehouse, apply operators, write tables and queue notifications.

Every job takes its dates and output paths as arguments, so any scheduler can call it. Jobs are
idempotent: rerunning one, or retrying it after a failure, does not create duplicates.
"""
