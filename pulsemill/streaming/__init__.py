"""Structured Streaming jobs that process files as they land in the warehouse.

Each job stores its checkpoints and tables under a single ``folder``. When restarted with the same
folder, it resumes from its checkpoints without losing or double-counting rows.
"""
