"""Structured Streaming jobs.

Each job stores its output and checkpoint under ``out_dir`` and resumes from there. By default it
processes all available input in the data directory and returns the stored result. If
``poll_seconds`` is set, it keeps polling for new data.
"""
