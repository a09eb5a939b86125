"""Structured Streaming jobs.

Each job stores its tables and streaming checkpoint under one output directory, so restarting it
with the same directory resumes where it stopped. By default a job processes all available data and
then stops; pass a trigger ``interval`` such as ``"1 minute"`` to keep it running.
"""
