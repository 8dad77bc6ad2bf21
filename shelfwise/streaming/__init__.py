"""Structured Streaming jobs that update tables incrementally as events and requests arrive.

Each job module has ``start``, which returns the running queries, and ``read``, which returns the
current result. A job's output directory holds both its tables and its streaming checkpoint, so
restarting it on the same directory resumes where it stopped.

Late data must be processed no matter how late it arrives, so no job uses a watermark.
"""
