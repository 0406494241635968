"""Structured Streaming jobs that incrementally update stored tables.

Each job takes input streams and an output directory for its tables and checkpoint. When restarted
with the same directory, a job resumes from its checkpoint with exactly-once semantics.
There are no watermarks, so late data is never dropped.

With an `interval` such as "1 minute", a job runs until it is stopped. Without one, it processes
all available data and terminates.
"""
