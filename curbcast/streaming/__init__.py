"""Structured Streaming jobs for the live feed and the landing directory.

Each job takes a streaming DataFrame from any source and maintains a checkpoint. By default it processes the available
data and stops, and the next call resumes from the checkpoint. With `keep_running`, the call returns immediately and
the query keeps polling for new data.
"""
