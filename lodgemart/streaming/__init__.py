"""Streaming jobs that incrementally update store tables.

Each job has two functions. ``start_..._stream`` takes streaming DataFrames from any source and
starts the query. ``stream_...`` runs it on a directory of source files, processes all available
data and returns the resulting table; rerunning with the same ``out`` resumes from the checkpoint.

No stream uses a watermark, because dropping late data would change the results. Results are
independent of arrival order, duplicate rows, micro-batch boundaries and restarts.
"""
