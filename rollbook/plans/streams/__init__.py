"""Streaming jobs for change events, log entries, metric points and asset versions.

Each job runs its stream until it has caught up with the source, then returns the stream's output.
A rerun with the same ``output`` resumes from the checkpoint. The source is a ``landing`` folder that
continuously receives Parquet files or, if none is given, the stored table, replayed in arrival order
in the given number of ``batches``.
"""
