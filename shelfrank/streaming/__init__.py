"""Structured Streaming jobs that incrementally update tables as Parquet files arrive.

Each job processes all new files and returns the current state of its table. Rerun it with the same
output directory to resume from the checkpoint, or set a trigger interval to keep it running.
"""
