"""Structured Streaming jobs that incrementally update tables as downloads and rows arrive.

Each job processes the available files and returns its table. When rerun with the same `output`, it
processes only new files. `files_per_batch` limits the micro-batch size, and `every` sets a trigger
interval, such as "30 seconds", that keeps the job running until stopped. Late data is never dropped.
"""
