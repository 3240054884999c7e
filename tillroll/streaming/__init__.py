"""Streaming jobs that incrementally update tables as files arrive.

Each job monitors its source tables under the input directory and writes its results and checkpoint to the output
directory. It processes all available files and returns the current result, or runs continuously if its
``TriggerConfig`` sets an interval. On restart, it resumes from the checkpoint.

Arbitrarily late data is accepted, so state cannot be evicted by a watermark. Where the state would be as large as the
data, the stored table serves as the state, and the batch ID is used as the table version.
"""
