"""Structured Streaming versions of the incremental jobs.

Each job reads a folder of Parquet files as a stream, keeps its progress in a
checkpoint location, and writes through ``foreachBatch`` with writes keyed by
partition (and batch id), so a replayed batch after a restart overwrites what it
wrote before instead of adding to it.
"""

# How much a micro-batch reads, so that their number follows the data's size, not its number of files.
BATCH_BYTES = 1 << 30


def batch_size(files: int | None) -> dict[str, int]:
    """The reader's option for micro-batches of so many files, or else of ``BATCH_BYTES``."""
    return {"maxFilesPerTrigger": files} if files else {"maxBytesPerTrigger": BATCH_BYTES}
