"""Structured Streaming jobs that incrementally update versioned tables.

Every job produces the same result as its batch counterpart, regardless of late data, duplicates or
micro-batch boundaries. No job therefore uses a watermark, and state is stored in RocksDB and versioned tables
rather than on the heap. Restarting a job with the same output directory resumes it.
"""
