"""Structured Streaming jobs that update tables from incoming files, records and requests.

Each job takes a streaming DataFrame and a root directory, and returns a writer that is fully
configured except for its trigger. The job's tables and checkpoint are stored under that root.

Input may arrive out of order and arbitrarily late, so no data is dropped by a watermark. Jobs
persist state in their tables to avoid unbounded operator state, and each micro-batch reads and
rewrites only the affected data. Batch processing is idempotent.
"""
