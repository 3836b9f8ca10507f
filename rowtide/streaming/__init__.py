"""Structured Streaming jobs. Each takes input streams and storage locations, and returns its running query.

The jobs never drop late data, so they cannot bound their state with a watermark. Instead, the queries
are stateless and job state is stored in Parquet tables, from which each batch reads only what it needs.
No state is lost when an executor fails, and the number of shuffle partitions can change between restarts.
"""
