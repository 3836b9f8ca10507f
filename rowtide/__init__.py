"""Change-data-capture jobs for Spark: database mirrors, wide tables and session co-groups."""

__version__ = "0.2.0"
