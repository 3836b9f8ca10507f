"""Predefined pipelines that run the library's jobs on a billing database's capture folder.

Every public function takes a session and the folder (see ``CaptureFolder``), processes all available
input and returns the result. Job output is written to a new location under ``spark.checkpoint.dir``.
Each ``*_sql`` module provides independent DuckDB reference queries that the tests compare against.
"""
