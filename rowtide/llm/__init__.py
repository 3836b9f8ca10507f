"""Operators that turn a raw text corpus into training data: filters, deduplication, tokenisation and file formats.

They take a DataFrame of documents with ``doc_id`` and ``text`` columns, and handle edge cases consistently:

- Operators read only the columns they specify, so other columns may have any name and contain nulls.
- Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Text is never truncated.
- Each input row produces one output row, including duplicate rows and ids. Empty input produces empty output.
- Rows with a null ``doc_id`` are processed normally. When ranking by id, nulls sort last.

Intermediate state is written to ``spark.checkpoint.dir``, so losing an executor only reruns its in-flight tasks.
"""
