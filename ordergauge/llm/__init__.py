"""Prepare a text corpus for language-model training: filter, deduplicate, tokenize and pack.

Operators take a DataFrame with ``doc_id`` (long) and ``text`` (string) columns. Unless documented
otherwise, null text is treated as empty, text is never truncated, extra columns are ignored
regardless of their names, and empty input produces empty output.

Nothing else in the library depends on this package.
"""
