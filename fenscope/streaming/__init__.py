"""Structured Streaming jobs that incrementally update tables as visits, revisions and workbooks arrive."""
