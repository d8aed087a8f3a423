"""Readers for tables, workbooks and shapefiles, and the output store for jobs."""
