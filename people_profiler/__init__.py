"""Profiling of person-record datasets on Spark: ingest, parse, report,
compare, query, protect and stream, as DataFrame jobs."""
