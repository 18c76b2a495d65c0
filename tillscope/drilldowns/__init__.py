"""Drill-down reports for tracing a standard report through its intermediate steps to individual records."""
