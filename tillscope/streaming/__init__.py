"""Structured Streaming jobs that incrementally update output tables.

Duplicates and corrections can arrive arbitrarily late, so no watermark could safely evict state. The jobs therefore
keep their history in Parquet partitioned by month instead of the state store, and a micro-batch reads only the dates
it affects. Every step is idempotent, so restarting from the checkpoint causes no data loss or double counting.
"""
